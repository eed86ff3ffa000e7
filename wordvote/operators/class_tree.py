"""Cluster a model's classes hierarchically and evaluate the accuracy after each merge.

Counts are additive, so merged models need no retraining. All work that scales with the vocabulary
or the test set runs on the executors. Only one distance per class pair is collected to the driver,
and a model is rejected if those distances would exceed the broadcast budget.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordvote.functions.scores import TIE_TOLERANCE
from wordvote.operators.corpus import with_terms
from wordvote.operators.dense import sum_by_index, sum_over_rows
from wordvote.operators.inspection import NEGLIGIBLE_DIVERGENCE
from wordvote.operators.lookup import Lookup
from wordvote.operators.model import Model, filter_counts_to_corpus
from wordvote.operators.scorer import Scorer, assign_slots
from wordvote.session import get_broadcast_budget
from wordvote.tasks import Batches, Columns, create_local_dataframe, map_partitions

# Size of one class pair's sum when collected to the driver.
_BYTES_PER_PAIR = 64
_REPORT_SCHEMA = (
    "merge_step int, first_group string, second_group string, distance double, n_classes bigint, "
    "n_docs bigint, n_right bigint"
)


class Merge(NamedTuple):
    """A merge of two groups, each identified by the slot of its smallest label.

    The merged group keeps the ``first`` id.
    """

    first: int
    second: int
    distance: float


@dataclass(frozen=True)
class ClassTree:
    """A dendrogram of a model's ``labels`` (sorted bytewise), with their ``slots`` and ``merges``.

    Node ids are assigned to the classes first, followed by one for each merge.
    """

    model: Model
    labels: list[str]
    slots: Lookup
    merges: list[Merge]

    def groups(self) -> np.ndarray:
        """Return each class's group id at every level, starting with zero merges."""
        levels = [np.arange(len(self.labels))]
        for first, second, _ in self.merges:
            levels.append(np.where(levels[-1] == second, first, levels[-1]))
        return np.array(levels)

    def nodes(self) -> np.ndarray:
        """Return the same matrix as `groups`, with node ids instead of group ids."""
        nodes = self.groups()
        for step, merge in enumerate(self.merges):
            is_merged = nodes[step + 1] == merge.first
            nodes[step + 1] = np.where(is_merged, len(self.labels) + step, nodes[step])
        return nodes

    def merged_model(self, n_merges: int) -> Model:
        """Build a model with one class for each group remaining after ``n_merges`` merges."""
        new_labels = [[self.labels[group]] for group in self.groups()[n_merges]]
        return Model.from_counts(
            self.relabelled(self.model.term_counts, new_labels, "n")
        )

    def relabelled(
        self, table: DataFrame, new_labels: list[list[str]], count: str
    ) -> DataFrame:
        """Map each class to all of its ``new_labels`` and sum the ``count`` column by new label."""
        columns = {"label": self.labels, "names": new_labels}
        label_mapping = create_local_dataframe(
            table.sparkSession, columns, "label string, names array<string>"
        )
        exploded = (
            Lookup.of(label_mapping, "label")
            .join(table)
            .withColumn("label", F.explode("names"))
        )
        return exploded.groupBy(*table.drop(count).columns).agg(
            F.sum(count).alias(count)
        )


def build_class_tree(model: Model) -> ClassTree:
    """Build a class tree using agglomerative clustering with average linkage.

    Class distance is the Jensen-Shannon divergence of the unsmoothed term distributions. Group
    distance is the mean over the groups' class pairs. Ties go to the smallest labels.
    """
    slots = assign_slots(model.class_totals)
    n_classes = slots.n_rows
    spark = slots.frame.sparkSession
    if math.comb(n_classes, 2) * _BYTES_PER_PAIR > get_broadcast_budget(spark):
        raise ValueError(
            f"the distances of {n_classes} classes do not fit the broadcast budget"
        )
    labels = [
        label for _, label in sorted(slots.frame.select("slot", "label").collect())
    ]
    return ClassTree(
        model, labels, slots, list(_average_linkage(_distances(model, slots)))
    )


def merge_similar_classes(model: Model, documents: DataFrame) -> DataFrame:
    """Return one row per merge of `build_class_tree`, with the accuracy of the resulting model.

    The columns are merge_step (1-based), first_group, second_group, distance, n_classes (in the new
    group), n_docs (labelled with any of the model's classes) and n_right (predicted as their group).
    """
    tree = build_class_tree(model)
    spark = documents.sparkSession
    if not tree.merges:
        return create_local_dataframe(spark, {}, _REPORT_SCHEMA)
    first_slots, second_slots, distances = map(np.array, zip(*tree.merges))
    n_correct = count_correct_per_level(tree, documents)[1:]
    report = {
        "merge_step": range(1, len(first_slots) + 1),
        "first_group": [tree.labels[slot] for slot in first_slots],
        "second_group": [tree.labels[slot] for slot in second_slots],
        "distance": np.where(distances < NEGLIGIBLE_DIVERGENCE, 0, distances),
        "n_classes": (tree.groups()[1:] == first_slots[:, None]).sum(axis=1),
        # The final model has a single class, so its correct count equals the document count.
        "n_docs": np.full(len(first_slots), n_correct[-1]),
        "n_right": n_correct,
    }
    return create_local_dataframe(spark, report, _REPORT_SCHEMA)


def count_correct_per_level(tree: ClassTree, documents: DataFrame) -> np.ndarray:
    """Count the documents assigned to the correct group at every level, starting with zero merges.

    Merging changes neither N nor V, so a node has the same score at every level it belongs to.
    Documents are therefore scored once against all nodes, and each level only needs an argmax.
    """
    groups = tree.groups()
    nodes = tree.nodes()
    stats = tree.model.stats
    ancestors = [[f"{node:09d}" for node in np.unique(path)] for path in nodes.T]
    eval_docs = tree.slots.join(documents.select("doc_id", "label", "text"))
    classes = tree.relabelled(tree.model.class_totals, ancestors, "n_tokens").select(
        "label",
        F.log(F.col("n_tokens") / stats["total_tokens"]).alias("bias"),
        (-F.log(F.col("n_tokens") + stats["vocab_size"])).alias("slope"),
    )
    counts = tree.relabelled(
        filter_counts_to_corpus(eval_docs, tree.model.term_counts), ancestors, "n"
    )
    scorer = Scorer.build(classes, counts.withColumn("weight", F.log1p("n")))

    def is_correct_per_level(slots: np.ndarray, scores: np.ndarray) -> np.ndarray:
        correct_masks = []
        for group_ids, node_ids in zip(groups, nodes):
            candidates = np.unique(group_ids)
            candidate_scores = scores[:, node_ids[candidates]]
            is_tied = (
                candidate_scores.max(axis=1, keepdims=True) - candidate_scores
                <= TIE_TOLERANCE
            )
            correct_masks.append(candidates[is_tied.argmax(axis=1)] == group_ids[slots])
        return np.column_stack(correct_masks)

    scored = scorer.score(with_terms(eval_docs, "doc_id", "slot")).select(
        "slot", "scores"
    )
    return sum_over_rows(scored, is_correct_per_level, len(groups)).astype(np.int64)


def _distances(model: Model, slots: Lookup) -> np.ndarray:
    """Compute pairwise Jensen-Shannon divergences as ln 2, reduced by each shared term."""
    n_classes = slots.n_rows
    cell = F.struct("slot", (F.col("n") / F.col("n_tokens")).alias("share"))
    per_term = slots.join(model.term_counts).repartition("term").groupBy("term")
    shared_terms = per_term.agg(F.collect_list(cell).alias("cells")).where(
        F.size("cells") > 1
    )
    partial_sums = map_partitions(
        shared_terms.select("cells.slot", "cells.share"),
        partial(_sum_overlaps, n_classes=n_classes),
        "place long, value double",
    )
    overlaps = sum_by_index(partial_sums, n_classes**2).reshape(n_classes, n_classes)
    return math.log(2) + (overlaps + overlaps.T) / 2


def _sum_overlaps(batches: Batches, n_classes: int) -> Iterator[Columns]:
    """Sum overlaps by pairing each cell with its term's later cells, without exploding to rows."""
    sums = np.zeros(n_classes**2)
    for batch in batches:
        slots, probs = (batch[name].flatten().to_numpy() for name in ("slot", "share"))
        term_indices = np.append(batch["slot"].value_parent_indices().to_numpy(), -1)
        left = right = np.arange(len(slots))
        while len(left):
            has_next = term_indices[right + 1] == term_indices[left]
            left, right = left[has_next], right[has_next] + 1
            p, q = probs[left], probs[right]
            low, high = np.sort([slots[left], slots[right]], axis=0)
            overlap = p * np.log(p / (p + q)) + q * np.log(q / (p + q))
            np.add.at(sums, low * n_classes + high, overlap)
    yield {"place": np.flatnonzero(sums), "value": sums[sums != 0]}


def _average_linkage(distances: np.ndarray) -> Iterator[Merge]:
    means = distances.copy()
    sizes = np.ones(len(distances))
    np.fill_diagonal(means, np.inf)
    for _ in range(len(means) - 1):
        first, second = divmod(
            int(np.argmax(means <= means.min() + TIE_TOLERANCE)), len(means)
        )
        yield Merge(first, second, float(means[first, second]))
        pair = [first, second]
        means[first] = means[:, first] = np.average(
            means[pair], axis=0, weights=sizes[pair]
        )
        means[second] = means[:, second] = np.inf
        sizes[first] += sizes[second]
