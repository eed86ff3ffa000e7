"""Cluster unlabelled documents into candidate classes with a multinomial mixture model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordvote.functions.arrays import array_sum
from wordvote.functions.scores import round_for_ranking
from wordvote.functions.text import term_frequencies
from wordvote.operators.checkpoints import measure
from wordvote.operators.corpus import with_terms
from wordvote.operators.lookup import Lookup
from wordvote.operators.model import sum_over_classes
from wordvote.operators.ranking import top_n_per_group
from wordvote.operators.shards import Arrays, Shard, ShardedMatrix, softmax
from wordvote.tasks import Columns

# Plain expectation-maximisation (EM) gets stuck immediately on text: long documents saturate on
# their initial group, and their own rare terms reinforce that assignment. To avoid this, documents
# are scored against leave-one-out group counts, with log likelihoods rescaled to this many tokens.
EFFECTIVE_LENGTH = 20.0
# Weight of the corpus-wide distribution when smoothing each group's term distribution.
BACKGROUND_SHARE = 0.7
# The step size for responsibility updates starts at 1 and decays to 0.5 after this many iterations.
_HALF_PACE_AFTER = 20


def discover_classes(
    unlabelled: DataFrame,
    n_groups: int = 48,
    tolerance: float = 0.02,
    n_top_terms: int = 10,
    seed: int = 0,
    max_iterations: int = 300,
) -> DataFrame:
    """Cluster documents (doc_id, text) into at most ``n_groups`` candidate classes.

    Returns each document's ``group_id`` and ``confidence``, plus the group's size (``group_docs``)
    and ``top_terms`` to help with labelling. All terms are used, and only documents without tokens
    get nulls. The fit converges once an undamped step would reassign at most a ``tolerance``
    fraction of the documents. Raises `ArithmeticError` if that takes over ``max_iterations``.
    """
    tokenized = with_terms(unlabelled, "doc_id", tokenizer=term_frequencies)
    documents, stats = measure(
        tokenized.withColumn("n_tokens", array_sum("terms.value")),
        n_entries=F.sum(F.size("terms")),
        n_tokens=F.sum("n_tokens"),
        usual_length=F.floor(F.expm1(F.avg(F.log1p("n_tokens")))),
    )
    non_empty = documents.where(F.col("n_tokens") > 0)
    seeds = _sample_seed_documents(
        non_empty.where(F.col("n_tokens") >= F.lit(stats["usual_length"])),
        n_groups,
        seed,
    )
    mixture = _MixtureState(*seeds, stats["n_tokens"])
    with ShardedMatrix(non_empty, stats["n_entries"]) as shards:
        while stats["n_tokens"] and (change := mixture.step(shards)) > tolerance:
            if mixture.n_steps >= max_iterations:
                raise ArithmeticError(
                    f"not converged: {change:.3g} of the documents still move"
                )
        assignments = shards.read(
            mixture.result, "doc_id long, group_id int, confidence double"
        )
        assignment_lookup = Lookup.of(assignments, "doc_id")

    clustered = assignment_lookup.join_unskewed(documents, "left")
    summaries = _summarize_groups(
        clustered.where(F.isnotnull("group_id")), stats["n_entries"], n_top_terms
    )
    enriched = Lookup.of(summaries, "group_id").join(clustered, "left")
    return enriched.select(
        "doc_id", "group_id", "confidence", "group_docs", "top_terms"
    )


class _MixtureState:
    """Group sizes sent to the tasks. Per-document responsibilities (``beliefs``) stay in shards."""

    def __init__(self, seed_ids: np.ndarray, seed_lengths: np.ndarray, n_tokens: float):
        self.seed_ids = seed_ids
        self.group_tokens = seed_lengths
        self.n_tokens = n_tokens
        self.n_steps = 0

    def step(self, shards: ShardedMatrix) -> float:
        """Run one EM step and return the fraction of documents an undamped step would reassign."""
        sums = shards.step(self._spread, self._update, 2 + len(self.seed_ids))
        self.group_tokens = sums[2:]
        self.n_steps += 1
        return sums[0] / sums[1]

    def result(self, shard: Shard) -> Columns:
        """Return each document's most likely group and its probability."""
        responsibilities = shard.state["beliefs"]
        return {
            "doc_id": shard.state["doc_id"],
            "group_id": responsibilities.argmax(axis=1),
            "confidence": responsibilities.max(axis=1),
        }

    def _spread(self, shard: Shard) -> np.ndarray:
        """Return responsibilities (initially seeds only) and a column of ones for corpus totals."""
        responsibilities = shard.state.get(
            "beliefs", shard.state["doc_id"][:, None] == self.seed_ids
        )
        return np.column_stack([responsibilities, np.ones(len(shard), np.float32)])

    def _update(
        self, shard: Shard, per_term: np.ndarray, doc_totals: np.ndarray
    ) -> tuple[Arrays, np.ndarray]:
        previous = self._spread(shard)[:, :-1]
        lengths = shard.state["n_tokens"][:, None]
        self_weights = previous * (self.n_steps > 0)
        group_odds = (1 - BACKGROUND_SHARE) / BACKGROUND_SHARE
        scale = (
            group_odds
            * self.n_tokens
            / np.maximum(self.group_tokens - self_weights * lengths, 1)
        )
        scale = scale.astype(np.float32)

        def compute_log_lifts(entries: slice) -> np.ndarray:
            """Return smoothed term log probabilities, up to a constant shared by all groups."""
            rows = shard.rows[entries]
            counts = per_term[shard.places[entries]]
            other_counts = np.maximum(
                counts[:, :-1] - self_weights[rows] * shard.values[entries, None], 0
            )
            return np.log(1 + scale[rows] * other_counts / counts[:, -1:])

        log_likelihoods = (
            shard.per_document(compute_log_lifts) * EFFECTIVE_LENGTH / lengths
        )
        posterior = softmax(
            np.log1p(np.maximum(doc_totals[:-1] - self_weights, 0)) + log_likelihoods
        )
        updated = previous + (posterior - previous) / (
            1 + self.n_steps / _HALF_PACE_AFTER
        )
        sums = [
            [np.abs(posterior - previous).sum() / 2, len(shard)],
            (updated * lengths).sum(axis=0),
        ]
        return {"beliefs": updated}, np.concatenate(sums)


def _sample_seed_documents(
    documents: DataFrame, n_groups: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one distinct seed document per group by hash, and return their ids and lengths."""
    candidates = (
        documents.withColumn("draw", F.xxhash64(F.lit(seed), "terms.term"))
        .groupBy("draw")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("n_tokens", "doc_id").alias("n_tokens"),
        )
    )
    sampled = candidates.orderBy("draw").limit(n_groups).toArrow()
    return sampled["doc_id"].to_numpy(), sampled["n_tokens"].to_numpy()


def _summarize_groups(
    clustered: DataFrame, n_entries: int | None, n_top_terms: int
) -> DataFrame:
    """Return each group's size and the terms that add most to its KL divergence from the corpus.

    Terms are counted once per document, so one very long document cannot dominate the top terms.
    """
    group_sizes = clustered.groupBy("group_id").agg(
        F.count("*").alias("group_docs"), F.sum(F.size("terms")).alias("group_entries")
    )
    doc_frequencies = (
        clustered.select("group_id", F.explode("terms.term").alias("term"))
        .groupBy("group_id", "term")
        .agg(F.count("*").alias("n"))
        .withColumn("background", sum_over_classes("n") / F.lit(n_entries))
    )
    term_prob = F.col("n") / F.col("group_entries")
    kl_contribution = round_for_ranking(
        term_prob * F.log(term_prob / F.col("background"))
    )
    scored_terms = (
        Lookup.of(group_sizes, "group_id")
        .join(doc_frequencies)
        .withColumn("gain", kl_contribution)
    )
    top_terms = top_n_per_group(
        scored_terms, ["group_id"], [F.desc("gain"), "term"], n_top_terms, "place"
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return top_terms.groupBy("group_id", "group_docs").agg(
        F.array_join(sorted_terms, " ").alias("top_terms")
    )
