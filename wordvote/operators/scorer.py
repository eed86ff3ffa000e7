"""The scoring plan shared by every classifier in the library.

Each classifier is linear in a document's term values and is defined by expressions over tables::

    score(class) = bias(class) + slope(class) * length + sum of value * weight(term, class)

A class's weight for unseen terms is folded into its slope, so weights exist only for (term, class)
pairs seen in training and the weight table is no larger than the count table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.functions.scores import best_label, confidence, margin
from wordvote.operators.lookup import Lookup
from wordvote.operators.ranking import with_row_numbers
from wordvote.operators.term_matrix import (
    TermMatrix,
    slot_to_block,
    passthrough_columns,
    concat_blocks,
)


@dataclass(frozen=True)
class Scorer:
    """A linear classifier, materialized once and applied to any number of document tables.

    See `wordvote.operators.term_matrix` for the expected document schema.
    """

    class_blocks: Lookup
    matrix: TermMatrix
    per_term: tuple[str, ...] = ()

    @classmethod
    def build(
        cls,
        classes: DataFrame,
        weights: DataFrame,
        by: Sequence[str] = (),
        per_term: DataFrame | None = None,
        term_columns: Sequence[str] = (),
    ) -> Scorer:
        """Build a scorer from ``classes`` (label, bias, slope), ``weights`` (term, label, weight).

        With ``by``, both tables describe one classifier per group, and each document is matched to
        its classifier using those columns as join keys.

        ``per_term`` (term, and one or both of mass and shared) holds class-independent term values.
        With ``mass``, each term is weighted by its mass in the document length, and unlisted terms
        are excluded. ``shared`` is a weight that the term adds to every class.

        ``term_columns`` are columns of ``weights`` with one value per term, kept for `tallying`.
        """
        slots = assign_slots(classes, by)
        n_slots = slots.n_rows
        if by and n_slots:
            n_slots = slots.frame.agg(F.max("slot")).first()[0] + 1

        columns = [*by, "term", "slot", "weight"]
        cells = slots.join(
            weights.select(*by, "term", "label", "weight", *term_columns)
        )
        cells = cells.select(*columns, *term_columns)
        extra_cols = tuple(
            n for n in ("mass", "shared") if per_term and n in per_term.columns
        )
        for slot, name in enumerate(extra_cols, start=n_slots):
            extra_cells = per_term.withColumns(
                {"slot": F.lit(slot), "weight": F.col(name)}
            )
            cells = cells.unionByName(extra_cells.select(*columns, *term_columns))
        matrix = TermMatrix.from_cells(cells, n_slots + len(extra_cols), by)
        return cls(_build_class_blocks(slots, by), matrix, extra_cols)

    @classmethod
    def from_matrix(cls, classes: DataFrame, matrix: TermMatrix) -> Scorer:
        """Build a scorer from an existing matrix whose slots are the classes in label order."""
        return cls(_build_class_blocks(assign_slots(classes), ()), matrix)

    def narrowed_to(self, documents: DataFrame) -> Scorer:
        """Restrict the scorer to a small batch, so a large model is scanned instead of shuffled."""
        return replace(self, matrix=self.matrix.narrowed_to(documents))

    def tallying(self, **tallies: Sequence[str]) -> Scorer:
        """Return a scorer whose `evidence` also includes the given aggregates; see `TermMatrix`."""
        return replace(self, matrix=replace(self.matrix, tallies=tallies))

    def evidence(self, documents: DataFrame, in_parts: bool = False) -> DataFrame:
        """Return per-document ``scores`` and their components: ``classes``, ``sums``, ``length``.

        ``classes`` holds the rows of the class table in label order and ``sums`` the summed
        weights in the same order. The arrays are empty if the classifier has no classes.
        For ``in_parts``, see `TermMatrix.multiply`.
        """
        keys = passthrough_columns(documents)
        blocks = self.matrix.multiply(documents, in_parts)
        rows = concat_blocks(
            self.class_blocks.join(blocks, "left"), keys, self.matrix.n_slots
        )

        first_extra_slot = self.matrix.n_slots - len(self.per_term)
        extra_sums = {
            name: F.get("sums", i)
            for i, name in enumerate(self.per_term, first_extra_slot)
        }
        classes = F.coalesce("classes", F.array().cast(rows.schema["classes"].dataType))
        components = rows.select(
            *keys,
            classes.alias("classes"),
            F.slice("sums", 1, F.size(classes)).alias("sums"),
            extra_sums.get("mass", F.col("length")).alias("length"),
            extra_sums.get("shared", F.lit(0.0)).alias("shared"),
            *self.matrix.tallies,
        )

        def score_class(params: Column, weight_sum: Column) -> Column:
            return (
                params["bias"]
                + params["slope"] * F.col("length")
                + F.col("shared")
                + weight_sum
            )

        return components.withColumn(
            "scores", F.zip_with("classes", "sums", score_class)
        ).drop("shared")

    def score(self, documents: DataFrame, in_parts: bool = False) -> DataFrame:
        """Return the class ``labels`` in ascending order and their ``scores`` for each document."""
        evidence = self.evidence(documents, in_parts)
        labels = F.col("classes.label").alias("labels")
        return evidence.select(*passthrough_columns(documents), labels, "scores")

    def predict(self, documents: DataFrame, keep_unscored: bool = False) -> DataFrame:
        """Return each document's ``predicted`` label, ``score``, ``margin`` and ``confidence``.

        A classifier with no classes returns no rows, or null predictions with ``keep_unscored``.
        """
        scored = self.score(documents)
        if not keep_unscored:
            scored = scored.where(F.size("labels") > 0)
        return scored.select(
            *(name for name in scored.columns if name not in ("labels", "scores")),
            best_label("labels", "scores").alias("predicted"),
            F.array_max("scores").alias("score"),
            margin("scores").alias("margin"),
            confidence("scores").alias("confidence"),
        )


def assign_slots(classes: DataFrame, by: Sequence[str] = ()) -> Lookup:
    """Assign each class a ``slot``, its zero-based index in label order."""
    class_lookup = Lookup.of(classes, *by, "label")
    numbered = with_row_numbers(
        class_lookup.frame, by, ["label"], "slot", class_lookup.n_rows
    )
    return class_lookup.rearranged(numbered, *by, "label")


def _build_class_blocks(slots: Lookup, by: Sequence[str]) -> Lookup:
    fields = [
        name for name in slots.frame.columns if name not in (*by, "label", "slot")
    ]
    blocks = slots.frame.groupBy(*by, slot_to_block("slot").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("label", *fields))).alias("classes")
    )
    return slots.rearranged(blocks, *by, "block")
