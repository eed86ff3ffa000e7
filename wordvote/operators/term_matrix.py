"""Sparse matrix multiplication of documents by a table of per-term, per-class weights.

Joining tokens to one row per term and class would multiply the corpus by the number of classes.
Instead, a term's weights for up to 64 classes are packed into one row, so each token is looked up
once and feeds one sum per class, all within whole-stage code generation. Those sums are complete
before the shuffle, which moves one row per document. Additional classes use additional blocks.

Documents are DataFrames with a ``terms`` column: an array of tokens, or of ``struct<term, value>``
for weighted terms. All other columns are passed through and form the document key. Duplicate rows
count once, and rows with the same key but different terms raise an error.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from wordvote.operators.checkpoints import materialize
from wordvote.operators.lookup import Lookup, sample_for_hot_keys

BLOCK_SIZE = 64


@dataclass(frozen=True)
class TermMatrix:
    """Sparse weight matrix indexed by term and slot, where a slot is a class index.

    Each row holds ``term``, ``block``, a bit ``mask`` of the block's populated slots, and the
    ``weights`` of those slots only. Most terms occur in one class, so most rows hold one weight.

    ``tallies`` defines extra sums over a document's terms, computed in the same lookup. Each entry
    names an array column with one sum per block and SQL expression. An expression may reference
    the document's columns, the term's ``value`` and its matrix row; nulls are ignored. These sums
    are not deduplicated, so every copy of a duplicate row contributes to them.
    """

    rows: Lookup
    n_slots: int
    tallies: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def from_cells(
        cls, cells: DataFrame, n_slots: int, by: Sequence[str] = ()
    ) -> TermMatrix:
        """Build one matrix per value of ``by`` from ``term``, ``slot`` and ``weight`` rows.

        Any other column must be constant per term, and is preserved in that term's rows.
        """
        keys = [*by, "term", "block"]
        extra_cols = [
            name for name in cells.columns if name not in (*keys, "slot", "weight")
        ]
        # A window sorts once; groupBy with `collect_list` would sort twice, then sort every list.
        slot_window = Window.partitionBy(*keys).orderBy("slot")
        full_window = slot_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        mask = F.expr(f"bit_or(shiftleft(1L, int(slot % {BLOCK_SIZE})))")
        # `collect_list` drops nulls, which would misalign the weights of all subsequent classes.
        weight = F.coalesce(
            "weight", F.raise_error("a weight is null; is a count negative?")
        )
        packed = cells.withColumn("block", slot_to_block("slot")).select(
            *keys,
            *extra_cols,
            mask.over(full_window).alias("mask"),
            F.collect_list(weight).over(full_window).alias("weights"),
            F.row_number().over(slot_window).alias("cell"),
        )
        rows = packed.where(F.col("cell") == 1).drop("cell")
        return cls(Lookup.of(rows, *keys), n_slots)

    def narrowed_to(self, documents: DataFrame) -> TermMatrix:
        """Filter the matrix to the rows needed by a small batch of documents."""
        return replace(
            self, rows=self.rows.narrowed_to(_explode_entries(documents, self.n_slots))
        )

    def multiply(self, documents: DataFrame, chunked: bool = False) -> DataFrame:
        """Return the ``sums`` of value times weight, and ``length``, per document and ``block``.

        The length is the sum of all the document's values. Empty documents get zeros.
        Set ``chunked`` for a few very large documents, each split into many rows to be summed.
        """
        keys = [*passthrough_columns(documents), "block"]
        if self.rows.fits:
            sums = self._add_up(
                self.rows.join(_explode_entries(documents, self.n_slots), "left"), keys
            )
        else:
            # The large-matrix plan scans the terms twice, so materialize to tokenize only once.
            tokenized = documents if chunked else materialize(documents)
            sums = self._multiply_large(tokenized, keys, chunked)
        sums = sums if chunked else _rescale_duplicate_sums(sums, keys)
        return sums.select(*keys, "sums", "length", *self.tallies)

    def product(self, documents: DataFrame) -> DataFrame:
        """Like `multiply`, but return one row per document with one ``sums`` element per slot."""
        rows = concat_blocks(
            self.multiply(documents), passthrough_columns(documents), self.n_slots
        )
        return rows.withColumn("sums", F.slice("sums", 1, self.n_slots))

    def _multiply_large(
        self, documents: DataFrame, keys: Sequence[str], chunked: bool
    ) -> DataFrame:
        """Multiply by a matrix too large to broadcast, joining hot and cold terms separately.

        Hot terms, which make up most of any text, are summed map-side. Only cold terms go through
        a shuffle join, which yields one row per document and term.
        """
        entries = _explode_entries(documents, self.n_slots)
        split = self.rows.split(
            _explode_entries(sample_for_hot_keys(documents), self.n_slots)
        )
        hot_sums = self._add_up(split.join_hot(entries, "left"), keys)
        hot_sums = hot_sums.withColumnRenamed("sums", "weights").select(
            "*", F.lit(1.0).alias("value"), _full_mask()
        )
        cold_entries = split.cold_facts(entries).select(*keys, "term", "value")
        if not _is_weighted(documents):
            cold_entries = self._once_per_document(cold_entries, keys)
        cold_matches = self.rows.join_unskewed(cold_entries).drop("term")
        # A task sees only a row or two of a small document, so partial aggregation would just
        # widen the shuffled rows.
        cold_matches = cold_matches if chunked else cold_matches.repartition(*keys)
        return self._add_up(
            hot_sums.unionByName(cold_matches, allowMissingColumns=True), keys
        )

    def _once_per_document(self, entries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum the values per document and term, leaving the rows sorted by the join key.

        A window shares its sort with the join, whereas groupBy would buffer the entries twice more.
        """
        doc_keys = (name for name in keys if name not in self.rows.keys)
        term_window = Window.partitionBy(*self.rows.keys, *doc_keys).orderBy("value")
        full_window = term_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        summed = entries.repartition(*self.rows.keys).select(
            *keys,
            "term",
            F.sum("value").over(full_window).alias("value"),
            F.row_number().over(term_window).alias("_repeat"),
        )
        return summed.where(F.col("_repeat") == 1).drop("_repeat")

    def _add_up(self, matched: DataFrame, keys: Sequence[str]) -> DataFrame:
        sums = _sums_to_array(
            f"sum(value * {_weight_sql(offset)}) FILTER (WHERE {_has_weight_sql(offset)})"
            for offset in _places(self.n_slots)
        )

        def build_aggregate(name: str) -> Column:
            exprs = self.tallies[name]
            if name in matched.columns:
                # Some rows are already partially aggregated.
                exprs = [
                    f"coalesce({name}[{i}], {expr})" for i, expr in enumerate(exprs)
                ]
            return _sums_to_array(f"sum({expr})" for expr in exprs).alias(name)

        return matched.groupBy(*keys).agg(
            sums.alias("sums"),
            *map(build_aggregate, self.tallies),
            F.zeroifnull(F.sum("length")).alias("length"),
            F.sum("_copies").alias("_copies"),
            F.min("_lowest_hash").alias("_lowest_hash"),
            F.max("_highest_hash").alias("_highest_hash"),
        )


def concat_blocks(blocks: DataFrame, keys: Sequence[str], n_slots: int) -> DataFrame:
    """Return one row per key, concatenating the array columns of its blocks in slot order."""
    if count_blocks(n_slots) == 1:
        return blocks.drop("block")
    value_fields = [col for col in blocks.schema if col.name not in (*keys, "block")]
    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("block", *(col.name for col in value_fields)))
    )

    def merge_field(col: StructField) -> Column:
        parts = F.col("blocks")[col.name]
        is_array = isinstance(col.dataType, ArrayType)
        return (F.flatten(F.array_compact(parts)) if is_array else parts[0]).alias(
            col.name
        )

    return (
        blocks.groupBy(*keys)
        .agg(sorted_blocks.alias("blocks"))
        .select(*keys, *map(merge_field, value_fields))
    )


def passthrough_columns(documents: DataFrame) -> list[str]:
    """Return the columns that multiplication passes through unchanged."""
    return [name for name in documents.columns if name != "terms"]


def slot_to_block(slot_col: str) -> Column:
    """Return the index of the block that contains a slot."""
    return F.floor(F.col(slot_col) / BLOCK_SIZE).cast("int")


def slot_weight_sql(slot_col: str) -> str:
    """Return SQL for a row's weight at the slot in ``slot_col``, or null if it has none."""
    offset = f"int({slot_col} % {BLOCK_SIZE})"
    has_weight = f"block = {slot_col} div {BLOCK_SIZE} AND {_has_weight_sql(offset)}"
    return f"if({has_weight}, get(weights, bit_count(mask & ~shiftleft(-1L, {offset}))), NULL)"


def build_match_aggregates(n_slots: int) -> dict[str, list[str]]:
    """Build aggregates that sum the values with a weight in each slot and count the row copies."""
    matches = [
        f"if({_has_weight_sql(offset)}, value, NULL)" for offset in _places(n_slots)
    ]
    return {"matches": matches, "copies": ["_copies"]}


def count_blocks(n_slots: int) -> int:
    """Return the number of blocks needed; at least one, so that documents are never dropped."""
    return max(1, math.ceil(n_slots / BLOCK_SIZE))


def _places(n_slots: int) -> range:
    return range(min(max(n_slots, 1), BLOCK_SIZE))


def _full_mask() -> Column:
    return F.lit(-1).cast("bigint").alias("mask")


def _has_weight_sql(offset: int | str) -> str:
    return f"(mask & shiftleft(1L, {offset})) != 0"


def _weight_sql(offset: int) -> str:
    """Return SQL for the weight at ``offset``, indexed by the number of set mask bits below it."""
    return f"get(weights, bit_count(mask & {2**offset - 1}L))"


def _sums_to_array(sum_exprs: Iterable[str]) -> Column:
    # Build one SQL string, because hundreds of Column calls would each need a JVM round trip.
    return F.expr(
        "array(" + ", ".join(f"coalesce({expr}, 0D)" for expr in sum_exprs) + ")"
    )


def _is_weighted(documents: DataFrame) -> bool:
    """Return whether the terms carry values, meaning they are already aggregated."""
    return isinstance(documents.schema["terms"].dataType.elementType, StructType)


def _explode_entries(documents: DataFrame, n_slots: int) -> DataFrame:
    """Explode to one row per document, block and term; an empty document gets one null term.

    To detect duplicates, each entry carries a hash of its source row's terms, and only the first
    entry of a row adds to ``_copies``.
    """
    columns = [*passthrough_columns(documents), "block"]
    blocks = F.sequence(F.lit(0), F.lit(count_blocks(n_slots) - 1))
    rows = documents.withColumn("_hash", F.hash("terms")).withColumn(
        "block", F.explode(blocks)
    )
    entries = rows.select("*", F.posexplode_outer("terms").alias("_place", "_entry"))
    if _is_weighted(documents):
        term, value = "_entry.term", "double(_entry.value)"
    else:
        term, value = "_entry", "double(_entry IS NOT NULL)"
    return entries.selectExpr(
        *(f"`{name}`" for name in columns),
        f"{term} AS term",
        *(f"{value} AS {name}" for name in ("value", "length")),
        "if(_place > 0, 0D, 1D) AS _copies",
        *(f"_hash AS {name}" for name in ("_lowest_hash", "_highest_hash")),
    )


def _rescale_duplicate_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rescale the sums so duplicate rows count once; fail if different texts share a key."""
    error_message = F.concat(
        F.lit("different texts share the key "), F.to_json(F.struct(*keys[:-1]))
    )
    validated = sums.where(
        F.assert_true(F.expr("_lowest_hash = _highest_hash"), error_message).isNull()
    )
    return validated.withColumns(
        {
            "sums": F.expr(
                "if(_copies = 1, sums, transform(sums, total -> total / _copies))"
            ),
            "length": F.expr("length / _copies"),
        }
    )
