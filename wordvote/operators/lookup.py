"""Join a large, skewed fact table to a lookup table of unknown size.

All broadcasts in the library go through this module, which tracks the size of the broadcast data.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from wordvote.operators.checkpoints import materialize, measure
from wordvote.session import get_broadcast_budget

# Fraction of rows sampled to detect hot keys. Affects the query plan, never the result.
HOT_KEY_SAMPLE_FRACTION = 0.01

# Estimated Spark storage overhead per row and per field.
_ROW_BYTES = 16
_FIELD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one row per key, and upper bounds on its size."""

    frame: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    n_bytes: int
    widest_values: int

    @classmethod
    def of(cls, df: DataFrame, *keys: str, as_table: bool = False) -> Lookup:
        """Materialize ``df`` and measure its size. ``keys`` must uniquely identify its rows."""
        value_cols = [name for name in df.columns if name not in keys]
        df, stats = measure(
            df,
            as_table,
            n_rows=F.count("*"),
            n_bytes=F.sum(_estimate_row_bytes(df, df.columns)),
            widest_values=F.max(_estimate_row_bytes(df, value_cols)),
        )
        return cls(
            df,
            keys,
            stats["n_rows"],
            stats["n_bytes"] or 0,
            stats["widest_values"] or 0,
        )

    def rearranged(self, df: DataFrame, *keys: str) -> Lookup:
        """Build a lookup from a regrouped or indexed version of this table, at most twice its size.

        Skips materializing and measuring ``df`` if that upper bound fits the broadcast budget.
        """
        estimated = Lookup(df, keys, self.n_rows, 2 * self.n_bytes, 2 * self.n_bytes)
        return estimated if estimated.fits else Lookup.of(df, *keys)

    @property
    def fits(self) -> bool:
        """Whether the whole table fits the broadcast budget."""
        return self.n_bytes <= get_broadcast_budget(self.frame.sparkSession)

    def join(
        self,
        facts: DataFrame,
        how: str = "inner",
        facts_sample: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts`` (left side) to this table: ``inner``, ``left``, ``semi`` or ``anti``.

        Broadcasts the table if it fits the budget, and otherwise uses `split` to handle skew.
        ``facts_sample`` is used to detect hot keys. Pass it when a sample can be drawn more cheaply
        than by computing all of ``facts``.
        """
        if self.fits:
            return self.join_unskewed(facts, how)
        return self.split(
            sample_for_hot_keys(facts) if facts_sample is None else facts_sample
        ).join(facts, how)

    def join_unskewed(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Like `join`, but skip hot key detection for facts known to have few rows per key."""
        table = F.broadcast(self.frame) if self.fits else self.frame.hint("merge")
        return facts.join(table, list(self.keys), how)

    def split(self, facts_sample: DataFrame) -> HotKeys:
        """Find hot keys, whose fraction of the facts is at least their row's fraction of the budget.

        The fractions sum to 1, so the lookup rows for all hot keys together fit the broadcast
        budget. Broadcasting them avoids shuffling the matching facts. The remaining facts have no
        frequent keys, so a shuffle join partitions them evenly.
        """
        key_counts, stats = measure(
            facts_sample.groupBy(*self.keys).count(), total=F.sum("count")
        )
        allotted_bytes = (
            F.col("count")
            / (stats["total"] or 1)
            * get_broadcast_budget(facts_sample.sparkSession)
        )
        required_bytes = _estimate_row_bytes(key_counts, self.keys) + self.widest_values
        return HotKeys(
            materialize(
                key_counts.where(allotted_bytes >= required_bytes).drop("count")
            ),
            self.frame,
        )

    def narrowed_to(self, facts: DataFrame) -> Lookup:
        """Prune an oversized table to the keys of a small ``facts`` to avoid shuffling the rest."""
        if self.fits:
            return self
        return Lookup.of(
            filter_by_keys(self.frame, facts.select(*self.keys)), *self.keys
        )


@dataclass(frozen=True)
class HotKeys:
    """The frequent join ``keys`` of a fact table, whose ``table`` rows fit the broadcast budget."""

    keys: DataFrame
    table: DataFrame

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join facts to the table, with a broadcast for hot keys and a shuffle for the rest."""
        cold_joined = self.cold_facts(facts).join(
            self.table.hint("merge"), self.keys.columns, how
        )
        return self.join_hot(self.hot_facts(facts), how).unionByName(cold_joined)

    def join_hot(self, facts: DataFrame, how: str) -> DataFrame:
        """Broadcast join facts to the table's rows for the hot keys."""
        hot_rows = self.table.join(F.broadcast(self.keys), self.keys.columns, "semi")
        return facts.join(F.broadcast(hot_rows), self.keys.columns, how)

    def hot_facts(self, facts: DataFrame) -> DataFrame:
        """Return the facts with a hot or null key. Null keys never match, so need no shuffle."""
        return self._marked(facts).where(F.col("_stays")).drop("_stays")

    def cold_facts(self, facts: DataFrame) -> DataFrame:
        """Return the facts whose key is neither hot nor null."""
        return self._marked(facts).where(~F.col("_stays")).drop("_stays")

    def _marked(self, facts: DataFrame) -> DataFrame:
        flagged_keys = F.broadcast(self.keys.withColumn("_stays", F.lit(True)))
        is_hot_or_null = reduce(
            operator.or_, map(F.isnull, self.keys.columns), F.isnotnull("_stays")
        )
        return facts.join(flagged_keys, self.keys.columns, "left").withColumn(
            "_stays", is_hot_or_null
        )


def sample_for_hot_keys(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection."""
    return df.sample(fraction=HOT_KEY_SAMPLE_FRACTION, seed=0)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join a keyed table to ``keys_df``, without shuffling it if the keys can be broadcast.

    If the first key is an integer, its range is also pushed down to the scan. When ids increase
    over time, a lookup of recent ids can then skip older Parquet files.
    """
    first_key = keys_df.columns[0]
    observation = Observation()
    if not isinstance(keys_df.schema[first_key].dataType, IntegralType):
        return Lookup.of(keys_df.distinct(), *keys_df.columns).join_unskewed(df, "semi")
    distinct_keys = keys_df.distinct().observe(
        observation, F.min(first_key).alias("low"), F.max(first_key).alias("high")
    )
    key_lookup = Lookup.of(distinct_keys, *keys_df.columns)
    in_range = F.col(first_key).between(
        F.lit(observation.get["low"]), F.lit(observation.get["high"])
    )
    return key_lookup.join_unskewed(df.where(in_range), "semi")


def _estimate_row_bytes(df: DataFrame, columns: Sequence[str]) -> Column:
    size_exprs = (
        _value_bytes_sql(f"`{name}`", df.schema[name].dataType) for name in columns
    )
    return F.expr(" + ".join([f"{_ROW_BYTES}L", *size_exprs]))


def _value_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of a value in a row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        payload_size = " + ".join(
            _value_bytes_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_size = f"(array_size({expr}) + 1) * {_FIELD_BYTES}"
    elif isinstance(data_type, ArrayType):
        element_size = _value_bytes_sql("item", data_type.elementType)
        payload_size = f"aggregate({expr}, {_FIELD_BYTES}, (total, item) -> total + {element_size})"
    elif isinstance(data_type, AtomicType):
        return str(_FIELD_BYTES)
    else:
        raise TypeError(f"cannot bound the size of a {data_type.simpleString()}")
    return f"zeroifnull({payload_size}) + {2 * _FIELD_BYTES}"
