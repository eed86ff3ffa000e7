"""Ranks and running totals within groups that may be far too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wordvote.operators.checkpoints import materialize, measure
from wordvote.operators.lookup import Lookup

# Tables with at most this many rows are ranked with a plain window function in a single task.
ONE_TASK_ROWS = 5_000

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes a small `row_number` limit below the shuffle, so each input partition sends at
    most ``count`` rows per group. Above Spark's threshold, a salted first pass does the same.
    """

    def take_top_n(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return rows.withColumn(rank_col, F.row_number().over(window)).where(
            F.col(rank_col) <= count
        )

    spark = df.sparkSession
    if count > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64(*df.columns), F.lit(spark.sparkContext.defaultParallelism)
        )
        df = take_top_n(df, *group_cols, salt).drop(rank_col)
    return take_top_n(df, *group_cols)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    totals: Mapping[str, Column | str],
    n_rows: int | None = None,
) -> DataFrame:
    """Add inclusive running totals of the given integer columns within each group.

    Rows are range-partitioned evenly, regardless of group skew. Each range is summed
    independently and then offset by the subtotals of the preceding ranges.

    Group columns must not be null and ``order_by`` must be unique within a group. Pass ``n_rows``
    if the DataFrame is already materialized and counted.
    """
    if n_rows is None:
        df, metrics = measure(df, n_rows=F.count("*"))
        n_rows = metrics["n_rows"]
    if n_rows <= ONE_TASK_ROWS:
        window = _cumulative_window(0, group_cols, order_by)
        return df.coalesce(1).withColumns(
            {n: F.sum(v).over(window) for n, v in totals.items()}
        )

    range_keys = [*group_cols, "_range"]
    ranged = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged = materialize(ranged)
    # One row per range, plus one for every group that starts within a range.
    subtotals = ranged.groupBy(*range_keys).agg(
        *(F.sum(v).alias(n) for n, v in totals.items())
    )
    preceding = _cumulative_window(-1, group_cols, ["_range"])
    offsets = (subtotals if group_cols else subtotals.repartition(1)).select(
        *range_keys,
        *(
            F.zeroifnull(F.sum(name).over(preceding)).alias(f"_{name}")
            for name in totals
        ),
    )
    window = _cumulative_window(0, range_keys, order_by)
    sums = {
        name: F.col(f"_{name}") + F.sum(value).over(window)
        for name, value in totals.items()
    }
    return (
        Lookup.of(offsets, *range_keys)
        .join(ranged)
        .withColumns(sums)
        .select(*df.columns, *totals)
    )


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    name: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group."""
    numbered = with_running_totals(df, group_cols, order_by, {name: F.lit(1)}, n_rows)
    return numbered.withColumn(name, F.col(name) - 1)


def _cumulative_window(
    last: int, group_cols: Sequence[str], order_by: SortOrder
) -> WindowSpec:
    """Build a cumulative window. Without group columns, the input must be in a single partition."""
    window = Window.partitionBy(*group_cols or [F.spark_partition_id()]).orderBy(
        *order_by
    )
    return window.rowsBetween(Window.unboundedPreceding, last)
