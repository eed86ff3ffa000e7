"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wordvote.session import new_scratch_folder, get_shared_folder, run_concurrently

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(frame: DataFrame, as_table: bool = False) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory, truncating its lineage.

    A checkpoint inherits the optimizer's size estimate, which every join multiplies. In a loop that
    joins its state to data derived from it, estimates soon reach millions of digits and dominate
    the runtime. Writing one step with ``as_table`` resets the estimate to the size of its files.
    """
    spark = frame.sparkSession
    if as_table:
        path = new_scratch_folder(spark)
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)
    get_shared_folder(spark)
    return frame.checkpoint()


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    get_shared_folder(frames[0].sparkSession)
    return run_concurrently(
        frames[0].sparkSession, (frame.checkpoint for frame in frames)
    )


def measure(
    frame: DataFrame, as_table: bool = False, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the named aggregates in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(frame.observe(observation, *metrics), as_table), observation.get


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
