"""Helpers for measuring shuffle and storage writes and for generating synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordvote.session import jvm_class


def measure_bytes_written(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> int:
    """Return the shuffle, checkpoint and table bytes written to build and collect a DataFrame."""

    def get_total_bytes_written() -> int:
        executor = jvm_class(spark, "org.apache.spark.executor.Executor")
        shuffle_bytes = (
            executor.executorSourceLocalModeOnly()
            .METRIC_SHUFFLE_BYTES_WRITTEN()
            .getCount()
        )
        fs_statistics = jvm_class(
            spark, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return shuffle_bytes + sum(stats.getBytesWritten() for stats in fs_statistics)

    bytes_before = get_total_bytes_written()
    build_df().collect()
    return get_total_bytes_written() - bytes_before


def measure_shuffle_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> int:
    """Return the shuffle bytes written to build and collect a DataFrame."""
    executor = jvm_class(spark, "org.apache.spark.executor.Executor")
    shuffle_counter = (
        executor.executorSourceLocalModeOnly().METRIC_SHUFFLE_BYTES_WRITTEN()
    )
    bytes_before = shuffle_counter.getCount()
    build_df().collect()
    return shuffle_counter.getCount() - bytes_before


def make_long_tailed_corpus(
    n_classes: int, n_docs: int, seed: int = 0, length: int = 40
) -> list[tuple]:
    """Generate (doc_id, label, text) rows with a few common terms and many rare ones.

    About half of the tokens are class-specific; the rest come from a shared vocabulary.
    """
    rng = random.Random(seed)

    def generate_text(label: str) -> str:
        ranks = (int(2000 ** rng.random() ** 2) for _ in range(length))
        return " ".join(f"{rng.choice([label, 'any'])}_{rank}" for rank in ranks)

    return [
        (i, f"c{i % n_classes}", generate_text(f"c{i % n_classes}"))
        for i in range(n_docs)
    ]
