"""Partition sizing based on text volume, for operations that greatly expand their input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordvote.operators.checkpoints import measure
from wordvote.operators.corpus import filter_labelled
from wordvote.operators.lookup import Lookup
from wordvote.operators.ranking import with_running_totals
from wordvote.session import jvm_class
from wordvote.tasks import n_parts

# Counting words and word pairs needs tens of bytes of task memory per byte of input text.
TEXT_BYTES_PER_PART = 4 * 2**20

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MERGED_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def partition_by_id(corpus: DataFrame) -> tuple[DataFrame, int]:
    """Return the corpus split by doc_id at about `TEXT_BYTES_PER_PART`, and the partition count."""
    n_partitions = n_parts(
        corpus.sparkSession, corpus.agg(_text_bytes()).first()[0], TEXT_BYTES_PER_PART
    )
    return corpus.repartition(n_partitions, "doc_id"), n_partitions


def partition_by_class(corpus: DataFrame) -> tuple[DataFrame, int]:
    """Like `partition_by_id`, but for labelled documents only, with few classes per partition.

    Classes get contiguous byte ranges that are split into equal partitions, so a large class spans
    many. Map-side aggregation by class and term is then more effective than with mixed classes.
    """
    corpus = filter_labelled(corpus)
    sizes, metrics = measure(
        corpus.groupBy("label").agg(_text_bytes().alias("_size")),
        n_bytes=F.sum("_size"),
    )
    n_partitions = n_parts(corpus.sparkSession, metrics["n_bytes"], TEXT_BYTES_PER_PART)
    if n_partitions == 1:
        return corpus, n_partitions
    ranges = Lookup.of(
        with_running_totals(sizes, [], ["label"], {"_end": "_size"}), "label"
    )
    # Include doc_id in the hash, if present, to spread duplicate texts across partitions.
    row_hash = F.xxhash64(
        *(name for name in ("doc_id", "text") if name in corpus.columns)
    )
    offset = F.col("_end") - 1 - F.pmod(row_hash, "_size")
    partition_id = (offset / metrics["n_bytes"] * n_partitions).cast("int")
    return (
        ranges.join(corpus)
        .repartitionById(n_partitions, partition_id)
        .drop("_size", "_end"),
        n_partitions,
    )


@contextmanager
def shuffling_into(spark: SparkSession, at_least: int) -> Iterator[None]:
    """Temporarily raise the number of shuffle partitions to ``at_least``, if it is lower.

    Also cap AQE partition coalescing at `TEXT_BYTES_PER_PART`. The default of 64 MB would merge
    many partitions back into a single task.
    """
    original_conf = {
        name: spark.conf.get(name) for name in (PARTITIONS_SETTING, MERGED_SIZE_SETTING)
    }
    java_utils = jvm_class(spark, "org.apache.spark.network.util.JavaUtils")
    advisory_bytes = java_utils.byteStringAsBytes(original_conf[MERGED_SIZE_SETTING])
    spark.conf.set(
        PARTITIONS_SETTING, max(int(original_conf[PARTITIONS_SETTING]), at_least)
    )
    spark.conf.set(MERGED_SIZE_SETTING, min(advisory_bytes, TEXT_BYTES_PER_PART))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _text_bytes() -> Column:
    """Sum a group's text size in bytes, adding one per row so that empty texts still count."""
    return F.sum(F.zeroifnull(F.octet_length("text")) + 1)
