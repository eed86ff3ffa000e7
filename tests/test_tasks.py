"""Tests for the size of the Arrow batches passed to Python tasks."""

from pyspark.sql import functions as F

from wordvote.tasks import map_partitions

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def collect_batch_sizes(session):
    texts_df = session.range(3000, numPartitions=1).select(
        F.lpad("id", 8000, "x").alias("text")
    )
    sizes_df = map_partitions(
        texts_df, lambda batches: ({"n": [b.nbytes]} for b in batches), "n long"
    )
    return [row.n for row in sizes_df.collect()]


def test_long_texts_are_split_into_small_batches_without_data_loss(spark):
    sizes = collect_batch_sizes(spark.newSession())
    assert sum(sizes) >= 3000 * 8000 and max(sizes) < 5 * 2**20


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "64m")
    assert (
        len(collect_batch_sizes(session)) == 1
        and session.conf.get(MAX_BATCH_BYTES_KEY) == "64m"
    )
