"""Helpers for reading streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordvote.operators.checkpoints import materialize
from wordvote.session import is_single_machine
from wordvote.sources import storage
from wordvote.sources.tables import SCHEMAS, empty_table
from wordvote.sources.versions import (
    COMMIT_MARKERS_FOLDER,
    STREAM_CHECKPOINT,
    mark_as_output,
    is_streaming_output,
)

# Use the RocksDB state store unless the session overrides it. State grows with the stream, and
# Spark's default provider would keep all of it on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the schema of a standard table."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files that are more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def deduplicate_stream(
    stream: DataFrame, *keys: str, within: str | None = None
) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Spark's streaming deduplication has no map-side step, so all duplicates of a row would be sent
    to one task. To limit skew, each Arrow batch is deduplicated before the shuffle.

    If duplicates are known to arrive ``within`` an interval, such as ``"14 days"``, keys expire
    after that interval and the state stays bounded. The watermark uses processing time, so no row
    is dropped as late, but a duplicate that arrives after its key expires is treated as new.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    pre_deduplicated = stream.mapInArrow(deduplicate_batches, stream.schema)
    if not within:
        return pre_deduplicated.dropDuplicates(list(keys))
    timestamped = pre_deduplicated.withColumn("_arrived", F.current_timestamp())
    watermarked = timestamped.withWatermark("_arrived", within)
    return watermarked.dropDuplicatesWithinWatermark(list(keys)).drop("_arrived")


def mark_as_streaming_output(spark: SparkSession, path: str) -> None:
    """Mark a path as the output of a streaming job, if it is that already or holds nothing."""
    if not is_streaming_output(spark, path) and set(
        storage.list_child_names(spark, path)
    ) - {COMMIT_MARKERS_FOLDER}:
        # Batch IDs would restart at 0, and the new batches would be skipped as replays.
        raise FileExistsError(f"{path} holds output but no checkpoint to resume from")
    mark_as_output(spark, path)
    storage.make_folder(spark, f"{path}/{STREAM_CHECKPOINT}")


def for_each_batch(
    streams: Sequence[DataFrame],
    process_batch: Callable[..., None],
    path: str,
    every: str | None,
    save: Callable[[], None] = lambda: None,
    save_every: int = 1,
    stateful: bool = True,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch with its ID and one DataFrame per stream.

    If ``stateful`` is set, the batch is materialized first, so Spark's state is updated exactly
    once regardless of what ``process_batch`` reads. ``save`` is called every ``save_every``
    batches. ``every`` is the trigger interval; without it, this function blocks until the query
    has processed all available data, then calls ``save`` and returns the query.
    """
    if save_every < 1:
        raise ValueError("save_every must be at least 1")
    spark = streams[0].sparkSession
    wrapped = (
        stream.select(F.struct("*").alias(f"_{i}")) for i, stream in enumerate(streams)
    )
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), wrapped)

    def dispatch_batch(batch: DataFrame, batch_id: int) -> None:
        # The union rebinds the batch to the caller's session, where adaptive execution is enabled.
        df = empty_table(spark, batch.schema).unionByName(batch)
        df = materialize(df) if stateful else df
        process_batch(
            batch_id,
            *(df.where(F.isnotnull(name)).select(f"{name}.*") for name in df.columns),
        )
        if (batch_id + 1) % save_every == 0:
            save()

    mark_as_streaming_output(spark, path)
    query = start(
        spark,
        unioned.writeStream.outputMode("update").foreachBatch(dispatch_batch),
        path,
        every,
    )
    if not every:
        query.awaitTermination()
        save()
    return query


def start(
    spark: SparkSession, writer: DataStreamWriter, path: str, every: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint inside the output path, so the two stay in sync."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = dict(STATE_STORE_SETTINGS)
    if is_single_machine(spark):
        # State partitions are never coalesced, so the default of 200 would open 200 state stores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{path}/{STREAM_CHECKPOINT}"
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
