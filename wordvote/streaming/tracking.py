"""Per-document streaming state, used to look up a document's history from earlier batches.

The state is a streaming aggregation and holds no text: only the document's latest event, such as a
review, and the IDs of the batches it appeared in. All other data from those batches is stored in
the corresponding `BatchTable` partitions.
"""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.operators.lookup import filter_by_keys
from wordvote.streaming.outputs import BatchTable


def track_documents(
    events: DataFrame, deliveries: DataFrame | None = None
) -> DataFrame:
    """Return a stream with one state row for each document that appears in a batch.

    ``events`` must have doc_id and a non-null ``event`` column. In the output, ``latest`` is the
    maximum event, ``event_batches`` lists the batches with events for the document, and
    ``delivered_in`` is the first batch in which ``deliveries`` contained it. The maximum is
    unaffected by ordering and duplicates, and rows for a hot key are aggregated map-side.
    """
    df = events.select("doc_id", "event")
    is_event = F.isnotnull("event")
    if deliveries is not None:
        df = df.unionByName(deliveries.select("doc_id"), allowMissingColumns=True)
    return (
        df.withColumn("batch_id", _current_batch_id())
        .groupBy("doc_id")
        .agg(
            F.max("event").alias("latest"),
            F.collect_set(F.when(is_event, F.col("batch_id"))).alias("event_batches"),
            F.min(F.when(~is_event, F.col("batch_id"))).alias("delivered_in"),
        )
    )


def get_first_deliveries(
    deliveries: DataFrame, doc_states: DataFrame, batch_id: int
) -> DataFrame:
    """Return one row for each document first delivered in this batch."""
    new_doc_ids = doc_states.where(F.col("delivered_in") == batch_id).select("doc_id")
    return filter_by_keys(deliveries, new_doc_ids).dropDuplicates(["doc_id"])


def earlier_batch_ids(batch_id: int) -> Column:
    """Return ``event_batches`` without the current batch."""
    return F.array_remove("event_batches", batch_id)


def get_previous_events(
    doc_states: DataFrame,
    history: BatchTable,
    batch_id: int,
    otherwise: int | None = None,
) -> DataFrame:
    """Return each document's latest event before this batch, if any, as ``previous``.

    ``history`` must contain the output of `get_latest_events` for every earlier batch. Documents
    with no events in those batches are looked up in the fallback partition ``otherwise``.
    """
    previous_batch_id = F.coalesce(
        F.array_max(earlier_batch_ids(batch_id)), F.lit(otherwise)
    )
    lookup_keys = doc_states.select(
        "doc_id", previous_batch_id.alias("batch_id")
    ).dropna()
    return history.look_up(lookup_keys).withColumnRenamed("latest", "previous")


def get_latest_events(doc_states: DataFrame, batch_id: int) -> DataFrame:
    """Return the doc_id and ``latest`` event of each document with an event in this batch."""
    updated = doc_states.where(F.array_contains("event_batches", batch_id))
    return updated.select("doc_id", "latest").sortWithinPartitions("doc_id")


def _current_batch_id() -> Column:
    """Read the micro-batch ID from the task context, since Spark has no SQL function for it."""

    def get_batch_id(doc_ids: pd.Series) -> pd.Series:
        batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
        return pd.Series(batch_id, doc_ids.index)

    return F.pandas_udf(get_batch_id, "bigint")("doc_id")
