"""Streaming jobs that update a corpus and its class totals from new files and change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordvote.functions.keys import parse_document_path, path_problem
from wordvote.functions.text import count_tokens, decode_utf8, word_lines
from wordvote.operators import changes as change_log
from wordvote.operators.checkpoints import materialize
from wordvote.operators.corpus import filter_labelled
from wordvote.operators.model import class_priors
from wordvote.sources.tables import SCHEMAS
from wordvote.streaming.arrivals import mark_as_streaming_output, for_each_batch, start
from wordvote.streaming.outputs import (
    BatchTable,
    VersionedAggregate,
    append_all,
    sum_by_keys,
)
from wordvote.streaming.tracking import (
    get_latest_events,
    get_previous_events,
    track_documents,
)

STATUS_ACCEPTED = "taken"
ARRIVED_FILES_SCHEMA = "file_path string, pack string, label string, doc_name string, text string, status string"

_STATES_SCHEMA = (
    "doc_id bigint, "
    "latest struct<changed_at: timestamp, change_id: bigint, label: string, n_tokens: bigint>"
)
# The initial corpus snapshot is stored as a synthetic batch that precedes batch 0.
_INITIAL_BATCH_ID = -1


def stream_pack_files(
    files: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Clean raw files (file_path, content) as they arrive and append them to a corpus table.

    Skipped files are recorded in separate ``status`` partitions, one per skip reason.
    """
    skip_reason = path_problem(F.col("file_path"))
    parsed = files.select(
        "file_path",
        *parse_document_path("file_path"),
        F.when(skip_reason.isNull(), word_lines(decode_utf8("content"))).alias("text"),
        F.coalesce(skip_reason, F.lit(STATUS_ACCEPTED)).alias("status"),
    )
    writer = (
        parsed.writeStream.format("parquet").partitionBy("status").option("path", path)
    )
    return start(files.sparkSession, writer, path, every)


def read_packed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the corpus written by `stream_pack_files`: pack, label, doc_name and text."""
    df = spark.read.schema(ARRIVED_FILES_SCHEMA).parquet(path)
    return df.where(F.col("status") == STATUS_ACCEPTED).select(
        "pack", "label", "doc_name", "text"
    )


def read_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file_path`` and ``status`` of the files skipped by `stream_pack_files`."""
    df = spark.read.schema(ARRIVED_FILES_SCHEMA).parquet(path)
    return df.where(F.col("status") != STATUS_ACCEPTED).select("file_path", "status")


def stream_corpus_changes(
    corpus: DataFrame, changes: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each class's document count, token count and prior from out-of-order changes.

    The corpus is read once, on the first run, and stored as a label and token count per document.
    A deleted document stays in the state as a tombstone, so a late, older change cannot restore it.
    """
    spark = changes.sparkSession
    totals = _class_totals_table(spark, path)
    history = BatchTable(spark, f"{path}/documents", _STATES_SCHEMA)

    def to_events(states: DataFrame, event_col: str) -> DataFrame:
        state = F.struct(
            "changed_at", "change_id", "label", count_tokens("text").alias("n_tokens")
        )
        return states.select("doc_id", state.alias(event_col))

    def to_deltas(states: DataFrame, event_col: str, sign: int) -> DataFrame:
        return filter_labelled(states.select(f"{event_col}.*")).select(
            "label",
            F.lit(sign).alias("n_docs"),
            (sign * F.col("n_tokens")).alias("n_tokens"),
        )

    def process_batch(
        batch_id: int, doc_states: DataFrame, rejected: DataFrame
    ) -> None:
        previous = get_previous_events(
            doc_states, history, batch_id, otherwise=_INITIAL_BATCH_ID
        )
        deltas = to_deltas(doc_states, "latest", 1).unionByName(
            to_deltas(previous, "previous", -1)
        )
        rows_by_table = {
            history: get_latest_events(doc_states, batch_id),
            _rejected_changes_table(spark, path): rejected,
        }
        append_all(batch_id, rows_by_table)
        totals.add(batch_id + 1, deltas)

    mark_as_streaming_output(spark, path)
    initial_events = to_events(change_log.corpus_to_states(corpus), "latest")
    history.append(_INITIAL_BATCH_ID, initial_events.sortWithinPartitions("doc_id"))
    totals.add(0, to_deltas(history.read([_INITIAL_BATCH_ID]), "latest", 1))
    doc_states = track_documents(
        to_events(change_log.changes_to_states(changes), "event")
    )
    return for_each_batch(
        [doc_states, change_log.get_rejected_changes(changes)],
        process_batch,
        path,
        every,
    )


def read_class_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the totals written by `stream_corpus_changes`: label, n_docs, n_tokens and prior."""
    return _class_totals_table(spark, path).saved()


def read_rejected_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read the changes that `stream_corpus_changes` rejected for having an unknown type."""
    return _rejected_changes_table(spark, path).read().drop("batch_id").distinct()


def _class_totals_table(spark: SparkSession, path: str) -> VersionedAggregate:
    def combine(df: DataFrame) -> DataFrame:
        return class_priors(materialize(sum_by_keys("label")(df.drop("prior"))))

    schema = "label string, n_docs bigint, n_tokens bigint, prior double"
    return VersionedAggregate(spark, path, "class_totals", schema, combine)


def _rejected_changes_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, f"{path}/rejected", SCHEMAS["corpus_changes"])
