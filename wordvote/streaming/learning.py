"""Incremental model training on streams.

Each batch appends count deltas to the table ``path/count_changes``. Every ``save_every`` batches,
and at the end of a run, the deltas are merged into the model saved at ``path`` and counts that sum
to 0 are dropped. The result is a regular model that any other job can load.
"""

from __future__ import annotations

from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordvote.operators.checkpoints import materialize
from wordvote.operators.classification import naive_bayes
from wordvote.operators.corpus import filter_labelled, unpack_records
from wordvote.operators.model import (
    Model,
    add_counts,
    class_totals,
    count_terms,
    signed_term_counts,
    vocabulary,
)
from wordvote.operators.scorer import Scorer
from wordvote.sources.models import MODEL_SCHEMAS, read_model_tables
from wordvote.sources.packs import TRAINING_PACK
from wordvote.streaming.arrivals import mark_as_streaming_output, for_each_batch
from wordvote.streaming.outputs import (
    SAVE_EVERY,
    BatchTable,
    VersionedAggregate,
    append_all,
)
from wordvote.streaming.serving import predict_batch
from wordvote.streaming.tracking import (
    get_first_deliveries,
    get_latest_events,
    get_previous_events,
    track_documents,
)

_REVIEWS = "doc_id bigint, latest struct<reviewed_at: timestamp, review_id: bigint, label: string>"
_PREDICTIONS = "doc_id bigint, predicted string, score double, model_version bigint"


def read_model(spark: SparkSession, path: str) -> Model:
    """Read the latest model of any job in this module, including deltas not yet merged."""
    deltas, saved_counts = _model_count_tables(spark, path)
    counts = saved_counts.current(deltas)
    return Model(counts, class_totals(counts), vocabulary(counts))


def stream_train(
    records: DataFrame,
    path: str,
    every: str | None = None,
    save_every: int = SAVE_EVERY,
) -> StreamingQuery:
    """Train a model incrementally on packed training records. Duplicates are counted again."""
    deltas, saved_counts = _model_count_tables(records.sparkSession, path)

    def process_batch(batch_id: int, corpus: DataFrame) -> None:
        deltas.append(batch_id, count_terms(corpus))

    corpus = unpack_records(records.where(F.col("pack") == TRAINING_PACK)).select(
        "label", "text"
    )
    save = partial(saved_counts.catch_up, deltas)
    return for_each_batch(
        [corpus], process_batch, path, every, save, save_every, stateful=False
    )


def stream_learn_from_reviews(
    documents: DataFrame,
    reviews: DataFrame,
    path: str,
    every: str | None = None,
    save_every: int = SAVE_EVERY,
) -> StreamingQuery:
    """Train on each document's latest review label, reassigning its counts if the label changes.

    A review can arrive at any time, so all texts are retained in the table ``path/documents``.
    """

    def process_batch(
        batch_id: int, deliveries: DataFrame, doc_states: DataFrame
    ) -> None:
        _store_new_documents(path, batch_id, deliveries, doc_states)
        _update_model_counts(path, batch_id, doc_states)

    deltas, saved_counts = _model_count_tables(documents.sparkSession, path)
    save = partial(saved_counts.catch_up, deltas)
    return for_each_batch(
        _track_reviewed_documents(documents, reviews),
        process_batch,
        path,
        every,
        save,
        save_every,
    )


def stream_classify_while_learning(
    documents: DataFrame,
    reviews: DataFrame,
    training: DataFrame,
    path: str,
    every: str | None = None,
    save_every: int = SAVE_EVERY,
) -> StreamingQuery:
    """Classify each new document with the latest saved model while updating it from reviews.

    The model is initialized from ``training``, which is read only on the first run. The scorer is
    built once per saved version. Each batch is classified before its reviews are applied, so a
    document never leaks into its own prediction. ``model_version`` is the number of batches
    included in the model.
    """
    spark = documents.sparkSession
    deltas, saved_counts = _model_count_tables(spark, path)

    @lru_cache(maxsize=1)
    def load_scorer(version: int) -> Scorer:
        return naive_bayes(read_model_tables(spark, saved_counts.folders[version]))

    def process_batch(
        batch_id: int, deliveries: DataFrame, doc_states: DataFrame
    ) -> None:
        new_docs = _store_new_documents(path, batch_id, deliveries, doc_states)
        version = saved_counts.version()
        predictions = predict_batch(
            load_scorer(version), new_docs, "doc_id", keep_unscored=True
        ).select(
            "doc_id",
            "predicted",
            "score",
            F.lit(version).cast("bigint").alias("model_version"),
        )
        _predictions_table(spark, path).append(batch_id, predictions)
        _update_model_counts(path, batch_id, doc_states)

    mark_as_streaming_output(spark, path)
    saved_counts.add(0, count_terms(training))
    save = partial(saved_counts.catch_up, deltas)
    return for_each_batch(
        _track_reviewed_documents(documents, reviews),
        process_batch,
        path,
        every,
        save,
        save_every,
    )


def read_live_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the predictions of `stream_classify_while_learning`; null where the model was empty."""
    return _predictions_table(spark, path).read().drop("batch_id")


def _model_count_tables(
    spark: SparkSession, path: str
) -> tuple[BatchTable, VersionedAggregate]:
    """Return the tables for the per-batch count deltas and the saved model."""
    schema = MODEL_SCHEMAS["term_counts"]
    derived = {"class_totals": class_totals, "vocabulary": vocabulary}
    saved_counts = VersionedAggregate(
        spark, path, "term_counts", schema, add_counts, derived
    )
    return BatchTable(spark, f"{path}/count_changes", schema), saved_counts


def _texts(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, f"{path}/documents", "doc_id bigint, text string")


def _predictions_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, f"{path}/predictions", _PREDICTIONS)


def _track_reviewed_documents(
    documents: DataFrame, reviews: DataFrame
) -> list[DataFrame]:
    """Return the document stream, which bypasses the state store, and the review state stream."""
    review_events = filter_labelled(reviews).withColumn(
        "event", F.struct("reviewed_at", "review_id", "label")
    )
    return [
        documents.select("doc_id", "text"),
        track_documents(review_events, documents),
    ]


def _store_new_documents(
    path: str, batch_id: int, deliveries: DataFrame, doc_states: DataFrame
) -> DataFrame:
    """Write the documents first delivered in this batch and read them back from storage."""
    texts = _texts(doc_states.sparkSession, path)
    new_docs = get_first_deliveries(deliveries, doc_states, batch_id)
    texts.append(batch_id, new_docs.sortWithinPartitions("doc_id"))
    return texts.read([batch_id])


def _update_model_counts(path: str, batch_id: int, doc_states: DataFrame) -> None:
    """Append count deltas for each delivered document whose label changes in this batch."""
    spark = doc_states.sparkSession
    history = BatchTable(spark, f"{path}/reviews", _REVIEWS)
    previous = get_previous_events(
        doc_states.where(F.col("delivered_in") < batch_id), history, batch_id
    )
    delivered = doc_states.where(F.isnotnull("delivered_in"))
    labels = delivered.join(previous, "doc_id", "left").select(
        "doc_id",
        F.col("delivered_in").alias("batch_id"),
        F.col("previous.label").alias("before"),
        F.col("latest.label").alias("after"),
    )
    relabelled = materialize(labels.where("before IS DISTINCT FROM after"))
    texts = _texts(spark, path).look_up(relabelled.select("doc_id", "batch_id"))
    signed_docs = relabelled.join(texts, "doc_id").selectExpr(
        "text", "stack(2, before, -1, after, 1) AS (label, sign)"
    )
    deltas, _ = _model_count_tables(spark, path)
    rows_by_table = {
        deltas: signed_term_counts(signed_docs),
        history: get_latest_events(doc_states, batch_id),
    }
    append_all(batch_id, rows_by_table)
