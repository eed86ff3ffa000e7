"""Streaming classification with a fixed model, and monitoring of the predictions.

``documents`` and ``reviews`` are streams of the standard tables ``incoming_docs`` and
``label_reviews``. Duplicate deliveries count once; see `deduplicate_stream` for ``dedup_window``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordvote.functions.dates import seconds_between, utc_day
from wordvote.operators.checkpoints import materialize
from wordvote.operators.classification import naive_bayes
from wordvote.operators.corpus import frequency_table, filter_labelled, with_terms
from wordvote.operators.evaluation import is_correct
from wordvote.operators.lookup import Lookup
from wordvote.operators.model import Model
from wordvote.operators.scorer import Scorer
from wordvote.streaming.arrivals import for_each_batch, deduplicate_stream
from wordvote.streaming.outputs import (
    SAVE_EVERY,
    BatchTable,
    VersionedAggregate,
    sum_by_keys,
)
from wordvote.streaming.tracking import (
    earlier_batch_ids,
    get_first_deliveries,
    track_documents,
)

_PREDICTIONS_SCHEMA = "doc_id bigint, feed string, predicted string, score double"
_TERMS_SCHEMA = (
    "term string, n_docs bigint, n_tokens bigint, first_day date, last_day date"
)


def stream_classify(
    documents: DataFrame,
    model: Model,
    path: str,
    trigger_interval: str | None = None,
    dedup_window: str | None = None,
) -> StreamingQuery:
    """Write each document's class and score exactly once, to the table ``path/predictions``."""
    scorer = naive_bayes(model)
    output_table = BatchTable(
        documents.sparkSession, f"{path}/predictions", _PREDICTIONS_SCHEMA
    )

    def process_batch(batch_id: int, batch: DataFrame) -> None:
        predictions = predict_batch(scorer, batch, "doc_id", "feed")
        output_table.append(
            batch_id, predictions.select("doc_id", "feed", "predicted", "score")
        )

    stream = deduplicate_stream(
        documents.select("doc_id", "feed", "text"), "doc_id", within=dedup_window
    )
    return for_each_batch([stream], process_batch, path, trigger_interval)


def read_stream_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `stream_classify`: doc_id, feed, predicted and score."""
    return (
        BatchTable(spark, f"{path}/predictions", _PREDICTIONS_SCHEMA)
        .read()
        .drop("batch_id")
    )


def stream_class_mix(
    documents: DataFrame,
    model: Model,
    path: str,
    trigger_interval: str | None = None,
    dedup_window: str | None = None,
    late_threshold: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Count documents per class and UTC publication day, updating past days with late data."""
    scorer = naive_bayes(model)
    totals = _daily_counts_table(documents.sparkSession, path)

    def process_batch(batch_id: int, batch: DataFrame) -> None:
        predictions = predict_batch(scorer, batch, "doc_id", "event_day", "is_late")
        counts = predictions.groupBy("event_day", "predicted").agg(
            F.count("*").alias("n_docs"), F.count_if("is_late").alias("n_late")
        )
        totals.add(batch_id + 1, counts)

    delay = seconds_between("published_at", "queued_at")
    dated_docs = documents.select(
        "doc_id",
        "text",
        utc_day(F.coalesce("published_at", "queued_at")).alias("event_day"),
        (delay > late_threshold.total_seconds()).alias("is_late"),
    )
    stream = deduplicate_stream(dated_docs, "doc_id", within=dedup_window)
    return for_each_batch([stream], process_batch, path, trigger_interval)


def read_class_mix(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `stream_class_mix`: event_day, predicted, n_docs and n_late."""
    return _daily_counts_table(spark, path).saved()


def stream_new_terms(
    documents: DataFrame,
    vocabulary: DataFrame,
    path: str,
    trigger_interval: str | None = None,
    dedup_window: str | None = None,
    min_docs: int = 3,
    save_every: int = SAVE_EVERY,
) -> StreamingQuery:
    """Maintain running counts of the out-of-vocabulary terms in a document stream.

    Terms in at least ``min_docs`` documents are saved to the table ``path/new_terms`` after every
    ``save_every`` batches and when a run ends.
    """
    vocab_lookup = Lookup.of(vocabulary.select("term"), "term")
    per_batch, totals = _unknown_term_tables(documents.sparkSession, path)
    totals = replace(
        totals, derived={"new_terms": partial(_filter_by_min_docs, min_docs=min_docs)}
    )

    def process_batch(batch_id: int, batch: DataFrame) -> None:
        day = utc_day("queued_at")
        doc_term_stats = frequency_table(batch).select(
            "term",
            F.col("occurrences").alias("n_tokens"),
            F.lit(1).alias("n_docs"),
            day.alias("first_day"),
            day.alias("last_day"),
        )
        terms = materialize(_merge_term_stats(doc_term_stats))
        per_batch.append(
            batch_id, vocab_lookup.narrowed_to(terms).join_unskewed(terms, "anti")
        )

    stream = deduplicate_stream(
        documents.select("doc_id", "queued_at", "text"), "doc_id", within=dedup_window
    )
    save_totals = partial(totals.catch_up, per_batch)
    return for_each_batch(
        [stream], process_batch, path, trigger_interval, save_totals, save_every
    )


def read_new_terms(spark: SparkSession, path: str, min_docs: int = 3) -> DataFrame:
    """Read the terms that `stream_new_terms` has found in at least ``min_docs`` documents."""
    per_batch, totals = _unknown_term_tables(spark, path)
    return _filter_by_min_docs(totals.current(per_batch), min_docs)


def stream_review_accuracy(
    documents: DataFrame,
    reviews: DataFrame,
    model: Model,
    path: str,
    trigger_interval: str | None = None,
    dedup_window: str | None = None,
    max_review_delay: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """Track daily model accuracy against reviews made within ``max_review_delay`` of queueing.

    A review is counted in the first batch in which both it and its document are available. A
    stream-stream join would give the same result, but would skew the state by holding all reviews
    of a document in one task. ``dedup_window`` applies to reviews; document state never expires.
    """
    scorer = naive_bayes(model)
    spark = documents.sparkSession
    (predictions, early_reviews), totals = _review_tables(
        spark, path
    ), _daily_accuracy_table(spark, path)

    def process_batch(
        batch_id: int,
        doc_batch: DataFrame,
        review_batch: DataFrame,
        doc_state: DataFrame,
    ) -> None:
        new_docs = get_first_deliveries(doc_batch, doc_state, batch_id)
        new_predictions = predict_batch(
            scorer, new_docs, "doc_id", "queued_at", keep_unscored=True
        )
        predictions.append(
            batch_id, new_predictions.select("doc_id", "queued_at", "predicted")
        )
        undelivered_ids = doc_state.where(F.isnull("delivered_in")).select("doc_id")
        early_reviews.append(
            batch_id, Lookup.of(undelivered_ids, "doc_id").join(review_batch, "semi")
        )

        newly_delivered = doc_state.where(F.col("delivered_in") == batch_id)
        matched_early_reviews = early_reviews.look_up(
            newly_delivered.select(
                "doc_id", F.explode(earlier_batch_ids(batch_id)).alias("batch_id")
            )
        )
        reviewed_keys = doc_state.dropna().select(
            "doc_id", F.col("delivered_in").alias("batch_id")
        )
        prediction_lookup = Lookup.of(predictions.look_up(reviewed_keys), "doc_id")
        delay = seconds_between("queued_at", "reviewed_at")
        counts = (
            prediction_lookup.join(review_batch.unionByName(matched_early_reviews))
            .where(delay.between(0, max_review_delay.total_seconds()))
            .groupBy(utc_day("reviewed_at").alias("review_day"))
            .agg(
                F.count("*").alias("n_reviews"),
                F.count_if(is_correct()).alias("n_right"),
            )
        )
        totals.add(batch_id + 1, counts)

    deduped_reviews = deduplicate_stream(
        filter_labelled(reviews), "review_id", within=dedup_window
    )
    streams = [
        documents.select("doc_id", "queued_at", "text"),
        deduped_reviews.select("doc_id", "label", "reviewed_at"),
        track_documents(
            filter_labelled(reviews).withColumnRenamed("review_id", "event"), documents
        ),
    ]
    return for_each_batch(streams, process_batch, path, trigger_interval)


def read_review_accuracy(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `stream_review_accuracy`: review_day, n_reviews, n_right and accuracy."""
    return _daily_accuracy_table(spark, path).saved()


def read_pending_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the reviews (doc_id, label, reviewed_at) whose document has not been delivered yet."""
    predictions, early_reviews = _review_tables(spark, path)
    return (
        early_reviews.read().drop("batch_id").join(predictions.read(), "doc_id", "anti")
    )


def predict_batch(
    scorer: Scorer, batch: DataFrame, *columns: str, keep_unscored: bool = False
) -> DataFrame:
    """Run `Scorer.predict` on the texts of one micro-batch without shuffling a large model."""
    documents = with_terms(batch, *columns)
    return scorer.narrowed_to(documents).predict(documents, keep_unscored)


def _daily_counts_table(spark: SparkSession, path: str) -> VersionedAggregate:
    schema = "event_day date, predicted string, n_docs bigint, n_late bigint"
    return VersionedAggregate(
        spark, path, "daily_counts", schema, sum_by_keys("event_day", "predicted")
    )


def _unknown_term_tables(
    spark: SparkSession, path: str
) -> tuple[BatchTable, VersionedAggregate]:
    totals = VersionedAggregate(
        spark, path, "unknown_terms", _TERMS_SCHEMA, _merge_term_stats
    )
    return BatchTable(spark, f"{path}/sightings", _TERMS_SCHEMA), totals


def _merge_term_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("term").agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def _filter_by_min_docs(terms: DataFrame, min_docs: int) -> DataFrame:
    return terms.where(F.col("n_docs") >= min_docs)


def _review_tables(spark: SparkSession, path: str) -> list[BatchTable]:
    schemas = {
        "predictions": "doc_id bigint, queued_at timestamp, predicted string",
        "early_reviews": "doc_id bigint, label string, reviewed_at timestamp",
    }
    return [
        BatchTable(spark, f"{path}/{name}", schema) for name, schema in schemas.items()
    ]


def _daily_accuracy_table(spark: SparkSession, path: str) -> VersionedAggregate:
    def merge_daily_accuracy(rows: DataFrame) -> DataFrame:
        daily_totals = sum_by_keys("review_day")(rows.drop("accuracy"))
        return daily_totals.withColumn(
            "accuracy", F.col("n_right") / F.col("n_reviews")
        )

    schema = "review_day date, n_reviews bigint, n_right bigint, accuracy double"
    return VersionedAggregate(
        spark, path, "daily_accuracy", schema, merge_daily_accuracy
    )
