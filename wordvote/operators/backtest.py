"""Backtest of nightly retraining over a queue of documents and their reviews.

Models are not retrained from scratch. Each review is converted to dated deltas: rows holding a
count change (``n``) and its effective date (``since``, null meaning from the start). Cumulative
sums of the deltas give each day's counts, which are expanded only for the terms used by that day's
documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordvote.functions.dates import utc_day
from wordvote.operators.checkpoints import materialize
from wordvote.operators.corpus import filter_labelled, whitespace_tokens, with_terms
from wordvote.operators.evaluation import accuracy_by
from wordvote.operators.lookup import Lookup
from wordvote.operators.model import count_terms
from wordvote.operators.monitoring import deduplicate_incoming
from wordvote.operators.scorer import Scorer


def daily_retrain_backtest(
    training: DataFrame, incoming: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count documents added to training (``n_added``), classified and correct per ``queued_day``.

    Each day's model is trained on the training corpus plus every document queued and reviewed
    before that day, using its latest label as of then. It is evaluated on that day's documents.
    """
    queue = incoming.select("doc_id", utc_day("queued_at").alias("day"), "text")
    days = materialize(queue.select("day").distinct())
    # A single array is safe: its length is bounded by the date range, not the data volume.
    all_days = days.agg(F.collect_list("day")).scalar()

    reviewed = materialize(
        deduplicate_incoming(queue).join(_build_review_histories(reviews), "doc_id")
    )
    deltas = materialize(_compute_count_deltas(training, reviewed))
    eval_docs = reviewed.withColumn("label", F.element_at("history.label", -1))
    sizes = materialize(_daily_sizes(deltas, reviewed, all_days))
    classes = _daily_class_params(deltas, sizes, all_days)
    weights = _daily_weights(deltas, eval_docs)
    documents = with_terms(eval_docs, "doc_id", "day", "label")
    predictions = Scorer.build(classes, weights, by=["day"]).predict(
        documents, keep_unscored=True
    )

    report = days.join(sizes, "day", "left").join(
        accuracy_by(predictions, "day"), "day", "left"
    )
    counts = (
        F.zeroifnull(name).alias(name) for name in ("n_added", "n_docs", "n_right")
    )
    return report.select(F.col("day").alias("queued_day"), *counts)


def _build_review_histories(reviews: DataFrame) -> DataFrame:
    """Build each document's ``history``: its latest label on each day it was reviewed."""
    return (
        filter_labelled(reviews)
        .groupBy("doc_id", utc_day("reviewed_at").alias("review_day"))
        .agg(F.max_by("label", F.struct("reviewed_at", "review_id")).alias("label"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("review_day", "label"))).alias(
                "history"
            )
        )
    )


def _first_training_day(review: Column) -> Column:
    return F.date_add(F.greatest(F.col("day"), review["review_day"]), 1).alias("since")


def _compute_count_deltas(training: DataFrame, reviewed: DataFrame) -> DataFrame:
    def review_to_deltas(review: Column, i: Column) -> Column:
        since = _first_training_day(review)
        previous_review = F.get("history", i - 1)
        return F.array(
            F.struct(since, review["label"].alias("label"), F.lit(1).alias("n")),
            F.struct(
                since, previous_review["label"].alias("label"), F.lit(-1).alias("n")
            ),
        )

    doc_deltas = filter_labelled(
        reviewed.select(
            "text", F.inline(F.flatten(F.transform("history", review_to_deltas)))
        )
    )
    term_deltas = (
        whitespace_tokens(doc_deltas)
        .groupBy("label", "term", "since")
        .agg(F.sum("n").alias("n"))
    )
    return term_deltas.unionByName(count_terms(training), allowMissingColumns=True)


def _daily_sizes(deltas: DataFrame, reviewed: DataFrame, all_days: Column) -> DataFrame:
    """Return each day's ``vocab_size`` and number of reviewed training documents (``n_added``)."""
    # Documents can be relabelled but are never removed, so a term persists from its first delta.
    first_seen = F.when(F.count("since") == F.count("*"), F.min("since")).alias("since")
    terms = (
        deltas.groupBy("term")
        .agg(first_seen)
        .select("since", F.lit("vocab_size").alias("size"))
    )
    documents = reviewed.select(
        _first_training_day(F.col("history")[0]), F.lit("n_added")
    )
    size_deltas = (
        terms.union(documents).groupBy("size", "since").agg(F.count("*").alias("n"))
    )
    sizes = _cumulative_counts_by_day(
        size_deltas.withColumn("days", all_days), ["size"]
    )
    return sizes.groupBy("day").pivot("size", ["vocab_size", "n_added"]).sum("n")


def _daily_class_params(
    deltas: DataFrame, sizes: DataFrame, all_days: Column
) -> DataFrame:
    class_deltas = deltas.groupBy("label", "since").agg(F.sum("n").alias("n"))
    totals = _cumulative_counts_by_day(
        class_deltas.withColumn("days", all_days), ["label"]
    )
    prior = F.col("n") / F.sum("n").over(Window.partitionBy("day"))
    return totals.join(sizes, "day").select(
        "day",
        "label",
        F.log(prior).alias("bias"),
        (-F.log(F.col("n") + F.col("vocab_size"))).alias("slope"),
    )


def _daily_weights(deltas: DataFrame, eval_docs: DataFrame) -> DataFrame:
    term_days = whitespace_tokens(eval_docs).select("term", "day").distinct()
    days_by_term = Lookup.of(
        term_days.groupBy("term").agg(F.collect_list("day").alias("days")), "term"
    )
    counts = _cumulative_counts_by_day(
        days_by_term.join_unskewed(deltas), ["term", "label"]
    )
    return counts.withColumn("weight", F.log1p("n"))


def _cumulative_counts_by_day(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the running total ``n`` of deltas per key and ``day`` in ``days``, where positive."""
    window = Window.partitionBy(*keys).orderBy("since")
    intervals = deltas.withColumns(
        {"n": F.sum("n").over(window), "until": F.lead("since").over(window)}
    )

    def is_in_interval(day: Column) -> Column:
        return F.coalesce((day >= F.col("since")) & (day < F.col("until")), F.lit(True))

    exploded_day = F.explode(F.filter("days", is_in_interval))
    return intervals.where(F.col("n") > 0).select(*keys, exploded_day.alias("day"), "n")
