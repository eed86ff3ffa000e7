"""Monitoring of incoming documents: vocabulary drift, prediction margins and the review queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordvote.functions.dates import utc_day
from wordvote.functions.scores import round_for_ranking
from wordvote.functions.text import split_on_whitespace
from wordvote.operators.classification import classify
from wordvote.operators.corpus import filter_labelled
from wordvote.operators.lookup import Lookup, sample_for_hot_keys
from wordvote.operators.model import Model
from wordvote.operators.ranking import top_n_per_group


def deduplicate_incoming(incoming: DataFrame) -> DataFrame:
    """Deduplicate documents by doc_id. Redeliveries are identical and are combined map-side."""
    return incoming.dropDuplicates(["doc_id"])


def get_latest_review_labels(reviews: DataFrame) -> DataFrame:
    """Return the label of each doc_id's latest labelled review; the highest review_id wins ties."""
    latest_label = F.max_by("label", F.struct("reviewed_at", "review_id"))
    return filter_labelled(reviews).groupBy("doc_id").agg(latest_label.alias("label"))


def unknown_term_rates(incoming: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the out-of-vocabulary token rate per ``queued_day`` and ``feed``."""

    def tokenize(documents: DataFrame) -> DataFrame:
        return documents.select(
            utc_day("queued_at").alias("queued_day"),
            "feed",
            F.posexplode_outer(split_on_whitespace("text")).alias("position", "term"),
        )

    known_terms = Lookup.of(
        vocabulary.select("term", F.lit(True).alias("is_known")), "term"
    )
    flagged = known_terms.join(
        tokenize(deduplicate_incoming(incoming)),
        "left",
        tokenize(sample_for_hot_keys(incoming)),
    )
    # A group's known tokens aggregate into one row. Each document is counted at its first token.
    unknown_term = F.when(F.isnull("is_known"), F.col("term")).alias("unknown_term")
    per_term = flagged.groupBy("queued_day", "feed", unknown_term).agg(
        F.count_if(F.zeroifnull("position") == 0).alias("n_docs"),
        F.count("term").alias("n"),
    )
    counts = per_term.groupBy("queued_day", "feed").agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("n").alias("n_tokens"),
        F.sum(F.when(F.isnotnull("unknown_term"), F.col("n")).otherwise(0)).alias(
            "n_unknown"
        ),
        F.count("unknown_term").alias("n_unknown_terms"),
    )
    return counts.withColumn("unknown_rate", F.try_divide("n_unknown", "n_tokens"))


def review_queue(
    incoming: DataFrame, reviews: DataFrame, model: Model, count: int = 25
) -> DataFrame:
    """Return the ``count`` unlabelled documents with the smallest margins per predicted class."""
    unlabelled = deduplicate_incoming(incoming).join(
        filter_labelled(reviews).select("doc_id").distinct(), "doc_id", "anti"
    )
    margins = classify(unlabelled, model).withColumn(
        "margin", round_for_ranking("margin")
    )
    queue = top_n_per_group(
        margins, ["predicted"], ["margin", "doc_id"], count, "queue_rank"
    )
    return queue.select("predicted", "queue_rank", "doc_id", "margin")


def approx_margin_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute document counts and margin quantiles per predicted class (rank error 0.001)."""
    quantiles = F.percentile_approx("margin", [0.1, 0.5, 0.9], accuracy=1000)
    return predictions.groupBy("predicted").agg(
        F.count("*").alias("n_docs"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))),
    )
