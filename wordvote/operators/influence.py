"""Attribute held-out misclassifications to training documents by leave-one-out influence.

Removing a training document affects only its own class, whose score is linear in the term counts of
the scored document. Misclassifications are therefore aggregated per class first, with sign 1 for
the predicted class and -1 for the true class. Each training document is then compared with that
aggregate, which is exact and needs neither retraining nor a pairwise join with misclassifications.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.functions.text import count_tokens
from wordvote.operators.checkpoints import materialize
from wordvote.operators.classification import classify
from wordvote.operators.corpus import frequency_table, filter_labelled
from wordvote.operators.lookup import Lookup, sample_for_hot_keys
from wordvote.operators.model import Model, class_statistics, signed_term_counts

# Blame with an absolute value up to this threshold is reported as 0.
NEGLIGIBLE_BLAME = 1e-6


def find_misclassified(documents: DataFrame, model: Model) -> DataFrame:
    """Return misclassified documents (doc_id, label, predicted, text) with a known label."""
    documents = documents.select("doc_id", "label", "text")
    known_label_docs = Lookup.of(model.class_totals, "label").join(documents, "semi")
    predictions = classify(known_label_docs, model, ["doc_id", "label"])
    misclassified = predictions.where(F.col("predicted") != F.col("label")).select(
        "doc_id", "predicted"
    )
    return Lookup.of(misclassified, "doc_id").join_unskewed(documents)


def trace_mistakes(
    training: DataFrame, documents: DataFrame, model: Model
) -> DataFrame:
    """Return doc_id, label, n_mistakes and blame for each labelled training document of ``model``.

    ``n_mistakes`` counts the misclassified ``documents`` that involve the training document's
    class. An error's margin is the predicted class's score minus the true class's, and ``blame`` is
    the decrease in total margin if the document were removed, with vocabulary size and errors held
    fixed. It is 0 for a document without tokens, and null for one that holds all of its class's.
    """
    signed_errors = materialize(find_misclassified(documents, model)).selectExpr(
        "text", "stack(2, predicted, 1, label, -1) AS (label, sign)"
    )
    per_class = signed_errors.groupBy("label").agg(
        F.count("*").alias("n_mistakes"),
        F.sum("sign").alias("net_mistakes"),
        F.sum(F.col("sign") * count_tokens("text")).alias("net_tokens"),
    )
    class_lookup = Lookup.of(
        class_statistics(model).join(per_class, "label", "left"), "label"
    )
    join_keys = "label", "term"
    net_counts = Lookup.of(
        signed_term_counts(signed_errors).toDF(*join_keys, "net_uses"), *join_keys
    )
    term_lookup = Lookup.of(net_counts.join_unskewed(model.term_counts), *join_keys)

    def log_remaining_fraction(removed_col: str, total: Column) -> Column:
        return F.log1p(-F.col(removed_col) / total)

    corpus = filter_labelled(training).select("doc_id", "label", "text")
    hot_key_sample = frequency_table(sample_for_hot_keys(corpus))
    terms = term_lookup.join(
        frequency_table(corpus, keep_empty=True), "left", hot_key_sample
    )
    per_document = terms.groupBy("doc_id", "label").agg(
        F.sum("occurrences").alias("length"),
        F.sum(
            F.col("net_uses") * log_remaining_fraction("occurrences", F.col("n") + 1)
        ).alias("by_terms"),
    )
    blame = (
        F.col("net_tokens") * log_remaining_fraction("length", F.col("denominator"))
        - F.col("net_mistakes") * log_remaining_fraction("length", F.col("n_tokens"))
        - F.zeroifnull("by_terms")
    )
    is_whole_class = F.col("length") == F.col("n_tokens")
    exceeds_threshold = F.abs(blame) > NEGLIGIBLE_BLAME
    return class_lookup.join(per_document, "left", sample_for_hot_keys(corpus)).select(
        "doc_id",
        "label",
        F.zeroifnull("n_mistakes").alias("n_mistakes"),
        F.when(is_whole_class, None)
        .when(exceeds_threshold, blame)
        .otherwise(0.0)
        .alias("blame"),
    )
