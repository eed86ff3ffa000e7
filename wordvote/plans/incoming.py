"""Monitoring, adaptation and retraining queries over the queue of unlabelled incoming documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordvote.jobs import release
from wordvote.operators import adaptation, discovery, monitoring
from wordvote.operators.classification import classify
from wordvote.operators.vectors import extract_vocabulary
from wordvote.plans.models import trained_model
from wordvote.session import new_scratch_folder
from wordvote.sources.tables import Tables


def unknown_term_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the out-of-vocabulary rate per day and feed, which signals when to retrain."""
    tables = Tables(spark, table_dir)
    return monitoring.unknown_term_rates(
        tables["incoming_docs"], extract_vocabulary(tables["train_docs"])
    )


def review_queue(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the 25 unlabelled documents per class with the least confident predictions."""
    tables = Tables(spark, table_dir)
    return monitoring.review_queue(
        tables["incoming_docs"], tables["label_reviews"], trained_model(tables)
    )


def approx_margin_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return approximate quantiles of the incoming documents' prediction margins per class."""
    tables = Tables(spark, table_dir)
    return monitoring.approx_margin_quantiles(
        classify(_load_incoming_docs(tables), trained_model(tables))
    )


def estimate_class_shares(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the incoming class distribution, which may differ from the training priors."""
    tables = Tables(spark, table_dir)
    return adaptation.estimate_class_shares(
        trained_model(tables), _load_incoming_docs(tables)
    )


def em_with_unlabelled(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classify the incoming documents after adapting the model by expectation-maximization."""
    tables = Tables(spark, table_dir)
    predictions = adaptation.em_with_unlabelled(
        trained_model(tables), _load_incoming_docs(tables)
    )
    return predictions.select("doc_id", "predicted", "confidence")


def self_training(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classify the incoming documents after adding high-confidence ones to the training set."""
    tables = Tables(spark, table_dir)
    return adaptation.self_training(trained_model(tables), _load_incoming_docs(tables))


def discover_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cluster the incoming documents by topic to propose new classes."""
    return discovery.discover_classes(_load_incoming_docs(Tables(spark, table_dir)))


def retrain_and_release(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify unreviewed documents, using a retrained model unless it regresses on test data."""
    table_names = (
        "train_docs",
        "corpus_changes",
        "incoming_docs",
        "label_reviews",
        "test_docs",
    )
    tables = (Tables(spark, table_dir)[name] for name in table_names)
    output_path = output_dir or new_scratch_folder(spark)
    return release.retrain_and_release(*tables, output_path, resume=True).predictions


def _load_incoming_docs(tables: Tables) -> DataFrame:
    return monitoring.deduplicate_incoming(tables["incoming_docs"])
