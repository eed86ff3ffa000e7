"""Queries that train a classifier and apply it to held-out documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordvote.functions.keys import KEY_SEPARATOR
from wordvote.jobs import classification as jobs
from wordvote.jobs import maintenance
from wordvote.operators import classification, inspection, variants
from wordvote.operators.corpus import unpack_records
from wordvote.operators.logistic import classify_logistic
from wordvote.operators.model import fit
from wordvote.plans.models import trained_model
from wordvote.session import new_scratch_folder
from wordvote.sources import predictions as stored
from wordvote.sources.packs import TEST_PACK, TRAINING_PACK
from wordvote.sources.tables import Tables

HELD_OUT_ONE_IN = 5
_WITH_SCORE = ("doc_id", "predicted", "score")


def classify_held_out_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict the language of a one-in-five holdout of `documents`, training on the rest."""
    corpus = Tables(spark, table_dir)["documents"].withColumnRenamed("lang", "label")
    is_held_out = F.col("doc_id") % HELD_OUT_ONE_IN == 0
    predictions = classification.classify(
        corpus.where(is_held_out), fit(corpus.where(~is_held_out))
    )
    return predictions.select("doc_id", "predicted")


def classify_table(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload a model, then use it to classify the test documents."""
    tables = Tables(spark, table_dir)
    output_path = output_dir or new_scratch_folder(spark)
    return jobs.classify_table(
        tables["train_docs"],
        tables["test_docs"],
        f"{output_path}/model",
        f"{output_path}/predictions",
    ).predictions


def classify_with_stored_model(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the test documents using the stored counts from previous training runs."""
    tables = Tables(spark, table_dir)
    output_path = output_dir or new_scratch_folder(spark)
    return jobs.classify_with_stored_model(
        spark, tables.path("stored_counts"), tables.path("test_docs"), output_path
    ).predictions


def score_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the log score of each (test document, class) pair."""
    tables = Tables(spark, table_dir)
    return classification.score_documents(tables["test_docs"], trained_model(tables))


def best_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's top-scoring class and its score from `score_documents`."""
    return classification.best_class(score_documents(spark, table_dir))


def write_predictions(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the test predictions to SequenceFiles as (id, class) pairs and read them back."""
    tables = Tables(spark, table_dir)
    output_path = output_dir or new_scratch_folder(spark)
    predictions = classification.classify(tables["test_docs"], trained_model(tables))
    return stored.write_predictions(predictions, output_path, "sequencefile")


def top_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the top three classes per test document with their posterior probabilities."""
    tables = Tables(spark, table_dir)
    return classification.top_classes(tables["test_docs"], trained_model(tables))


def explain_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each test document's top three terms favouring its prediction over the runner-up."""
    tables = Tables(spark, table_dir)
    return inspection.explain_predictions(tables["test_docs"], trained_model(tables))


def rescore_after_changes(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare test predictions before and after applying the training corpus change log."""
    tables = Tables(spark, table_dir)
    output_path = output_dir or new_scratch_folder(spark)
    predictions = maintenance.rescore_after_changes(
        tables["train_docs"], tables["corpus_changes"], tables["test_docs"], output_path
    )
    return predictions.select(
        "doc_id",
        "predicted_before",
        F.col("predicted").alias("predicted_after"),
        (~F.col("predicted").eqNullSafe(F.col("predicted_before"))).alias("changed"),
    )


def classify_with_bigrams(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classify the test documents using unigram and bigram features."""
    return variants.classify_with_bigrams(
        *_load_train_and_test(spark, table_dir)
    ).select(*_WITH_SCORE)


def classify_hashed_terms(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classify the test documents using feature hashing with a fixed number of buckets."""
    return variants.classify_hashed_terms(
        *_load_train_and_test(spark, table_dir)
    ).select(*_WITH_SCORE)


def classify_selected_terms(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classify the test documents using chi-square feature selection."""
    return variants.classify_selected_terms(
        *_load_train_and_test(spark, table_dir)
    ).select(*_WITH_SCORE)


def classify_tfidf(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classify the test documents using sublinear TF-IDF weighting."""
    return variants.classify_tfidf(*_load_train_and_test(spark, table_dir)).select(
        *_WITH_SCORE
    )


def classify_complement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classify the test documents using complement naive Bayes."""
    return variants.classify_complement(*_load_train_and_test(spark, table_dir)).select(
        *_WITH_SCORE
    )


def classify_bernoulli(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classify the test documents using Bernoulli naive Bayes (term presence and absence)."""
    return variants.classify_bernoulli(*_load_train_and_test(spark, table_dir)).select(
        *_WITH_SCORE
    )


def logistic_baseline(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return logistic regression predictions and their probabilities for the test documents."""
    predictions = classify_logistic(*_load_train_and_test(spark, table_dir))
    return predictions.select("doc_id", "predicted", "confidence")


def classify_multi_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict one-vs-rest labels for each document name in the packed test corpus."""
    records = Tables(spark, table_dir)["packed_records"]
    corpus = unpack_records(records.where(F.col("record_key").contains(KEY_SEPARATOR)))
    train_docs, test_docs = (
        corpus.where(F.col("pack") == pack) for pack in (TRAINING_PACK, TEST_PACK)
    )
    return variants.classify_multi_label(train_docs, test_docs)


def _load_train_and_test(
    spark: SparkSession, table_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, table_dir)
    return tables["train_docs"], tables["test_docs"]
