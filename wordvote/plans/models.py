"""Queries for model counts and probabilities, model inspection, and saved model maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordvote.jobs import maintenance
from wordvote.operators import inspection, model
from wordvote.operators.checkpoints import materialize
from wordvote.session import new_scratch_folder
from wordvote.sources.models import save_counts
from wordvote.sources.tables import Tables


def trained_model(tables: Tables) -> model.Model:
    """Fit a model on the training documents."""
    return model.fit(tables["train_docs"])


def stored_term_counts(tables: Tables) -> DataFrame:
    """Sum the valid term counts from all previous training runs."""
    return model.add_counts(model.filter_valid_counts(tables["stored_counts"]))


def class_term_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the occurrences of each term per class in the training documents."""
    return model.count_terms(Tables(spark, table_dir)["train_docs"])


def class_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the total token count per class from the stored counts."""
    return model.class_totals(
        model.filter_valid_counts(Tables(spark, table_dir)["stored_counts"])
    )


def vocabulary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the distinct terms in the stored counts."""
    return model.vocabulary(
        model.filter_valid_counts(Tables(spark, table_dir)["stored_counts"])
    )


def model_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the total token count and exact vocabulary size of the stored counts."""
    return model.model_stats(
        class_totals(spark, table_dir), vocabulary(spark, table_dir)
    )


def class_priors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each class's prior as its share of all training tokens."""
    totals = materialize(
        model.count_class_tokens(Tables(spark, table_dir)["train_docs"])
    )
    return model.class_priors(totals).select("label", "prior")


def term_likelihoods(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the smoothed likelihood of each observed (class, term) pair."""
    return model.term_likelihoods(trained_model(Tables(spark, table_dir))).drop("n")


def unseen_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each class's unseen-term weight under the default and legacy rules."""
    return model.unseen_weights(trained_model(Tables(spark, table_dir)))


def distinctive_terms(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the top 20 terms per class by log-likelihood ratio against the other classes."""
    return inspection.distinctive_terms(trained_model(Tables(spark, table_dir)))


def chi_square_terms(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the top 100 positively associated terms per class by chi-square on term presence."""
    return inspection.chi_square_terms(Tables(spark, table_dir)["train_docs"])


def class_divergence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute pairwise KL divergence between class term distributions to find merge candidates."""
    return inspection.class_divergence(trained_model(Tables(spark, table_dir)))


def save_model(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then read back its three Parquet tables and return their union."""
    saved_model = save_counts(
        class_term_counts(spark, table_dir), output_dir or new_scratch_folder(spark)
    )
    counts = saved_model.term_counts.select(
        F.lit("term_counts").alias("model_table"), "*"
    )
    totals = saved_model.class_totals.select(
        F.lit("class_totals"), "label", F.lit(None), "n_tokens"
    )
    terms = saved_model.vocabulary.select(
        F.lit("vocabulary"), F.lit(None), "term", F.lit(None)
    )
    return counts.union(totals).union(terms)


def prune_model(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prune rare terms from the stored counts, save the model, and return its term likelihoods."""
    stored_counts = Tables(spark, table_dir)["stored_counts"]
    return model.term_likelihoods(
        maintenance.prune_model(stored_counts, output_dir or new_scratch_folder(spark))
    )


def add_training_batch(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the stored counts as a model, merge in the training batch, and return the new counts."""
    tables = Tables(spark, table_dir)
    model_path = output_dir or new_scratch_folder(spark)
    save_counts(stored_term_counts(tables), model_path)
    return maintenance.add_training_batch(
        model_path, tables["train_docs"], tables.path("train_docs")
    )


def update_model_from_changes(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the training corpus change log to a saved model and return the counts that changed."""
    tables = Tables(spark, table_dir)
    model_path = output_dir or new_scratch_folder(spark)
    corpus = tables["train_docs"]
    save_counts(model.count_terms(corpus), model_path)
    return maintenance.update_model_from_changes(
        model_path, corpus, tables["corpus_changes"]
    )
