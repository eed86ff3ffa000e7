"""Queries that clean, tokenize, audit, update and export corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordvote.jobs import exchange, maintenance
from wordvote.operators import audits, corpus, sketches
from wordvote.session import new_scratch_folder
from wordvote.sources.tables import Tables


def keep_word_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Filter each raw document file to the lines that contain only ASCII letters."""
    documents = corpus.corpus_from_files(Tables(spark, table_dir)["corpus_files"])
    return corpus.keep_word_lines(documents).drop("n_bytes")


def whitespace_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tokenize the training documents on whitespace, as training does."""
    tokens = corpus.whitespace_tokens(Tables(spark, table_dir)["train_docs"])
    return tokens.select("doc_id", "token_pos", "label", "term")


def space_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tokenize the test documents on spaces, as the legacy scoring mode does."""
    tokens = corpus.space_tokens(Tables(spark, table_dir)["test_docs"])
    return tokens.select("doc_id", "token_pos", "label", "term")


def audit_corpus_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report which raw files packing would skip, and how many lines of each it would keep."""
    return audits.audit_corpus_files(Tables(spark, table_dir)["corpus_files"])


def audit_packed_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report packed records with malformed or duplicate keys, shared names or invalid values."""
    return audits.audit_packed_records(Tables(spark, table_dir)["packed_records"])


def corpus_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Profile the class sizes and document lengths of the training and test corpora."""
    tables = Tables(spark, table_dir)
    return audits.corpus_profile(
        {"train": tables["train_docs"], "test": tables["test_docs"]}
    )


def approx_vocabulary_sizes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the vocabulary size of a model without training it."""
    return sketches.approx_vocabulary_sizes(Tables(spark, table_dir)["train_docs"])


def approx_frequent_terms(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the terms that make up at least 0.5% of a class, without counting every term."""
    return sketches.approx_frequent_terms(Tables(spark, table_dir)["train_docs"])


def write_corpus_seq(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training corpus as a pack of SequenceFiles and read it back."""
    documents = Tables(spark, table_dir)["train_docs"]
    return exchange.export_corpus(
        documents, output_dir or new_scratch_folder(spark)
    ).records


def document_term_vectors(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the test documents as sparse count vectors over the indexed training vocabulary."""
    tables = Tables(spark, table_dir)
    output_path = output_dir or new_scratch_folder(spark)
    return exchange.export_term_vectors(
        tables["train_docs"], tables["test_docs"], output_path
    )


def apply_corpus_changes(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the training corpus with its change log applied, and return it."""
    tables = Tables(spark, table_dir)
    output_path = output_dir or new_scratch_folder(spark)
    return maintenance.apply_corpus_changes(
        tables["train_docs"], tables["corpus_changes"], output_path
    )
