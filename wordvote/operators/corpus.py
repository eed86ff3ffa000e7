"""Build corpus tables from files and packed records, then clean and tokenize them.

A corpus has a ``text`` column, usually a ``label``, and any columns that identify a document.
Every operator here is a narrow transformation and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordvote.functions.keys import (
    build_record_key,
    key_label,
    key_name,
    label_validation_error,
    parse_document_path,
    path_problem,
)
from wordvote.functions.text import (
    Tokenizer,
    decode_utf8,
    run_length,
    run_term,
    split_on_spaces,
    split_on_whitespace,
    token_runs,
    word_lines,
)


def corpus_from_files(files: DataFrame) -> DataFrame:
    """Parse files (file_path, content) with valid paths into pack, label, doc_name, n_bytes, text."""
    return files.where(path_problem(F.col("file_path")).isNull()).select(
        *parse_document_path("file_path"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        decode_utf8("content").alias("text"),
    )


def keep_word_lines(corpus: DataFrame) -> DataFrame:
    """Clean one-word-per-line documents: keep lines of ASCII letters, each followed by a space."""
    return corpus.withColumn("text", word_lines("text"))


def pack_records(corpus: DataFrame, name_column: str) -> DataFrame:
    """Convert documents with valid labels to records (record_key, record_value)."""
    return corpus.where(label_validation_error(F.col("label")).isNull()).select(
        build_record_key("label", F.col(name_column).cast("string")).alias(
            "record_key"
        ),
        F.coalesce("text", F.lit("")).alias("record_value"),
    )


def find_unpackable_documents(corpus: DataFrame) -> DataFrame:
    """Return the documents that `pack_records` rejects, with the ``reason``."""
    return corpus.withColumn("reason", label_validation_error(F.col("label"))).where(
        F.isnotnull("reason")
    )


def unpack_records(records: DataFrame) -> DataFrame:
    """Convert records to a corpus (label, doc_name, text), passing other columns through."""
    other_columns = [
        name for name in records.columns if name not in ("record_key", "record_value")
    ]
    return records.select(
        *other_columns,
        key_label("record_key").alias("label"),
        key_name("record_key").alias("doc_name"),
        F.col("record_value").alias("text"),
    )


def true_labels(records: DataFrame) -> DataFrame:
    """Extract the ground-truth labels from the keys of packed records."""
    return unpack_records(records).drop("text")


def filter_labelled(corpus: DataFrame) -> DataFrame:
    """Keep documents with a non-null label. The empty string is a valid label."""
    return corpus.where(F.isnotnull("label"))


def with_terms(
    corpus: DataFrame, *columns: str, tokenizer: Tokenizer = split_on_whitespace
) -> DataFrame:
    """Tokenize documents for a scorer, returning the given columns and a ``terms`` array."""
    return corpus.select(*columns, tokenizer("text").alias("terms"))


def whitespace_tokens(corpus: DataFrame) -> DataFrame:
    """Return one row per training token, replacing ``text`` with ``token_pos`` and ``term``."""
    return token_table(corpus, split_on_whitespace)


def space_tokens(corpus: DataFrame) -> DataFrame:
    """Return one row per token of the legacy scoring mode, including empty tokens."""
    return token_table(corpus, split_on_spaces)


def token_table(corpus: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per token from the given tokenizer, with 1-based positions."""
    tokens = corpus.select(
        "*", F.posexplode(tokenizer("text")).alias("token_pos", "term")
    )
    return tokens.withColumn("token_pos", F.col("token_pos") + 1).drop("text")


def frequency_table(corpus: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per document and distinct ``term``, with its ``occurrences``.

    With ``keep_empty``, a document without tokens yields one row with nulls in both columns.
    """
    explode = F.explode_outer if keep_empty else F.explode
    runs = corpus.withColumn("text", explode(token_runs("text")))
    frequencies = runs.withColumns(
        {"term": run_term("text"), "occurrences": run_length("text")}
    )
    return frequencies.drop("text")
