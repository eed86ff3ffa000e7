"""Sparse count vectors over an indexed vocabulary, for use as features in downstream models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordvote.operators.corpus import (
    frequency_table,
    filter_labelled,
    whitespace_tokens,
)
from wordvote.operators.lookup import Lookup, sample_for_hot_keys
from wordvote.operators.model import vocabulary
from wordvote.operators.ranking import with_row_numbers


def extract_vocabulary(corpus: DataFrame) -> DataFrame:
    """Return the vocabulary that training on the corpus would produce, without computing counts."""
    return vocabulary(whitespace_tokens(filter_labelled(corpus)))


def index_vocabulary(terms: DataFrame) -> DataFrame:
    """Assign each term a consecutive, zero-based ``term_id`` in UTF-8 byte order."""
    return with_row_numbers(terms, [], ["term"], "term_id")


def term_vectors(corpus: DataFrame, indexed_vocab: DataFrame) -> DataFrame:
    """Return each document's sorted ``term_ids``, ``term_counts`` and ``n_unknown`` token count."""
    term_freqs = frequency_table(corpus.select("doc_id", "text"), keep_empty=True)
    joined = Lookup.of(indexed_vocab, "term").join(
        term_freqs, "left", frequency_table(sample_for_hot_keys(corpus))
    )
    is_known = F.isnotnull("term_id")
    pairs = F.collect_list(F.when(is_known, F.struct("term_id", "occurrences")))
    vectors = joined.groupBy("doc_id").agg(
        F.sort_array(pairs).alias("known"),
        F.zeroifnull(F.sum(F.when(~is_known, F.col("occurrences")))).alias("n_unknown"),
    )
    return vectors.select(
        "doc_id",
        F.col("known.term_id").alias("term_ids"),
        F.col("known.occurrences").alias("term_counts"),
        "n_unknown",
    )
