"""Document shards co-located with a model's term counts for repeated scoring.

A term's nonzero counts are sent once to each shard that contains the term. Any model derived from
those counts can then be applied locally, without moving the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.functions.text import count_tokens, term_frequencies
from wordvote.operators.corpus import whitespace_tokens, with_terms
from wordvote.operators.model import vocabulary
from wordvote.operators.shards import Arrays, Shard, ShardedMatrix


class CountedShards(ShardedMatrix):
    """A sharded corpus (doc_id, text and any numeric columns) with count ``cells`` for its terms.

    Cells are rows of ``term``, ``slot``, the count ``n`` and any integer columns identifying a model.
    ``terms`` lists all terms in the cells, and ``n_terms`` is the size of its union with the corpus
    vocabulary. The hash salt is incremented until there are no collisions, so terms match exactly.
    """

    _VALUES = "array<double>"

    def __init__(
        self, corpus: DataFrame, cells: DataFrame, terms: DataFrame, n_slots: int
    ):
        terms = vocabulary(
            whitespace_tokens(corpus).select("term").union(terms.select("term"))
        )
        self._salt = 0
        while (key_counts := self._count_keys(terms))[0] != key_counts[1]:
            self._salt += 1
        self.n_terms = key_counts[0]

        columns = (name for name in corpus.columns if name != "text")
        n_tokens = corpus.agg(F.sum(count_tokens("text") + 1)).first()[0]
        documents = with_terms(corpus, *columns, tokenizer=term_frequencies)
        super().__init__(documents, n_tokens, n_slots)

        list_aggregates = (
            F.collect_list(name).alias(name) for name in cells.columns if name != "term"
        )
        hashed_cells = cells.withColumn("term", self._key(F.col("term"))).repartition(
            "term"
        )
        matched = self._terms().join(
            hashed_cells.groupBy("term").agg(*list_aggregates).hint("merge"), "term"
        )
        self._fixed = self._by_shard(
            self._built.unionByName(self._stored(matched, _cells_to_arrays))
        )

    def _key(self, term: Column) -> Column:
        return F.xxhash64(F.lit(self._salt), term)

    def _count_keys(self, terms: DataFrame) -> tuple[int, int]:
        return terms.agg(
            F.count("*"), F.count_distinct(self._key(F.col("term")))
        ).first()


def get_count_matrix(shard: Shard, n_slots: int, **model: int) -> np.ndarray:
    """Build a term-by-slot count matrix from the cells that match the ``model`` column filters."""
    cells = shard.state
    counts = np.zeros((len(shard.terms), n_slots))
    if "cell_n" in cells:
        term_indices = np.searchsorted(shard.terms, cells["counted_terms"]).repeat(
            cells["n_cells"]
        )
        mask = np.ones(len(term_indices), bool)
        for name, value in model.items():
            mask &= cells[f"cell_{name}"] == value
        counts[term_indices[mask], cells["cell_slot"][mask]] = cells["cell_n"][mask]
    return counts


def get_doc_lengths(shard: Shard) -> np.ndarray:
    """Return the number of tokens in each document."""
    return np.bincount(shard.rows, shard.values, len(shard))


def log_likelihoods(
    shard: Shard,
    counts: np.ndarray,
    class_tokens: np.ndarray,
    vocab_size: int,
    alpha: float = 1.0,
) -> np.ndarray:
    """Sum ln((n + alpha) / (Nc + alpha * V)) over the tokens, for each document and slot."""
    weights = counts / alpha
    unseen_log_prob = np.log(alpha / (class_tokens + alpha * vocab_size))
    return shard.times(np.log1p(weights, out=weights)) + np.outer(
        get_doc_lengths(shard), unseen_log_prob
    )


def _cells_to_arrays(found: pa.Table) -> Arrays:
    list_columns = {
        name: found[name].combine_chunks()
        for name in found.column_names
        if name != "term"
    }
    return {
        "counted_terms": found["term"].to_numpy().view("u8"),
        "n_cells": list_columns["n"].value_lengths().to_numpy(),
        **{
            f"cell_{name}": cells.flatten().to_numpy()
            for name, cells in list_columns.items()
        },
    }
