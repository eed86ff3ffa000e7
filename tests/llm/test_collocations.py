"""Test collocation extraction from vertically partitioned suffix trees."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm import corpora
from wordvote.llm import collocations, queries, queries_sql, suffix_trees
from wordvote.llm.collocations import Settings, find_collocations, top_collocations
from wordvote.llm.suffix_trees import PrefixPartitioner, SuffixLeaves
from wordvote.llm.words import split_words


def brute_force(rows, settings):
    """Yield the expected collocations for (doc_id, text, lang) rows.

    Rows are deduplicated by id, keeping the lexicographically greatest text.
    """
    documents = {row[0]: row for row in sorted(rows, key=lambda row: row[1] or "")}
    documents.pop(None, None)
    counts, totals = Counter(), Counter()
    for _, text, lang in documents.values():
        lang = "und" if lang is None else lang
        for words in map(corpora.words, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            totals[lang] += len(words)
            for length in range(1, settings.max_words + 1):
                counts.update(
                    (lang, *ngram)
                    for ngram in zip(*(words[offset:] for offset in range(length)))
                )

    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= settings.min_count
    }
    covered = {
        subphrase
        for (lang, *words), count in candidates.items()
        for length in range(2, len(words))
        for start in range(len(words) - length + 1)
        for subphrase in [(lang, *words[start : start + length])]
        if 100 * count >= settings.covered_percent * counts[subphrase]
    }
    for lang, *words in candidates.keys() - covered:
        count, total = counts[lang, *words], totals[lang]
        splits = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * count * total // (split[0] * split[1])
        )
        yield lang, " ".join(
            words
        ), count, left, right, total, 1000 * count * total // (left * right)


def make_phrase_corpus(n_docs):
    """Yield rows with a small vocabulary, mixed separators and a fixed phrase in every third text."""
    rng = random.Random(0)
    fragments = ["the ", "The ", "of\t", "caf\xe9 ", "CAF\xc9 ", "\U0001f33e ", "～ "]
    fragments += [". ", "\v", "a-b!"]
    for i in range(n_docs):
        text = (
            "".join(rng.choices(fragments, [9, 3, 5, 2, *[1] * 6], k=30))
            + f"rare{i} of the"
        )
        text += " all rights are hereby reserved now" * (i % 3 == 0)
        yield 100 + i, text, rng.choice(["en", "en", "de", "und", None])


@pytest.mark.parametrize(
    ("settings", "budget"),
    [
        (Settings(min_count=4, leaves_per_group=400), 10**8),
        (
            Settings(
                min_count=9, max_words=3, covered_percent=40, leaves_per_group=2000
            ),
            600,
        ),
    ],
)
def test_counts_match_brute_force_for_any_budget(
    docs, broadcast_budget, monkeypatch, settings, budget
):
    monkeypatch.setattr(suffix_trees, "CODED_WORDS", 12)
    broadcast_budget(budget)
    rows = list(make_phrase_corpus(300))
    result_df = find_collocations(
        docs(rows).withColumnRenamed("source", "lang"), settings
    )
    assert_rows_equal(result_df, brute_force(rows, settings))


def test_top_collocations_handles_edge_cases_and_ties(docs):
    tied_rows = corpora.make_document_rows(["～ 1. \U0001f33e 2. z 3. Z 3"] * 120, 100)
    rows = corpora.edge_case_rows() + tied_rows
    settings = Settings(min_count=40)
    result_df = find_collocations(
        docs(rows).withColumnRenamed("source", "lang"), settings
    )
    sorted_rows = sorted(
        brute_force(rows, settings), key=lambda r: (-r[6], -r[2], r[1].encode())
    )
    expected = [
        (lang, rank, *row[1:])
        for lang in {row[0] for row in sorted_rows}
        for rank, row in enumerate(
            [row for row in sorted_rows if row[0] == lang][:7], 1
        )
    ]
    assert_rows_equal(top_collocations(result_df, 7), expected)


def test_empty_input_yields_no_rows(docs):
    assert (
        find_collocations(docs([]).withColumnRenamed("source", "lang")).collect() == []
    )


def test_frequent_prefixes_are_extended_until_groups_fit_budget(table):
    def hash_words(batch):
        return split_words(batch["text"]).hashes

    texts = [
        f"of the {corpora.random_text(1, i)} of the of the x{i} y{i}"
        for i in range(2000)
    ]
    df = table(corpora.make_document_rows(texts), corpora.DOCUMENTS_SCHEMA).coalesce(1)
    partitioner = PrefixPartitioner.plan(
        df, hash_words, n_words=18_000, depth=5, budget=500
    )
    depths, cells = partitioner.locate(
        SuffixLeaves.of(hash_words({"text": pa.array(texts)}), 5)
    )
    group_sizes = np.bincount(partitioner.groups[depths - 1, cells])
    assert set(depths) >= {1, 3, 5}
    assert group_sizes.max() <= 500 and np.median(group_sizes) > 300


def test_scores_are_exact_beyond_64_bits(table):
    count = 10**15 + 1
    left = 10**15 + 1
    right = 3 * 10**15 + 1
    total = 9 * 10**16 + 29
    schema = "lang string, phrase string, keys array<long>, a long, n long"
    phrases_df = table([("en", "x y", [1, 2], count, total)], schema)
    counts_df = table([([1], left), ([2], right)], "keys array<long>, n long")
    scored_df = collocations._score_weakest_splits(phrases_df, counts_df)
    assert_rows_equal(scored_df, [("en", "x y", count, left, right, total, 29_999)])


def test_query_matches_sql(spark, table_dir):
    result_df = queries.strongest_collocations(spark, table_dir)
    assert_matches_sql(result_df, queries_sql.STRONGEST_COLLOCATIONS, table_dir)
    assert {
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
