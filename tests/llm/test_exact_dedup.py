"""Test exact deduplication."""

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.llm import corpora
from wordvote.llm import queries, queries_sql
from wordvote.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in corpora.texts_by_doc_id(rows).items():
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text).encode()).digest()
        groups[digest].append((-len(text), doc_id))
    return [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], digest)
        for digest, group in groups.items()
        for _, doc_id in group
    ]


@pytest.mark.parametrize("counters", [1, 5, 4096])
def test_result_is_independent_of_summary_size(docs, counters):
    hot_key_texts = ["a hot text" + " " * (i % 4) for i in range(200)]
    duplicate_pairs = [f"pair {i // 2}" for i in range(300)]
    rows = corpora.edge_case_rows() + corpora.make_document_rows(
        hot_key_texts + duplicate_pairs, first_id=100
    )
    assert_rows_equal(find_exact_duplicates(docs(rows), counters), brute_force(rows))


def test_misra_gries_retains_all_heavy_hitters():
    stream = [
        b"hot" if i % 3 == 0 else b"warm" if i % 5 == 0 else b"%d" % i
        for i in range(3000)
    ]
    (summary,) = misra_gries(
        iter(pa.table({"digest": stream}).to_batches(70)), counters=9
    )
    counts = dict(zip(summary["digest"].to_pylist(), summary["n"].to_pylist()))
    assert len(counts) <= 9
    assert all(
        0 <= n - counts.get(digest, 0) <= 300 for digest, n in Counter(stream).items()
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digest = (
        F.when(F.col("id") % 3 == 1, -1).otherwise(F.col("id") % 700).cast("string")
    )
    rank = F.struct(F.lit(0).alias("shortness"), F.col("id").alias("doc_id"))
    digests_df = spark.range(3000).select(
        digest.cast("binary").alias("digest"), rank.alias("rank")
    )
    assert_rows_equal(
        find_heavy_hitters(digests_df, 3000, counters=20), [(b"-1", 1, 1000)]
    )


def test_keeps_longest_duplicate_and_preserves_columns(docs):
    docs_df = docs(
        [(1, "a b", "x"), (2, "a  b", None), (3, " ab\n", "y"), (4, None, "z")] * 2
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "digest") == [
        (2, "a  b", "own digest"),
        (4, None, "own digest"),
    ]


def test_empty_input_yields_no_rows(docs):
    assert find_exact_duplicates(docs([])).collect() == []


def test_query_matches_sql(spark, table_dir):
    assert_matches_sql(
        queries.exact_copies(spark, table_dir), queries_sql.EXACT_COPIES, table_dir
    )
