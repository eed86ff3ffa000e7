"""Tests for filtering and annotating rows by ID."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, get_executed_plan
from tests.llm import corpora
from wordvote.llm.documents import resolve_binary_labels, exclude_documents
from wordvote.llm.id_sets import IdSet, join_annotations
from wordvote.operators.lookup import Lookup

IDS = [-(2**63), -(2**63) + 1, *range(-130, 130), 2**40, 2**63 - 2, 2**63 - 1]


@pytest.mark.parametrize("budget", [0, 2**20])
def test_membership_is_exact_at_every_bit_position(table, broadcast_budget, budget):
    broadcast_budget(budget)
    member_ids = IDS[::3] + IDS[-1:]
    member_rows = [(i, i % 2 == 0) for i in member_ids] + [
        (member_ids[0], None),
        (None, True),
    ]
    id_set = IdSet.of(
        table(member_rows, "doc_id long, even boolean"), even=F.col("even")
    )
    extra_columns = ("word", "place", "members", "row")
    schema = "doc_id long, " + ", ".join(f"{name} string" for name in extra_columns)
    df = table([(i, *extra_columns) for i in [*IDS, None]], schema)
    assert id_set.fits == (budget > 0)
    assert sorted(id_set.inside(df).collect()) == [
        (i, *extra_columns, 1 - i % 2) for i in sorted({*member_ids})
    ]
    assert {row.doc_id for row in id_set.outside(df).collect()} == {*IDS, None} - {
        *member_ids
    }


def test_empty_id_set_matches_no_rows(spark):
    df = spark.range(5).toDF("doc_id")
    id_set = IdSet.of(df.where("doc_id < 0"))
    assert (id_set.inside(df).count(), id_set.outside(df).count()) == (0, 5)


def test_avoids_shuffle_when_id_list_exceeds_broadcast_budget(spark, broadcast_budget):
    broadcast_budget(8000)
    texts_df = spark.range(10_000).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    labels_df = texts_df.select("doc_id", (F.col("doc_id") % 4).alias("label"))
    remaining_df = exclude_documents(texts_df, labels_df.where("label > 1"))
    labelled_ids = resolve_binary_labels(labels_df)
    for filtered_df in (remaining_df, labelled_ids.inside(texts_df)):
        assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
        assert_rows_equal(
            filtered_df.select("doc_id"), [(i,) for i in range(10_000) if i % 4 < 2]
        )


@pytest.mark.parametrize("budget", [0, 500, 2**20])
def test_join_annotations_is_independent_of_broadcast_budget(
    docs, table, broadcast_budget, budget
):
    broadcast_budget(budget)
    docs_df = docs(corpora.make_document_rows(map(str, range(200)))).select(
        "doc_id", "text"
    )
    annotations = Lookup.of(
        table([(i, -i) for i in range(0, 300, 3)], "doc_id long, note int"), "doc_id"
    )
    expected = [(i, str(i), None if i % 3 else -i) for i in range(200)]
    assert_rows_equal(join_annotations(docs_df, annotations, "left"), expected)
    assert_rows_equal(join_annotations(docs_df, annotations), expected[::3])
