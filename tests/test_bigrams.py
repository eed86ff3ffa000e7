"""Tests that bigram counting and lookup scale their partition count with the input text size."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.traffic import make_long_tailed_corpus
from wordvote.operators import partitions, variants
from wordvote.operators.model import fit
from wordvote.operators.variants import classify_with_bigrams

PART_BYTES = 10_000


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(partitions, "TEXT_BYTES_PER_PART", PART_BYTES)


def append_bigrams(text):
    words = brute_force.tokens(text)
    return " ".join(words + [f"{first}+{second}" for first, second in pairwise(words)])


def test_partitions_stay_near_target_size(spark, table, monkeypatch):
    captured = {}

    def spy_fit(corpus, tokenizer):
        sizes_df = corpus.groupBy(F.spark_partition_id()).agg(
            F.sum(F.length("text")).alias("size")
        )
        captured["sizes"] = [row.size for row in sizes_df.collect()]
        captured["partitions"] = int(spark.conf.get(partitions.PARTITIONS_SETTING))
        return fit(corpus, tokenizer)

    monkeypatch.setattr(variants, "fit", spy_fit)
    duplicates = [
        (-i, "c0", "one text filed over and over again") for i in range(1, 2000)
    ]
    training_df = table(
        make_long_tailed_corpus(5, 1000, length=10) + duplicates
    ).coalesce(1)
    original_setting = spark.conf.get(partitions.PARTITIONS_SETTING)
    classify_with_bigrams(training_df, table(duplicates[:1])).collect()
    assert max(captured["sizes"]) < 1.5 * PART_BYTES
    assert (
        captured["partitions"]
        >= sum(captured["sizes"]) / PART_BYTES
        > int(original_setting)
    )
    assert spark.conf.get(partitions.PARTITIONS_SETTING) == original_setting


def test_aqe_does_not_coalesce_small_partitions_into_large_tasks(
    spark, table, monkeypatch
):
    models = []

    def spy_fit(corpus, tokenizer):
        models.append(fit(corpus, tokenizer))
        return models[0]

    monkeypatch.setattr(variants, "fit", spy_fit)
    training_df = table(make_long_tailed_corpus(5, 2000, length=10))
    original_setting = spark.conf.get(partitions.MERGED_SIZE_SETTING)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    try:
        classify_with_bigrams(training_df, training_df.limit(1)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    partition_counts = (
        models[0].term_counts.groupBy(F.spark_partition_id()).count().collect()
    )
    sizes = [row["count"] for row in partition_counts]
    assert max(sizes) < sum(sizes) / 8
    assert spark.conf.get(partitions.MERGED_SIZE_SETTING) == original_setting


@pytest.mark.parametrize("budget", [4_000, 10**8])
def test_handles_edge_case_rows_across_partitions(table, broadcast_budget, budget):
    broadcast_budget(budget)
    edge_cases = [
        (None, "c1", "c1_1\nc1_2"),
        (-1, None, "any_1 new"),
        (-2, "bare", None),
        (-3, "", " "),
    ]
    training = make_long_tailed_corpus(3, 300, length=10) + edge_cases + edge_cases
    test = make_long_tailed_corpus(3, 100, seed=1, length=10) + edge_cases
    model = brute_force.train(
        (i, label, append_bigrams(text)) for i, label, text in training
    )
    expected = [
        (i, *brute_force.predict(model, append_bigrams(text))) for i, _, text in test
    ]
    predictions_df = classify_with_bigrams(
        table(training).drop("doc_id"), table(test + test[-9:])
    )
    assert_rows_equal(predictions_df.select("doc_id", "predicted", "score"), expected)


def test_handles_empty_tables_and_rejects_conflicting_ids(table):
    corpus_df = table([(1, "c0", "a b"), (1, "c1", "b a")])
    assert_rows_equal(classify_with_bigrams(table([]), corpus_df.limit(1)), [])
    assert_rows_equal(classify_with_bigrams(corpus_df, table([])), [])
    with pytest.raises(Exception, match="different texts share the key"):
        classify_with_bigrams(corpus_df, corpus_df).collect()
