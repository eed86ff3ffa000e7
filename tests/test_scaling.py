"""Tests that plans for large models, many classes and hot keys match the small-scale results."""

import itertools
import math
import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests import brute_force, samples
from tests.comparing import assert_rows_equal, get_executed_plan, collect_sorted_rows
from wordvote.operators import ranking
from wordvote.operators.checkpoints import materialize
from wordvote.operators.classification import classify, naive_bayes, score_documents
from wordvote.operators.corpus import with_terms
from wordvote.operators.inspection import class_divergence
from wordvote.operators.lookup import Lookup
from wordvote.operators.model import count_terms, fit
from wordvote.operators.term_matrix import BLOCK_SIZE
from wordvote.session import SHARED_FOLDER_SETTING, get_shared_folder
from wordvote.sources.tables import Tables


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 30,000 fact rows: a third have key 0 and a tenth of the rest have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 10 != 1, F.col("id") % 5000
    )
    return spark.range(30_000).withColumn("key", key)


@pytest.fixture(scope="module")
def names(spark):
    """Return a lookup table with one row per even key."""
    keys_df = spark.range(0, 5000, 2).toDF("key")
    return Lookup.of(
        keys_df.withColumn("name", F.format_string("name %d", "key")), "key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("budget", [0, 2_000, 10**8])
def test_lookup_join_matches_plain_join_for_any_budget(
    skewed, names, broadcast_budget, budget, how
):
    broadcast_budget(budget)
    assert collect_sorted_rows(names.join(skewed, how)) == collect_sorted_rows(
        skewed.join(names.frame, "key", how)
    )


def test_hot_key_split_fits_budget_and_removes_skew(skewed, names, broadcast_budget):
    broadcast_budget(2_000)
    assert not names.fits
    split = names.split(skewed)
    assert Lookup.of(names.frame.join(split.keys, "key"), "key").n_bytes <= 2_000
    assert (
        split.cold_facts(skewed).groupBy("key").count().agg(F.max("count")).first()[0]
        <= 6
    )


def test_size_estimate_includes_long_strings_and_arrays(table):
    df = table(
        [("k" * 5000, [1.0] * 1000, ["s" * 700] * 10)],
        "k string, a array<double>, s array<string>",
    )
    lookup = Lookup.of(df, "k")
    assert lookup.n_rows == 1
    assert 20_000 <= lookup.n_bytes <= 21_000
    assert 15_000 <= lookup.widest_values <= 16_000


@pytest.mark.parametrize("group", [["half"], []])
def test_running_totals_span_range_partitions(spark, group):
    df = spark.range(20_000).withColumns(
        {"half": F.col("id") % 10 < 8, "n": F.col("id") % 7}
    )
    totals_df = ranking.with_running_totals(df, group, [F.desc("id")], {"total": "n"})

    def get_group_key(i):
        return bool(group) and i % 10 < 8

    expected = []
    for _, ids in itertools.groupby(
        sorted(range(19_999, -1, -1), key=get_group_key), get_group_key
    ):
        ids = list(ids)
        expected += zip(ids, itertools.accumulate(i % 7 for i in ids))
    assert_rows_equal(totals_df.select("id", "total"), expected)
    assert "SinglePartition" not in get_executed_plan(totals_df)


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_applies_partial_limit_before_group_shuffle(skewed, count):
    top_df = ranking.top_n_per_group(skewed, ["key"], ["id"], count, "rank")
    assert_rows_equal(
        top_df.where("key = 0").select("id", "rank"),
        [(3 * i, i + 1) for i in range(count)],
    )
    assert re.search("WindowGroupLimit.*Partial|xxhash64", get_executed_plan(top_df))


@pytest.mark.parametrize(
    ("n_classes", "budget"), [(3, 1_500), (64, 10**8), (130, 10**8), (130, 4_000)]
)
def test_scores_match_reference_for_any_class_count_and_model_size(
    table, broadcast_budget, n_classes, budget
):
    broadcast_budget(budget)
    topics = [f"topic{i}x" for i in range(n_classes)]
    train_rows = samples.make_topic_corpus(topics, 300)
    test_rows = samples.make_topic_corpus(
        topics, 900 if n_classes == 3 else 150, seed=1
    ) + [(-1, None, None)]
    counts = brute_force.train(train_rows)
    expected = [
        (doc_id, *pair)
        for doc_id, _, text in test_rows
        for pair in brute_force.scores(counts, text).items()
    ]
    assert_rows_equal(
        score_documents(table(test_rows), fit(table(train_rows))), expected
    )


def test_large_model_uses_sort_merge_join_instead_of_full_broadcast(
    table, broadcast_budget
):
    corpus = table(samples.make_topic_corpus(["farm", "fuel"], 2_000))
    scorer = naive_bayes(fit(corpus))
    broadcast_budget(scorer.matrix.rows.n_bytes // 4)
    plan = get_executed_plan(scorer.predict(with_terms(materialize(corpus), "doc_id")))
    assert "SortMergeJoin" in plan and "split(" not in plan

    subset_df = with_terms(corpus.where("doc_id < 3"), "doc_id")
    narrowed_predictions = scorer.narrowed_to(subset_df).predict(subset_df)
    assert "SortMergeJoin" not in get_executed_plan(narrowed_predictions)
    assert_rows_equal(narrowed_predictions, scorer.predict(subset_df).collect())


def test_rare_terms_are_sorted_once_without_hash_aggregation(table, broadcast_budget):
    corpus = [
        (1, "a", "x x y"),
        (2, "b", "y z z z"),
        (None, "b", "x new x"),
        (3, None, None),
    ]
    scorer = naive_bayes(fit(table(corpus)))
    broadcast_budget(0)
    predictions = scorer.predict(with_terms(table(corpus + corpus[:1]), "doc_id"))
    plan = get_executed_plan(predictions)
    assert not re.search(r"HashAggregate\(keys=\[[^]]*term#", plan)
    assert len(re.findall(r"Sort \[term#", plan)) == 2
    model = brute_force.train(corpus)
    expected = [
        (doc_id, *brute_force.predict(model, text)) for doc_id, _, text in corpus
    ]
    assert_rows_equal(predictions.select("doc_id", "predicted", "score"), expected)


@pytest.mark.parametrize("budget", [0, 10**8])
def test_lookup_handles_invalid_utf8_terms(table, broadcast_budget, budget):
    def make_corpus(rows):
        raw_df = table(rows, "doc_id bigint, label string, text binary")
        return raw_df.withColumn("text", F.col("text").cast("string"))

    # 0xFF is deliberately invalid UTF-8. It sorts after the emoji, but U+FFFD sorts before it.
    text = "a \U0001f33e ".encode() + b"\xffA"
    scorer = naive_bayes(fit(make_corpus([(1, "odd", text), (2, "plain", b"a a a")])))
    broadcast_budget(budget)
    documents = with_terms(make_corpus([(1, None, text)]), "doc_id")
    predictions = scorer.narrowed_to(documents).predict(documents)
    assert_rows_equal(
        predictions.select("predicted", "score"),
        [("odd", math.log(1 / 2 * (2 / 6) ** 3))],
    )


@pytest.mark.parametrize("budget", [0, 10**8])
def test_duplicate_ids_do_not_change_predictions(
    table, market_model, broadcast_budget, budget
):
    expected = classify(table(samples.MARKET_TEST), market_model).collect()
    broadcast_budget(budget)
    assert_rows_equal(classify(table(samples.MARKET_TEST * 3), market_model), expected)
    with pytest.raises(Exception, match='different texts share the key {"doc_id":1}'):
        classify(table([(1, None, "wheat"), (1, None, "oil")]), market_model).collect()


def test_class_divergence_aggregates_map_side_before_shuffle(
    market_model, broadcast_budget
):
    broadcast_budget(600)
    plan_lines = get_executed_plan(class_divergence(market_model)).splitlines()
    class_exchanges = [
        i
        for i, line in enumerate(plan_lines)
        if re.search(r"ing\(is_overlap\S+ label", line)
    ]
    assert any("SortMergeJoin" in line for line in plan_lines)
    unaggregated_exchanges = [
        i for i in class_exchanges if "partial_sum" not in plan_lines[i + 1]
    ]
    assert class_exchanges and not unaggregated_exchanges


def test_training_and_scoring_stay_in_the_jvm_and_shuffle_once(spark, data_dir):
    tables = Tables(spark, str(data_dir / "sf0.001"))
    training_plan = get_executed_plan(count_terms(tables["train_docs"]))
    scoring_plan = get_executed_plan(
        classify(tables["test_docs"], fit(tables["train_docs"]))
    )
    assert "ReadSchema: struct<label:string,text:string>" in training_plan
    assert "PushedFilters: [IsNotNull(label)]" in training_plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in scoring_plan
    for plan in (training_plan, scoring_plan):
        assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
        assert plan.count("Exchange hashpartitioning") == 1


def test_full_block_codegen_stays_under_jit_method_size_limit(table, capsys):
    corpus = table(
        samples.make_topic_corpus([f"topic{i}x" for i in range(BLOCK_SIZE)], BLOCK_SIZE)
    )
    predictions = classify(corpus, fit(corpus), ["doc_id", "label"])
    predictions.collect()
    predictions.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_task_retries_do_not_change_counts(table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionResetError("lost for the test")

    stable_df = table(samples.MARKET_TRAINING)
    flaky_df = stable_df.mapInArrow(fail_on_first_attempt, stable_df.schema)
    assert (
        Lookup.of(flaky_df, "doc_id").n_rows
        == Lookup.of(flaky_df, "doc_id", as_table=True).n_rows
        == 4
    )
    assert_rows_equal(
        classify(flaky_df, fit(flaky_df)), classify(stable_df, fit(stable_df)).collect()
    )


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    file_path, *_ = materialize(spark.range(3), as_table=True).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file_path
    assert spark.conf.get(SHARED_FOLDER_SETTING, "") in file_path
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )
