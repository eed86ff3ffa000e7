"""Tests comparing each built-in query with its reference SQL in DuckDB, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import samples
from tests.comparing import assert_matches_sql
from wordvote.commands import discover_queries
from wordvote.plans import (
    corpora_sql,
    incoming_sql,
    models_sql,
    predictions_sql,
    quality_sql,
)
from wordvote.session import BROADCAST_SETTING

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (corpora_sql, models_sql, predictions_sql, quality_sql, incoming_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}

# Queries with defined behaviour on empty or degenerate input tables.
DEGENERATE_CASES = {
    "no_model": [
        "classify_table",
        "compare_models",
        "daily_retrain_backtest",
        "em_with_unlabelled",
        "learning_curve",
        "model_stats",
        "overall_metrics",
        "rescore_after_changes",
        "retrain_and_release",
        "trace_mistakes",
    ],
    "one_class": [
        "explain_predictions",
        "reject_thresholds",
        "roc_auc_by_class",
        "self_training",
    ],
    "no_documents": ["estimate_class_shares", "overall_metrics", "roc_auc_by_class"],
    "no_rows": [
        "compare_scoring_modes",
        "cross_validate",
        "learning_curve",
        "retrain_and_release",
        "smoothing_sweep",
    ],
}
# Scoring queries are rerun with a broadcast budget too small for any model.
SCORING_QUERIES = [
    name
    for name in SQL_STATEMENTS
    if QUERIES[name].__module__.endswith(("predictions", "quality", "incoming"))
    or name == "class_divergence"
]
CASES = [(tables, name) for tables in ("sf0.01", "odd") for name in SQL_STATEMENTS]
CASES += [
    (tables, name) for tables, names in DEGENERATE_CASES.items() for name in names
]
CASES += [("large_model", name) for name in SCORING_QUERIES]


@pytest.fixture(scope="module")
def comparisons(spark, request, data_dir, odd_dir, tmp_path_factory):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    dataset_dirs = {
        "sf0.01": str(data_dir / "sf0.01"),
        "odd": odd_dir,
        "large_model": odd_dir,
    }
    low_budget_spark = spark.newSession()
    low_budget_spark.conf.set(BROADCAST_SETTING, 4_000)
    for name, tables in samples.degenerate_tables().items():
        dataset_dirs[name] = samples.write_tables(tmp_path_factory.mktemp(name), tables)

    def compare_with_sql(dataset, query_name):
        result = QUERIES[query_name](
            low_budget_spark if dataset == "large_model" else spark,
            dataset_dirs[dataset],
        )
        assert_matches_sql(result, SQL_STATEMENTS[query_name], dataset_dirs[dataset])

    selected_tests = {item.name for item in request.session.items}
    cases = [
        case
        for case in CASES
        if f"test_query_matches_its_sql[{'-'.join(case)}]" in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare_with_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_its_sql(comparisons, tables, name):
    comparisons[tables, name].result()


def test_only_approximate_and_iterative_queries_lack_reference_sql():
    assert QUERIES.keys() - SQL_STATEMENTS.keys() == {
        "approx_frequent_terms",
        "approx_margin_quantiles",
        "approx_vocabulary_sizes",
        "bootstrap_macro_f1",
        "discover_classes",
        "fit_temperature",
        "logistic_baseline",
        "merge_similar_classes",
    }
