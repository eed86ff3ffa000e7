"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests import brute_force
from wordvote.operators.model import Model
from wordvote.sources.tables import SCHEMAS


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence], tolerance=1e-9
):
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_model_matches_corpus(model: Model, corpus: Iterable[tuple]) -> None:
    """Assert that all three model tables match a reference trained on (doc_id, label, text) rows."""
    expected = brute_force.train(corpus)
    assert_rows_equal(model.term_counts, brute_force.model_to_count_rows(expected))
    assert_rows_equal(
        model.class_totals,
        [(label, terms.total()) for label, terms in expected.items()],
    )
    assert_rows_equal(
        model.vocabulary, [(term,) for term in set().union(*expected.values())]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(statement: str, table_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the standard tables in ``table_dir``; return column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, statement: str, table_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    columns, rows = run_sql(statement, table_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]
