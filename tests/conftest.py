"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import samples
from wordvote.operators.model import fit
from wordvote.session import BROADCAST_SETTING, build_session
from wordvote.sources.tables import CORPUS_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Allow one retry per task, as needed after executor loss.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema (default: corpus schema)."""
    return lambda rows, schema=CORPUS_SCHEMA: spark.createDataFrame(
        samples.to_arrow_table(rows, schema)
    )


@pytest.fixture(scope="session")
def market_model(table):
    return fit(table(samples.MARKET_TRAINING))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.edge_case_tables()
    )


@pytest.fixture
def broadcast_budget(spark):
    """Override the broadcast budget for one test, to force the query plans for large models."""
    yield lambda n_bytes: spark.conf.set(BROADCAST_SETTING, n_bytes)
    spark.conf.unset(BROADCAST_SETTING)
