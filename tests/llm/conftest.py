"""Fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA
from wordvote.llm.encoding import get_tokenizer_path


@pytest.fixture(scope="session")
def docs(table):
    """Return a factory for multi-partition document DataFrames with collision-prone columns."""
    extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    return (
        lambda rows: table(rows, DOCUMENTS_SCHEMA)
        .withColumns(extra_columns)
        .repartition(3)
    )


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that calls the tokenizers library directly on a full text."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


@pytest.fixture(scope="session")
def table_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")
