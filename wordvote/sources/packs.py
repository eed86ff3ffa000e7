"""Read and write packs: corpora stored as SequenceFiles of ``class:name`` keys and text values."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordvote.operators.corpus import pack_records, unpack_records
from wordvote.sources import storage
from wordvote.sources.sequence_files import read_pairs, write_pairs
from wordvote.sources.tables import empty_table
from wordvote.sources.versions import resolve_read_path

RECORD_SCHEMA = "record_key string, record_value string"
TRAINING_PACK = "training"
TEST_PACK = "test"

_UNNAMED_PACK_FOLDER = "%"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a pack's raw records as record_key and record_value."""
    return read_pairs(spark, path, RECORD_SCHEMA)


def read_corpus_seq(spark: SparkSession, path: str) -> DataFrame:
    """Read a pack as a corpus with label, doc_name and text."""
    return unpack_records(read_records(spark, path))


def write_corpus_seq(
    corpus: DataFrame, folder: str, name_column: str = "doc_name"
) -> None:
    """Write the documents that have a valid record key as one pack. The folder must not exist."""
    write_pairs(pack_records(corpus, name_column), folder)


def read_packs(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of every pack in a folder, adding the pack name as ``pack``."""
    folder = resolve_read_path(spark, path)
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"{path} does not exist")
    pack_dfs = (
        read_records(spark, f"{folder}/{name}").withColumn(
            "pack", F.lit(_parse_pack_name(name))
        )
        for name in storage.list_child_names(spark, folder)
        if not name.startswith((".", "_"))
    )
    return reduce(
        DataFrame.unionByName,
        pack_dfs,
        empty_table(spark, f"pack string, {RECORD_SCHEMA}"),
    )


def pack_names(df: DataFrame) -> Iterator[str]:
    """Iterate over the distinct values of the ``pack`` column, each of which becomes a dataset."""
    return (row.pack for row in df.select("pack").distinct().toLocalIterator())


def pack_folder(parent: str, pack: str) -> str:
    """Return a pack's folder, escaped so that Hadoop does not treat it as a glob or hidden path."""
    name = re.sub(r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(pack, safe=""))
    return f"{parent}/{name or _UNNAMED_PACK_FOLDER}"


def _parse_pack_name(folder_name: str) -> str:
    return "" if folder_name == _UNNAMED_PACK_FOLDER else unquote(folder_name)
