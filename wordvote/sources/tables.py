"""Parquet readers and writers, and the schemas of the standard tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordvote.session import run_concurrently
from wordvote.sources import storage
from wordvote.sources.versions import publish, resolve_read_path

CORPUS_SCHEMA = "doc_id bigint, label string, text string"

SCHEMAS = {
    "corpus_files": "file_path string, content binary, modified_at timestamp",
    "packed_records": "record_key string, record_value string, pack string",
    "train_docs": CORPUS_SCHEMA,
    "test_docs": CORPUS_SCHEMA,
    "documents": "doc_id bigint, text string, lang string",
    "stored_counts": "run_id bigint, label string, term string, n int",
    "corpus_changes": (
        "change_id bigint, doc_id bigint, change_kind string, label string, text string, "
        "changed_at timestamp"
    ),
    "incoming_docs": (
        "doc_id bigint, feed string, published_at timestamp, queued_at timestamp, text string"
    ),
    "label_reviews": "review_id bigint, doc_id bigint, label string, reviewed_at timestamp",
}

# Spark's minimum file split size, and the minimum amount of text worth tokenizing in its own task.
_MIN_SPLIT_BYTES = 4 * 2**20
_TEXT_BYTES_PER_TASK = 128 * 2**10


@dataclass(frozen=True)
class Tables:
    """A folder of standard tables stored as ``<name>.parquet``. Read one with ``tables[name]``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        read_fn = (
            read_corpus
            if name in ("train_docs", "test_docs", "documents")
            else read_table
        )
        return read_fn(self.spark, self.path(name), SCHEMAS[name])


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read plain Parquet, or the current version of a versioned output."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(resolve_read_path(spark, path))


def read_corpus(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a table of documents with a unique ``doc_id``.

    A table too small to give each core a file split is repartitioned by ``doc_id``, because
    tokenizing costs far more than reading. Larger tables keep their input partitioning.
    """
    folder = resolve_read_path(spark, path)
    corpus = read_table(spark, folder, schema)
    n_files, n_bytes = storage.get_file_count_and_size(spark, folder)
    n_tasks = min(
        spark.sparkContext.defaultParallelism, n_bytes // _TEXT_BYTES_PER_TASK
    )
    if n_tasks >= 2 * max(n_files, n_bytes // _MIN_SPLIT_BYTES, 1):
        return corpus.repartition(n_tasks, "doc_id")
    return corpus


def write_table(
    frame: DataFrame, path: str, overwrite: bool = False, plain: bool = False
) -> DataFrame:
    """Publish a DataFrame as a Parquet table and return it read back from storage.

    A ``plain`` table is unversioned, so any Parquet reader can open its path. It cannot be
    overwritten, and the path must not exist yet.
    """
    if plain:
        return write_parquet(frame, path)
    with publish(frame.sparkSession, path, overwrite) as folder:
        return write_parquet(frame, folder)


def write_parquet(frame: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame to a new folder and return it read back from storage."""
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def write_tables(folder: str, **tables: DataFrame) -> None:
    """Write DataFrames concurrently, each to a new subfolder named after its keyword."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        (
            partial(frame.write.parquet, f"{folder}/{name}")
            for name, frame in tables.items()
        ),
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(1).select(*null_columns).limit(0)
