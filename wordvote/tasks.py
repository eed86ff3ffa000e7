"""Helpers for running NumPy code in Spark tasks on chunks of bounded size.

A task function takes Arrow data and returns a dictionary of equal-length columns.
"""

from __future__ import annotations

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wordvote
from wordvote.ragged import Ragged, run_start_mask
from wordvote.session import new_scratch_folder
from wordvote.sources import storage

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of bytes per byte of text; at this size they fit in the CPU cache.
CHUNK_BYTES = 2**20
# Each batch sent to Python has several off-heap copies, and some of those buffers outlive the task
# until the next garbage collection. At Spark's default of 64 MB, they add up to hundreds of MB.
MAX_BATCH_BYTES = 4 * CHUNK_BYTES
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_ARCHIVE_NAME = "wordvote-tasks.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def map_partitions(
    df: DataFrame, task: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``task`` to each partition's iterator of Arrow batches."""
    to_table = _make_table_converter(df.sparkSession, schema)

    def run_task(batches: Batches) -> Batches:
        for columns in task(batches):
            yield from to_table(columns).to_batches()

    return df.mapInArrow(run_task, schema)


def map_chunks(
    df: DataFrame,
    task: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    n_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``task`` to chunks of whole rows, each with about ``n_bytes`` of column ``by``."""
    return map_partitions(
        df, lambda batches: map(task, split_batches(batches, by, n_bytes)), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], task: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``task`` to each group of rows. The caller must ensure that groups are small."""
    to_table = _make_table_converter(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(lambda group: to_table(task(group)), schema)


def map_groups_in_batches(
    df: DataFrame, keys: Sequence[str], task: Callable[[Batches], Columns], schema: str
) -> DataFrame:
    """Like `map_groups`, but pass each group as a batch iterator, so groups can be any size."""
    to_table = _make_table_converter(df.sparkSession, schema)

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_table(task(batches)).to_batches()

    return df.groupBy(*keys).applyInArrow(run_task, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    task: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by ``keys``."""
    to_table = _make_table_converter(left.sparkSession, schema)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_rows, right_rows: to_table(task(left_rows, right_rows)), schema
    )


def create_local_dataframe(
    spark: SparkSession, columns: Columns, schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side columns. Reading it needs no Python worker."""
    return spark.createDataFrame(_make_table_converter(spark, schema)(columns))


def split_batches(
    batches: Batches, by: str = "text", n_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches so each has at most ``n_bytes`` of column ``by``, excluding its last row."""
    for batch in batches:
        row_offsets = Ragged.from_binary(batch[by]).offsets[:-1]
        chunk_starts = np.flatnonzero(run_start_mask(row_offsets // n_bytes))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def pack_by_key(key: str, keys: np.ndarray, /, **columns: np.ndarray) -> dict[str, Any]:
    """Return one row per run of equal ``keys``, with the run's values packed into binary columns.

    Shuffling packed rows costs a few bytes per entry, compared with dozens for one row per entry.
    """
    offsets = np.append(np.flatnonzero(run_start_mask(keys)), len(keys))
    packed = {
        name: Ragged(values, offsets).to_binary() for name, values in columns.items()
    }
    return {key: keys[offsets[:-1]], **packed}


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable argsort of non-negative integers, in linear time if they fit in 16 bits."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), stable=True
    )


def n_parts(spark: SparkSession, total_size: int | None, max_part_size: int) -> int:
    """Return the number of partitions needed to keep each within ``max_part_size``.

    Up to 16 times as many are used if cores would otherwise be idle.
    """
    min_parts = (total_size or 1) / max_part_size
    return max(
        math.ceil(min_parts),
        min(spark.sparkContext.defaultParallelism, int(16 * min_parts)),
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it was already submitted as an archive."""
    package_dir = Path(wordvote.__file__).parent
    with _SHIP_PACKAGE_LOCK:
        if not package_dir.is_dir() or any(
            _ARCHIVE_NAME in name for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = f"{new_scratch_folder(spark)}/{_ARCHIVE_NAME}"
        storage.write_file(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at `MAX_BATCH_BYTES`, unless the session already sets a limit."""
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, MAX_BATCH_BYTES)


def _make_table_converter(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.Table]:
    """Return a function that converts a task's columns to an Arrow table with the given schema.

    An empty mapping is converted to an empty table.
    """
    ship_package(spark)
    _limit_arrow_batch_size(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: (
        pa.table(dict(columns), arrow_schema) if columns else arrow_schema.empty_table()
    )
