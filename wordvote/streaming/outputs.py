"""The two kinds of table that streaming jobs write, both as ordinary Parquet.

What a batch adds goes into a partition named for the batch. Sums over all batches are saved whole,
like the output of any batch job. A batch that is replayed after a stop finds what it has already
written and keeps it, so nothing is doubled and nothing has to be deleted.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordvote.operators.lookup import filter_by_keys
from wordvote.session import run_concurrently
from wordvote.sources import storage
from wordvote.sources.tables import empty_table, write_parquet, write_tables
from wordvote.sources.versions import list_committed_versions, publish

# Number of batches between snapshots of a large aggregate. One is always saved when a run ends.
SAVE_EVERY = 8

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by ``batch_id``. Any Parquet reader sees each row exactly once."""

    spark: SparkSession
    folder: str
    schema: str

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch's partition unless already committed, via a hidden staging folder."""
        partition = self._partition(batch_id)
        attempts_dir = f"{self.folder}/_attempts/{batch_id}"
        if self._is_complete(partition):
            return
        attempts = (
            f"{attempts_dir}/{name}"
            for name in storage.list_child_names(self.spark, attempts_dir)
        )
        if not (staging_dir := next(filter(self._is_complete, attempts), None)):
            staging_dir = f"{attempts_dir}/{uuid.uuid4().hex}"
            df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(staging_dir)
        storage.move_files(self.spark, staging_dir, partition, last=_SUCCESS_MARKER)

    def count_batches(self) -> int:
        """Count the committed batches, using exponential search to avoid listing all partitions."""

        def is_missing(batch_id: int) -> bool:
            return not self._is_complete(self._partition(batch_id))

        upper_bound = next(
            2**power - 1 for power in count() if is_missing(2**power - 1)
        )
        return bisect_left(range(upper_bound), True, key=is_missing)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        batch_ids = range(self.count_batches()) if batch_ids is None else batch_ids
        schema = f"{self.schema}, batch_id bigint"
        partitions = [*map(self._partition, batch_ids)]
        if not partitions:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*partitions)
        )

    def look_up(self, lookup_keys: DataFrame) -> DataFrame:
        """Return rows matching ``lookup_keys`` (doc_id, batch_id), pruning all other partitions."""
        batch_ids = lookup_keys.agg(F.collect_set("batch_id")).first()[0]
        df = self.read(batch_ids)
        return (filter_by_keys(df, lookup_keys) if batch_ids else df).drop("batch_id")

    def _partition(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def _is_complete(self, folder: str) -> bool:
        return storage.exists(self.spark, f"{folder}/{_SUCCESS_MARKER}")


def append_all(batch_id: int, rows_by_table: Mapping[BatchTable, DataFrame]) -> None:
    """Append a batch to several tables concurrently."""
    writes = (
        partial(table.append, batch_id, df) for table, df in rows_by_table.items()
    )
    run_concurrently(next(iter(rows_by_table)).spark, writes)


@dataclass(frozen=True)
class VersionedAggregate:
    """The table ``path/name``, where version n aggregates the first n batches with ``combine``.

    The ``derived`` tables are saved in the same version, so they stay consistent with it. The
    version listing is cached, so an instance sees only the versions that existed on first use and
    those it writes itself.
    """

    spark: SparkSession
    path: str
    name: str
    schema: str
    combine: Transform
    derived: Mapping[str, Transform] = field(default_factory=dict)

    @cached_property
    def folders(self) -> dict[int, str]:
        """The folder of each committed version, keyed by version number."""
        return list_committed_versions(self.spark, self.path)

    def version(self) -> int:
        """Return the latest version, which is the number of batches the saved table covers."""
        return max(self.folders, default=0)

    def saved(self) -> DataFrame:
        """Read the latest saved version, or return an empty DataFrame if there is none."""
        if not self.folders:
            return empty_table(self.spark, self.schema)
        folder = self.folders[self.version()]
        return self.spark.read.schema(self.schema).parquet(f"{folder}/{self.name}")

    def add(self, version: int, df: DataFrame) -> None:
        """Merge ``df`` into the aggregate and save it as ``version``, unless that exists."""
        if version in self.folders:
            return
        totals = self.combine(self.saved().unionByName(df, allowMissingColumns=True))
        with publish(self.spark, self.path, overwrite=True, number=version) as folder:
            totals = write_parquet(totals, f"{folder}/{self.name}")
            if self.derived:
                write_tables(
                    folder,
                    **{name: derive(totals) for name, derive in self.derived.items()},
                )
        self.folders[version] = folder

    def catch_up(self, deltas: BatchTable) -> None:
        """Merge the pending batches of ``deltas`` into the aggregate and save it."""
        n_batches = deltas.count_batches()
        self.add(
            n_batches, deltas.read(range(self.version(), n_batches)).drop("batch_id")
        )

    def current(self, deltas: BatchTable) -> DataFrame:
        """Return the aggregate that `catch_up` would save, without writing it."""
        if not (pending_ids := range(self.version(), deltas.count_batches())):
            return self.saved()
        return self.combine(
            self.saved().unionByName(deltas.read(pending_ids).drop("batch_id"))
        )


def sum_by_keys(*keys: str) -> Transform:
    """Return a transform that sums non-key columns by key and drops rows whose first sum is 0."""

    def combine(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        sums = df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))
        return sums.where(F.col(value_cols[0]) != 0)

    return combine
