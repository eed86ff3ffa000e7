"""Per-document sums of values looked up by key in a table of any size.

A key is a 64-bit integer that identifies a word, a bigram or similar. The table's most frequent
keys, up to a given limit, are broadcast and resolved map-side. The remaining keys are prefiltered
with a Bloom filter of the table and shuffled to tiles as packed lookup requests. A tile pairs one
hash bucket of the table with one stripe of the corpus. The stripe acts as a salt, so even a key
that occurs in every document is spread over all stripes. Both lookup paths give the same sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.llm.bloom import BloomFilter
from wordvote.llm.words import mix64
from wordvote.operators.checkpoints import materialize, measure, releasing_shuffles
from wordvote.ragged import Ragged, run_start_mask
from wordvote.tasks import (
    Batches,
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    map_chunks,
    stable_argsort,
    pack_by_key,
)

KEYS_PER_BUCKET = 2**19
REQUESTS_PER_TILE = 2**21
# Large lookups run in slices, which reduces disk usage at the cost of one text scan per slice.
REQUESTS_PER_SLICE = 2**24
MAX_SLICES = 4

# Keys are partitioned modulo a prime so that the partition depends on all their bits.
_PRIME = 1_000_000_007
_KEY_BYTES = 8
# Unresolved keys are cached if they take at most this fraction of the size of their texts, which
# avoids rescanning the texts.
_KEPT_SHARE = 1 / 8

# Maps a batch of doc_id and text to each document's keys and any extra per-document columns.
KeyExtractor = Callable[[pa.RecordBatch], tuple[Ragged, Columns]]
ColumnTypes = Mapping[str, np.dtype]


@dataclass(frozen=True)
class KeyTable:
    """A lookup table split into broadcast rows (``sent``) and a Bloom-filtered ``rest``."""

    sent: Broadcast
    rest: DataFrame
    n_rest: int
    in_rest: Broadcast

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        max_broadcast_rows: int,
        key_counts: DataFrame | None = None,
    ) -> KeyTable:
        """Build a table from rows of a unique ``key``, its count ``n``, and long or double values.

        At most ``max_broadcast_rows`` rows are collected. ``rows`` is scanned up to four times; if
        that is expensive, pass a cheaper ``key_counts`` with exactly the same ``key`` and ``n``.
        """
        spark = rows.sparkSession
        key_counts = key_counts or rows
        is_frequent, n_rest = find_frequency_cutoff(key_counts, max_broadcast_rows)
        with releasing_shuffles(spark):
            frequent_pdf = (
                rows.where(is_frequent).drop("n").toArrow().to_pandas().set_index("key")
            )
            bloom_filter = BloomFilter.of(key_counts.where(~is_frequent), n_rest)
        broadcast = spark.sparkContext.broadcast
        return cls(
            broadcast(frequent_pdf),
            rows.where(~is_frequent).drop("n"),
            n_rest,
            broadcast(bloom_filter),
        )

    def sums(
        self,
        texts: DataFrame,
        keys_of: KeyExtractor,
        extra_schema: str,
        column_overrides: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Sum each value column over the keys of each row of ``texts``, by its unique doc_id.

        Every occurrence of a key counts, and keys missing from the table add nothing.
        ``extra_schema`` describes the extra columns returned by ``keys_of``. Large ones can be
        replaced by ``column_overrides`` expressions before any row is stored or shuffled.
        """
        value_cols = self.rest.drop("key").columns
        schema = f"doc_id long, {extra_schema}, {self._value_fields}"
        task = partial(
            _sum_broadcast_values, keys_of=keys_of, sent=self.sent, in_rest=self.in_rest
        )
        partial_df = map_chunks(texts, task, f"{schema}, n_open long, open binary")
        partial_df = partial_df.withColumns(dict(column_overrides or {}))
        if not self.n_rest:
            return partial_df.drop("n_open", "open")

        is_cached = F.octet_length("open") == _KEY_BYTES * F.col("n_open")
        partial_df, stats = measure(
            partial_df, as_table=True, n_open=F.sum("n_open"), kept=F.every(is_cached)
        )
        broadcast_sums = partial_df.drop("n_open", "open")
        if not stats["n_open"]:
            return broadcast_sums
        if stats["kept"]:
            texts, keys_of = (
                partial_df.select("doc_id", F.col("open").alias("text")),
                _read_cached_keys,
            )
        tiling = _Tiling.of(self.n_rest, stats["n_open"])
        slice_sums = (
            self._serve(texts, keys_of, tiling, slice_id)
            for slice_id in range(tiling.n_slices)
        )
        totals = F.struct(*(F.sum(name).alias(name) for name in value_cols))
        rest_sums = (
            reduce(DataFrame.unionByName, slice_sums)
            .groupBy("doc_id")
            .agg(totals.alias("more"))
        )
        merged_cols = {
            name: F.col(name) + F.zeroifnull(f"more.{name}") for name in value_cols
        }
        return (
            broadcast_sums.join(rest_sums, "doc_id", "left")
            .withColumns(merged_cols)
            .drop("more")
        )

    def release(self) -> None:
        """Destroy the broadcast variables. No sums of this table can be computed afterwards."""
        self.sent.destroy()
        self.in_rest.destroy()

    def _serve(
        self, texts: DataFrame, keys_of: KeyExtractor, tiling: _Tiling, number: int
    ) -> DataFrame:
        """Compute the sums over one slice of ``rest``, for the documents with keys in it."""
        build_requests = partial(
            _build_lookup_requests,
            keys_of=keys_of,
            sent=self.sent,
            in_rest=self.in_rest,
        )
        requests = map_chunks(
            texts,
            partial(build_requests, tiling=tiling, number=number),
            "bucket long, keys binary, doc_ids binary, stripe long",
        )
        buckets = map_partitions(
            self.rest.where(F.pmod("key", _PRIME) % tiling.n_slices == number),
            partial(_pack_by_bucket, tiling=tiling),
            f"bucket long, {_binary_schema(*self.rest.columns)}",
        )
        stripes = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(tiling.n_stripes - 1))
        )
        types = self.sent.value.dtypes.to_dict()
        partial_sums = map_cogroups(
            requests,
            buckets.withColumn("stripe", stripes),
            ["bucket", "stripe"],
            partial(_resolve_lookup_requests, tiling=tiling, types=types),
            f"bucket long, {_binary_schema('doc_ids', *types)}, stripe long",
        )
        schema = f"doc_id long, {self._value_fields}"
        sums = map_groups(
            partial_sums,
            ["bucket", "stripe"],
            partial(_merge_partial_sums, types=types),
            schema,
        )
        with releasing_shuffles(texts.sparkSession):
            return materialize(sums, as_table=True)

    @property
    def _value_fields(self) -> str:
        return self.rest.drop("key").schema.toNullable().toDDL()


def find_frequency_cutoff(key_counts: DataFrame, most: int) -> tuple[Column, int]:
    """Return a filter on ``n`` that keeps at most ``most`` rows, and the excluded row count."""
    # Eight log-scale bins per doubling, so the histogram has at most 512 rows.
    histogram = key_counts.groupBy(F.floor(8 * F.log2("n"))).agg(
        F.max("n"), F.count("*")
    )
    _, bin_maxima, bin_sizes = (
        np.array(sorted(histogram.collect(), reverse=True), np.int64).reshape(-1, 3).T
    )
    is_excluded = np.cumsum(bin_sizes) > most
    return F.col("n") > int(bin_maxima[is_excluded].max(initial=0)), int(
        bin_sizes[is_excluded].sum()
    )


@dataclass(frozen=True)
class _Tiling:
    """Partitioning of the table into slices and buckets, and of the corpus into stripes."""

    n_slices: int
    n_buckets: int
    n_stripes: int

    @classmethod
    def of(cls, n_keys: int, n_requests: int) -> _Tiling:
        n_slices = min(math.ceil(n_requests / REQUESTS_PER_SLICE), MAX_SLICES)
        n_buckets = math.ceil(n_keys / n_slices / KEYS_PER_BUCKET)
        n_stripes = math.ceil(n_requests / n_slices / n_buckets / REQUESTS_PER_TILE)
        return cls(n_slices, n_buckets, n_stripes)

    def slice_of(self, keys: np.ndarray) -> np.ndarray:
        return keys % _PRIME % self.n_slices

    def by_bucket(self, keys: np.ndarray, /, **columns: np.ndarray) -> dict:
        buckets = keys % _PRIME // self.n_slices % self.n_buckets
        order = stable_argsort(buckets)
        return pack_by_key(
            "bucket", buckets[order], **{n: c[order] for n, c in columns.items()}
        )


def _sum_broadcast_values(
    batch: pa.RecordBatch, keys_of: KeyExtractor, sent: Broadcast, in_rest: Broadcast
) -> Columns:
    keys, extra_cols = keys_of(batch)
    indices = keys.holding(sent.value.index.get_indexer(keys.values))
    matched_indices = indices.where(indices.values >= 0)
    unmatched_keys = keys.where(indices.values < 0)
    sums = {
        name: matched_indices.holding(
            column.to_numpy().take(matched_indices.values)
        ).reduce()
        for name, column in sent.value.items()
    }
    unresolved = unmatched_keys.where(in_rest.value.may_hold(unmatched_keys.values))
    should_cache = unresolved.values.nbytes <= _KEPT_SHARE * batch["text"].nbytes
    cached_keys = unresolved.where(
        np.full(len(unresolved.values), should_cache)
    ).to_binary()
    return dict(
        doc_id=batch["doc_id"],
        **extra_cols,
        **sums,
        n_open=unresolved.lengths,
        open=cached_keys,
    )


def _read_cached_keys(batch: pa.RecordBatch) -> tuple[Ragged, Columns]:
    return Ragged.from_binary(batch["text"], np.int64), {}


def _build_lookup_requests(
    batch: pa.RecordBatch,
    keys_of: KeyExtractor,
    sent: Broadcast,
    in_rest: Broadcast,
    tiling: _Tiling,
    number: int,
) -> Columns:
    keys, _ = keys_of(batch)
    keys = keys.where(tiling.slice_of(keys.values) == number)
    keys = keys.where(in_rest.value.may_hold(keys.values))
    keys = keys.where(sent.value.index.get_indexer(keys.values) < 0)
    doc_ids = batch["doc_id"].to_numpy()
    requests = tiling.by_bucket(
        keys.values, keys=keys.values, doc_ids=doc_ids[keys.rows]
    )
    stripe = mix64(doc_ids[:1].view(np.uint64)) % np.uint64(tiling.n_stripes)
    return requests | {"stripe": stripe.repeat(len(requests["bucket"]))}


def _pack_by_bucket(batches: Batches, tiling: _Tiling) -> Iterator[Columns]:
    for batch in batches:
        columns = {name: batch[name].to_numpy() for name in batch.column_names}
        yield tiling.by_bucket(columns["key"], **columns)


def _resolve_lookup_requests(
    requests: pa.Table, bucket: pa.Table, tiling: _Tiling, types: ColumnTypes
) -> Columns:
    """Compute a tile's partial sums per document, bucketed by doc_id hash within the stripe."""
    if not len(requests) or not len(bucket):
        return {}
    key_index = pd.Index(_unpack_column(bucket, "key"))
    indices = key_index.get_indexer(_unpack_column(requests, "keys"))
    indices, doc_ids = (
        indices[indices >= 0],
        _unpack_column(requests, "doc_ids")[indices >= 0],
    )
    run_starts = np.flatnonzero(run_start_mask(doc_ids))
    sums = {
        name: np.add.reduceat(
            _unpack_column(bucket, name, dtype).take(indices), run_starts
        )
        for name, dtype in types.items()
    }
    doc_hashes = mix64(doc_ids[run_starts].view(np.uint64)).view(np.int64)
    packed_sums = tiling.by_bucket(doc_hashes, doc_ids=doc_ids[run_starts], **sums)
    return packed_sums | {
        "stripe": np.full(len(packed_sums["bucket"]), requests["stripe"][0].as_py())
    }


def _merge_partial_sums(answers: pa.Table, types: ColumnTypes) -> Columns:
    doc_indices, doc_ids = pd.factorize(_unpack_column(answers, "doc_ids"))
    sums = {name: np.zeros(len(doc_ids), dtype) for name, dtype in types.items()}
    for name, total in sums.items():
        np.add.at(total, doc_indices, _unpack_column(answers, name, total.dtype))
    return {"doc_id": doc_ids, **sums}


def _binary_schema(*names: str) -> str:
    return ", ".join(f"{name} binary" for name in names)


def _unpack_column(
    rows: pa.Table, name: str, dtype: DTypeLike = np.int64
) -> np.ndarray:
    return Ragged.from_binary(rows[name], dtype).values
