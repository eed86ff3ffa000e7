"""A corpus as a sharded sparse matrix, for iterative training that makes dozens of passes over it.

Documents are hash-partitioned once, by id, into shards of bounded size. Each shard is one row of
packed arrays, as is its training state. A step is a single Spark job: shards aggregate document
vectors into term vectors, these are summed across shards, and each shard updates its state from the
totals. A term is shuffled once per shard regardless of its frequency, and after the first step only
if it occurs in multiple shards. Terms are identified by 64-bit hashes.

The matrix stays cached in its partitions, and each new state is shuffled to them once. If an
executor is lost, its shards are recovered from the checkpoint. A step's shuffle files are deleted
as soon as it finishes.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.operators.checkpoints import materialize, measure, releasing_shuffles
from wordvote.ragged import run_start_mask
from wordvote.tasks import (
    Batches,
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    n_parts,
)

# Sized for vectors of `_USUAL_WIDTH`. Wider vectors get smaller shards, narrower ones up to 4x this.
ENTRIES_PER_SHARD = 2**20

_USUAL_WIDTH = 256
_ENTRIES_AT_ONCE = 2**13
_ARRAYS = "shard int, arrays binary"
# Sentinel hash for a virtual term that occurs once in every document.
_EVERY_DOCUMENT = 0

Arrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Shard:
    """A sparse COO matrix: document ``rows[i]`` has ``values[i]`` for term ``terms[places[i]]``.

    ``state`` holds the remaining document columns and the arrays returned by the last step.
    ``ids`` is the original doc_id column, including nulls.
    """

    rows: np.ndarray
    places: np.ndarray
    values: np.ndarray
    terms: np.ndarray
    ids: pa.Array
    state: Arrays

    def __len__(self) -> int:
        return len(self.ids)

    def only(self, kept: np.ndarray) -> Shard:
        """Filter the entries by the boolean mask ``kept``, retaining all documents and terms."""
        rows = self.rows[kept]
        term_indices = self.places[kept]
        values = self.values[kept]
        return replace(self, rows=rows, places=term_indices, values=values)

    def per_term(self, vectors: np.ndarray) -> np.ndarray:
        """For each term, sum the vectors of its documents, weighted by the term's values."""
        sums = np.zeros((len(self.terms), vectors.shape[1]), self.values.dtype)
        term_indices = self.places.astype(np.intp)
        lengths = np.bincount(self.rows, minlength=len(self))
        for dim in np.flatnonzero(vectors.any(axis=0)):
            weighted = self.values * vectors[:, dim].repeat(lengths)
            sums[:, dim] = np.bincount(term_indices, weighted, len(self.terms))
        return sums

    def per_document(self, get_vectors: Callable[[slice], np.ndarray]) -> np.ndarray:
        """For each document, sum the vectors of its entries, weighted by their values."""
        sums = np.zeros((len(self), get_vectors(slice(0)).shape[1]))
        for start in range(0, len(self.rows), _ENTRIES_AT_ONCE):
            entries = slice(start, start + _ENTRIES_AT_ONCE)
            row_starts = np.flatnonzero(run_start_mask(self.rows[entries]))
            weighted = get_vectors(entries) * self.values[entries, None]
            sums[self.rows[entries][row_starts]] += np.add.reduceat(
                weighted, row_starts
            )
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the document-term matrix by ``weights``, which has one row per term.

        Documents with the same number of entries are batched into one matrix multiplication.
        """
        sums = np.zeros((len(self), weights.shape[1]))
        lengths = np.bincount(self.rows, minlength=len(self))
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(lengths)
        for group in np.split(
            order, np.flatnonzero(run_start_mask(lengths[order]))[1:]
        ):
            length = lengths[group[0]]
            for rows in np.array_split(
                group, 1 + (len(group) - 1) * length // _ENTRIES_AT_ONCE
            ):
                entries = starts[rows, None] + np.arange(length)
                batch_weights = weights.take(self.places[entries], axis=0)
                sums[rows] = (self.values[entries][:, None] @ batch_weights)[:, 0]
        return sums


ScatterFn = Callable[[Shard], np.ndarray]
UpdateFn = Callable[[Shard, np.ndarray, np.ndarray], tuple[Arrays, np.ndarray]]
RoundingFn = Callable[[np.ndarray], np.ndarray]


class ShardedMatrix:
    """Sharded documents (doc_id, weighted ``terms``, any numeric columns) and their training state.

    Use it as a context manager; the matrix is cached until the block exits. ``n_entries`` may be
    an upper bound, and ``width`` is the dimension of the vectors used in training.
    """

    _VALUES = "array<float>"

    def __init__(
        self, documents: DataFrame, n_entries: int | None, width: int = _USUAL_WIDTH
    ):
        entries_per_shard = (
            ENTRIES_PER_SHARD * _USUAL_WIDTH // max(width, _USUAL_WIDTH // 4)
        )
        self._count = n_parts(documents.sparkSession, n_entries, entries_per_shard)
        sharded = documents.withColumns(
            {
                "shard": F.pmod(F.hash("doc_id"), self._count),
                "values": F.col("terms.value").cast(self._VALUES),
                "terms": F.transform("terms.term", lambda term: self._key(term)),
            }
        )
        self._built = self._stored(sharded, _build_shard_arrays)
        self._fixed = self._by_shard(self._built)
        self._state = self._by_shard(
            self._built.withColumn("arrays", F.lit(None).cast("binary"))
        )

    def __enter__(self) -> Self:
        _cache_eagerly(self._fixed)
        return self

    def __exit__(self, *_) -> None:
        self._fixed.unpersist()
        self._state.unpersist()

    def step(
        self,
        spread: ScatterFn,
        update: UpdateFn,
        n_sums: int,
        rounded: RoundingFn = np.float32,
    ) -> np.ndarray:
        """Run one state update and return the ``n_sums`` metrics summed across shards.

        ``spread`` returns one vector per document. ``update`` receives their corpus-wide
        `Shard.per_term` totals and their unweighted sum, and returns the new state and its metrics.
        Vectors are ``rounded`` before being shuffled or stored, and the zeroed bits compress away.
        """
        scatter = partial(
            _scatter_term_values, spread=spread, rounded=rounded, n_buckets=self._count
        )
        messages = self._with_shards(
            self._state, scatter, "bucket int, parcel binary, shard int"
        )
        totals = self._in_buckets(
            messages, partial(_add_up, rounded=rounded), "shard int"
        )
        updated = self._with_shards(
            self._by_shard(totals.unionByName(self._state, allowMissingColumns=True)),
            partial(_apply_shard_update, spread=spread, update=update, rounded=rounded),
            f"{_ARRAYS}, sums array<double>",
        )
        sums = F.expr(
            "array(" + ", ".join(f"sum(sums[{i}])" for i in range(n_sums)) + ")"
        )
        with releasing_shuffles(updated.sparkSession):
            state, metrics = measure(updated, sums=F.array_join(sums, " ", "0"))
        self._state.unpersist()
        self._state = _cache_eagerly(self._by_shard(state.drop("sums")))
        return np.array(metrics["sums"].split(), float)

    def total(self, numbers_of: Callable[[Shard], np.ndarray]) -> np.ndarray:
        """Sum one vector per shard, reducing in chunks. No terms or state are shuffled."""
        split = partial(_split_sums, numbers_of=numbers_of, n_buckets=self._count)
        chunks = self._with_shards(
            self._state, split, "bucket int, parcel binary, shard int"
        )
        with releasing_shuffles(chunks.sparkSession):
            sums = self._in_buckets(
                chunks, _reduce_partial_sums, "bucket int"
            ).collect()
        return np.concatenate(
            [_deserialize_arrays(payload)["sums"] for _, payload in sorted(sums)]
        )

    def read(self, to_columns: Callable[[Shard], Columns], schema: str) -> DataFrame:
        """Apply ``to_columns`` to each shard and return the results as a DataFrame."""
        return self._with_shards(
            self._state, lambda *rows: to_columns(_load_shard(*rows)), schema
        )

    def _key(self, term: Column) -> Column:
        return F.xxhash64(term)

    def _terms(self) -> DataFrame:
        """Return one row per ``shard`` and hashed ``term`` that occurs in it."""
        return map_partitions(self._built, _list_terms, "shard int, term long")

    def _stored(
        self, rows: DataFrame, build_arrays: Callable[[pa.Table], Arrays]
    ) -> DataFrame:
        """Materialize one row per shard, holding the serialized output of ``build_arrays``."""

        def serialize_shard(group: pa.Table) -> Columns:
            arrays = build_arrays(group.drop_columns("shard"))
            return {"shard": group["shard"][:1], "arrays": [_serialize_arrays(arrays)]}

        with releasing_shuffles(rows.sparkSession):
            return materialize(
                map_groups(self._by_shard(rows), ["shard"], serialize_shard, _ARRAYS)
            )

    def _with_shards(self, rows: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Cogroup the matrix with ``rows`` by shard and apply ``func`` to each group."""
        # Re-alias the columns so that Spark does not treat two uses of a table as a self-join.
        matrix, rows = (df.toDF(*df.columns) for df in (self._fixed, rows))
        return map_cogroups(matrix, rows, ["shard"], func, schema)

    def _in_buckets(self, sent: DataFrame, func: Callable, key: str) -> DataFrame:
        buckets = sent.repartitionById(self._count, "bucket")
        return map_groups(buckets, ["bucket"], func, f"{key}, parcel binary")

    def _by_shard(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._count, "shard")


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _cache_eagerly(rows: DataFrame) -> DataFrame:
    """Populate the cache now. Until then, Spark does not know its partitioning and reshuffles."""
    rows.persist().count()
    return rows


def _build_shard_arrays(documents: pa.Table) -> Arrays:
    documents = documents.sort_by("doc_id")
    list_cols = {name: documents[name].combine_chunks() for name in ("terms", "values")}
    terms, term_indices = np.unique(
        list_cols["terms"].flatten().to_numpy().view("u8"), return_inverse=True
    )
    other_cols = documents.drop_columns(list(list_cols))
    return {
        "rows": list_cols["terms"].value_parent_indices().to_numpy().astype(np.int32),
        "places": term_indices.astype(np.int32),
        "values": list_cols["values"].flatten().to_numpy(),
        "terms": terms,
        "ids": documents["doc_id"].combine_chunks(),
        **{name: other_cols[name].to_numpy() for name in other_cols.column_names},
    }


def _list_terms(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for row in batch.to_pylist():
            terms = _deserialize_arrays(row["arrays"])["terms"]
            yield {"shard": np.full(len(terms), row["shard"]), "term": terms.view("i8")}


def _scatter_term_values(
    rows: pa.Table,
    state: pa.Table,
    spread: ScatterFn,
    rounded: RoundingFn,
    n_buckets: int,
) -> Columns:
    shard = _load_shard(rows, state)
    vectors = spread(shard)
    shuffle_mask = shard.state.get("travels", slice(None))
    terms = np.insert(shard.terms[shuffle_mask], 0, _EVERY_DOCUMENT)
    sums = np.insert(
        shard.per_term(vectors)[shuffle_mask], 0, vectors.sum(axis=0), axis=0
    )
    buckets, starts = np.unique(
        (terms >> 32) * np.uint64(n_buckets) >> 32, return_index=True
    )
    chunks = zip(np.split(terms, starts[1:]), np.split(sums, starts[1:]))
    payloads = [
        _serialize_arrays({"terms": keys, "sums": rounded(values)})
        for keys, values in chunks
    ]
    return _build_messages(rows, buckets, payloads)


def _add_up(bucket: pa.Table, rounded: RoundingFn) -> Columns:
    bucket = bucket.sort_by("shard")
    payloads = list(map(_deserialize_arrays, bucket["parcel"].to_pylist()))
    terms, n_shards = np.unique(
        np.concatenate([p["terms"] for p in payloads]), return_counts=True
    )
    term_indices = [np.searchsorted(terms, payload["terms"]) for payload in payloads]
    totals = np.zeros((len(terms), payloads[0]["sums"].shape[1]))
    for payload, idx in zip(payloads, term_indices):
        totals[idx] += payload.pop("sums")
    is_shared = (n_shards > 1) | (terms == _EVERY_DOCUMENT)
    shared_indices = (idx[is_shared[idx]] for idx in term_indices)
    replies = [
        _serialize_arrays({"terms": terms[idx], "sums": rounded(totals[idx])})
        for idx in shared_indices
    ]
    return {"shard": bucket["shard"], "parcel": replies}


def _apply_shard_update(
    rows: pa.Table,
    received: pa.Table,
    spread: ScatterFn,
    update: UpdateFn,
    rounded: RoundingFn,
) -> Columns:
    shard = _load_shard(rows, received)
    payloads = list(
        map(_deserialize_arrays, received["parcel"].drop_null().to_pylist())
    )
    shuffle_mask = np.isin(
        shard.terms, np.concatenate([payload["terms"] for payload in payloads])
    )
    totals = shard.only(~shuffle_mask[shard.places]).per_term(spread(shard))
    for payload in payloads:
        is_term = payload["terms"] != _EVERY_DOCUMENT
        sums = payload.pop("sums")
        totals[np.searchsorted(shard.terms, payload["terms"][is_term])] = sums[is_term]
        if not is_term.all():
            global_sum = sums[~is_term][0]
    state, metrics = update(shard, totals, global_sum)
    rounded_state = {
        name: rounded(array) if array.ndim > 1 else array
        for name, array in state.items()
    }
    arrays = _serialize_arrays({**rounded_state, "travels": shuffle_mask})
    return {"shard": rows["shard"][:1], "arrays": [arrays], "sums": [metrics.tolist()]}


def _split_sums(
    rows: pa.Table, state: pa.Table, numbers_of: Callable, n_buckets: int
) -> Columns:
    chunks = np.array_split(numbers_of(_load_shard(rows, state)), n_buckets)
    return _build_messages(
        rows,
        np.arange(n_buckets),
        [_serialize_arrays({"sums": chunk}) for chunk in chunks],
    )


def _reduce_partial_sums(bucket: pa.Table) -> Columns:
    payloads = map(_deserialize_arrays, bucket.sort_by("shard")["parcel"].to_pylist())
    total = sum(payload["sums"].astype(float) for payload in payloads)
    return {
        "bucket": bucket["bucket"][:1],
        "parcel": [_serialize_arrays({"sums": total})],
    }


def _build_messages(
    source: pa.Table, buckets: np.ndarray, payloads: list[bytes]
) -> Columns:
    shard_ids = np.full(len(buckets), source["shard"][0].as_py())
    return {"bucket": buckets, "parcel": payloads, "shard": shard_ids}


@dataclass(frozen=True)
class _CompressedArray:
    """A zstd-compressed numeric array, byte-shuffled first for a much better compression ratio."""

    content: bytes
    kind: np.dtype
    shape: tuple[int, ...]

    @classmethod
    def of(cls, array: np.ndarray) -> _CompressedArray:
        planes = array.ravel().view(np.uint8).reshape(-1, array.itemsize).T.ravel()
        return cls(pa.compress(planes, "zstd", asbytes=True), array.dtype, array.shape)

    def restored(self) -> np.ndarray:
        array = np.empty(self.shape, self.kind)
        planes = np.frombuffer(
            pa.decompress(self.content, array.nbytes, "zstd", True), np.uint8
        )
        for offset, plane in enumerate(planes.reshape(array.itemsize, -1)):
            array.ravel().view(np.uint8)[offset :: array.itemsize] = plane
        return array


def _serialize_arrays(arrays: Mapping[str, Any]) -> bytes:
    def is_numeric(array: Any) -> bool:
        return isinstance(array, np.ndarray) and not array.dtype.hasobject

    return pickle.dumps(
        {n: _CompressedArray.of(a) if is_numeric(a) else a for n, a in arrays.items()}
    )


def _deserialize_arrays(content: bytes) -> dict[str, Any]:
    arrays = pickle.loads(content)
    return {
        n: a.restored() if isinstance(a, _CompressedArray) else a
        for n, a in arrays.items()
    }


def _load_shard(*tables: pa.Table) -> Shard:
    state = {}
    for table in tables:
        for content in table["arrays"].drop_null().to_pylist():
            state |= _deserialize_arrays(content)
    return Shard(*map(state.pop, ("rows", "places", "values", "terms", "ids")), state)
