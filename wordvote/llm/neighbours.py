"""Approximate nearest neighbours by inner product, using collision counting (Huang et al., 2015).

The index stores every vector's value under many random projections, as one sorted array per
projection. A query centres a window on its own value in each array, and any vector in that window
counts as a collision. Candidates with enough collisions are verified against the original vectors.
The windows are widened until the best results lie within the corresponding search radius. This
virtual rehashing needs no separate index for the larger radius.

An extra coordinate gives all vectors in a block the same norm, so the nearest vector is the one
with the largest inner product. A block holds vectors of similar norm and direction, and large
groups of identical vectors are split across several blocks. A query first searches its home block,
the one with the highest estimated score. It then searches only the blocks whose upper bound from
`wordvote.llm.cones` could beat its current results. This pruning is lossless, but skips few blocks
on unclustered data.

Input rows have vec_id and embedding. Rows are dropped if the id is null, or if the vector is null,
empty or zero, or has a null or non-finite component. Valid rows are deduplicated by id, keeping the
greatest vector. Vectors are only compared with those of the same dimension (``width``).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordvote.llm.cones import (
    Cones,
    fit_axes,
    nearest_axes,
    normalize_vectors,
    chunk_slices,
)
from wordvote.llm.documents import deduplicate_by_key
from wordvote.operators.checkpoints import materialize, measure
from wordvote.operators.lookup import Lookup
from wordvote.operators.ranking import top_n_per_group
from wordvote.ragged import Ragged
from wordvote.session import get_broadcast_budget
from wordvote.tasks import Batches, Columns, map_cogroups, map_groups, map_partitions

# Window half-width as a multiple of the radius, and the maximum radius growth factor per iteration.
WINDOW = 1.7
GROWTH = 1.25
CONES_PER_BLOCK = 32
# Maximum number of scalar values in the sample used to fit the block axes.
SAMPLE_VALUES = 2**22

_VALUES_PER_BLOCK = 2**21
_FEWEST_ROWS_PER_AXIS = 32
_MOST_ROWS_PER_AXIS = 256
_BANDS_PER_DOUBLING = 4
# A block is far larger than a query batch, so it is replicated only once per this many batches.
_BATCHES_PER_TILE = 16
# A home block gives a useful pruning threshold only if it holds several times k vectors.
_HOME_FACTOR = 4
_N_PROBES = 16
_SMALLEST_RADIUS, _LARGEST_RADIUS = 1e-3, 2.0
_VECTORS = "vec_id long, embedding array<double>, width int"


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their sorted projections and cones, one row per block."""

    blocks: DataFrame
    n_blocks: int
    cone_bytes: int
    n_projections: int
    seed: int


def build_index(
    vectors: DataFrame,
    n_projections: int = 256,
    block_size: int = 8192,
    seed: int = 0,
    sample_values: int = SAMPLE_VALUES,
) -> VectorIndex:
    """Index every valid vector. More projections mean fewer candidates at the same recall."""
    valid_df, stats = _filter_valid_vectors(vectors)
    axes = _fit_axes_on_sample(
        valid_df, stats["n_rows"], block_size, sample_values // stats["widest"], seed
    )
    assign_cells = partial(
        _assign_cells, axes=vectors.sparkSession.sparkContext.broadcast(axes)
    )
    cells = materialize(
        map_partitions(valid_df, assign_cells, f"{_VECTORS}, band long, axis long")
    )
    blocks, block_stats = measure(
        map_groups(
            _split_into_partitions(
                cells, ["width", "band", "axis"], block_size, "block"
            ),
            ["block"],
            partial(_index_block, n_projections=n_projections, seed=seed),
            "block long, width int, size long, cones binary, "
            "ids binary, vectors binary, values binary, order binary",
        ),
        n_blocks=F.count("*"),
        cone_bytes=F.zeroifnull(F.sum(F.octet_length("cones"))),
    )
    return VectorIndex(blocks, **block_stats, n_projections=n_projections, seed=seed)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    batch_size: int = 2048,
) -> DataFrame:
    """Return each query's top ``k``, excluding its own id, as query_id, rank, vec_id and score.

    ``score`` is the inner product in double precision, and ties go to the smaller id. Each true
    neighbour is found with probability at least ``recall``, which determines the collision
    threshold. A query gets fewer than ``k`` rows only if the index has no more.
    """
    threshold = compute_collision_threshold(index.n_projections, recall)
    search_blocks = partial(
        _visit, index, k=k, threshold=threshold, batch_size=batch_size
    )
    valid_queries = _filter_valid_vectors(queries)[0].withColumn(
        "floor", F.lit(-math.inf)
    )

    home_candidates = _route_queries(
        index,
        valid_queries,
        partial(_BlockDirectory.homes, least_size=_HOME_FACTOR * k),
    )
    home_routes = top_n_per_group(
        home_candidates, ["vec_id"], [F.desc("promise"), "block"], 1, "rank"
    )
    home_results = materialize(search_blocks(home_routes))
    kth_scores = home_results.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score"))
    )
    bounded_queries = valid_queries.drop("floor").join(
        kth_scores.toDF("vec_id", "floor"), "vec_id", "left"
    )
    routes = _route_queries(
        index, bounded_queries.fillna({"floor": -math.inf}), _BlockDirectory.rivals
    )
    other_results = search_blocks(
        routes.join(home_routes.select("vec_id", "block"), ["vec_id", "block"], "anti")
    )

    results = home_results.unionByName(other_results)
    nearest = top_n_per_group(
        results, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def compute_collision_threshold(n_projections: int, recall: float) -> int:
    """Return the highest threshold that a vector at the radius meets with probability >= recall."""
    collision_prob = math.erf(WINDOW / math.sqrt(2))
    tail_prob = 0.0
    for count in range(n_projections, 1, -1):
        misses = n_projections - count
        tail_prob += (
            math.comb(n_projections, count)
            * collision_prob**count
            * (1 - collision_prob) ** misses
        )
        if tail_prob >= recall:
            return count
    return 1


@dataclass(frozen=True)
class IndexBlock:
    """Vectors sorted by id, with each projection's sorted ``values`` and argsort ``order``."""

    ids: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    order: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, n_projections: int, seed: int
    ) -> IndexBlock:
        """Scale the vectors into the unit ball, augment them to unit norm, and project them."""
        norms, _ = normalize_vectors(vectors)
        extra_coord = np.sqrt(1 - (norms / norms.max()) ** 2)
        augmented = np.column_stack([vectors / norms.max(), extra_coord])
        values = _random_projections(
            n_projections, vectors.shape[1], seed
        ) @ augmented.T.astype(np.float32)
        order = np.argsort(values, axis=1).astype(np.int32)
        return cls(ids, vectors, np.take_along_axis(values, order, axis=1), order)

    def frequent(
        self, centres: np.ndarray, half_widths: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return a bitmap per query of the vectors in at least ``threshold`` of its windows.

        Windows are wide, so it is cheaper to count misses. The counters are stored as bit planes,
        initialized so that they overflow when the allowed number of misses is exceeded.
        """
        max_misses = len(self.values) - threshold
        overflow = np.zeros((len(half_widths), _n_words(len(self.ids))), np.uint64)
        planes = [
            overflow.copy() if max_misses >> bit & 1 else ~overflow
            for bit in range(max_misses.bit_length())
        ]
        scratch = overflow.copy()
        for values, order, centre in zip(self.values, self.order, centres):
            starts = values.searchsorted(centre - half_widths)
            carry = _outside_window_bitmaps(
                order, starts, values.searchsorted(centre + half_widths, side="right")
            )
            for plane in planes:
                np.bitwise_and(plane, carry, out=scratch)
                plane ^= carry
                carry, scratch = scratch, carry
            overflow |= carry
        return ~overflow

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        threshold: int,
        seed: int,
        min_scores: np.ndarray | float = -math.inf,
    ) -> tuple[list[np.ndarray], list[np.ndarray], int]:
        """Return each query's top-k row indices and scores, and the number of pairs verified.

        Windows are not widened to reach vectors that score below the query's minimum score.
        """
        (norms, unit_queries), max_norm = (
            normalize_vectors(queries),
            normalize_vectors(self.vectors)[0].max(),
        )
        projections = _random_projections(len(self.values), queries.shape[1], seed)[
            :, :-1
        ]
        centres = projections @ unit_queries.T.astype(np.float32)

        def to_distance(score: float, query_idx: int) -> float:
            return math.sqrt(max(0, 2 - 2 * score / norms[query_idx] / max_norm))

        rows = [np.zeros(0, np.int64)] * len(queries)
        scores = [np.zeros(0)] * len(queries)

        def verify(query_idx: int, candidates: np.ndarray) -> float:
            """Merge candidates into the query's top k and return the distance to the k-th best."""
            new_rows = candidates[self.ids[candidates] != query_ids[query_idx]]
            products = np.einsum(
                "ij,j->i", self.vectors.take(new_rows, axis=0), queries[query_idx]
            )
            merged_rows = np.append(rows[query_idx], new_rows)
            products = np.append(scores[query_idx], products)
            top_k = _top_k_indices(products, merged_rows, k)
            rows[query_idx], scores[query_idx] = merged_rows[top_k], products[top_k]
            return (
                to_distance(scores[query_idx][-1], query_idx)
                if len(top_k) == k
                else math.inf
            )

        # Estimate the initial radius from the k-th neighbour distances of a few probe queries.
        active = np.arange(len(queries))
        probe_scores = np.sort(queries[:_N_PROBES] @ self.vectors.T)[:, -k - 1 :][:, 0]
        typical_distance = np.quantile(
            list(map(to_distance, probe_scores, active)), 0.8
        )
        initial_radius = (
            max(typical_distance, _SMALLEST_RADIUS)
            if len(self.ids) > k
            else _LARGEST_RADIUS
        )
        max_radii = np.array(
            list(map(to_distance, np.broadcast_to(min_scores, len(queries)), active))
        )
        radii = np.clip(max_radii, _SMALLEST_RADIUS, initial_radius)
        verified = np.zeros((len(queries), _n_words(len(self.ids))), np.uint64)
        while len(active):
            half_widths = np.where(
                radii < _LARGEST_RADIUS, WINDOW * radii, np.inf
            ).astype(np.float32)
            new_candidates = (
                self.frequent(centres[:, active], half_widths, threshold)
                & ~verified[active]
            )
            verified[active] |= new_candidates
            bounds = np.minimum(
                list(map(verify, active, map(_set_bit_indices, new_candidates))),
                max_radii[active],
            )
            should_expand = (bounds > radii) & (radii < _LARGEST_RADIUS)
            active = active[should_expand]
            radii = np.minimum(bounds, radii * GROWTH)[should_expand]
        return rows, scores, int(np.bitwise_count(verified).sum())


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return deduplicated valid vectors with ``width``, their approximate count and max width."""
    typed_df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    # Spark orders NaN above infinity, and a null component makes the whole condition null.
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.where(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    valid_df, stats = measure(
        valid_df.withColumn("width", F.size("embedding")),
        n_rows=F.count("*"),
        widest=F.coalesce(F.max("width"), F.lit(1)),
    )
    return deduplicate_by_key(valid_df, "vec_id", "embedding"), stats


def _fit_axes_on_sample(
    vectors: DataFrame, n_rows: int, block_size: int, max_rows: int, seed: int
) -> dict[int, np.ndarray]:
    """Fit about one axis per block for each width, on a sample of at most ``max_rows`` vectors."""
    n_axes = math.ceil(n_rows / block_size) or 1
    n_sampled = max(1, min(n_rows, n_axes * _MOST_ROWS_PER_AXIS, max_rows))
    id_hash = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), max(n_rows, 1))
    sample = (
        vectors.where(id_hash < n_sampled)
        .orderBy(id_hash, "vec_id")
        .limit(n_sampled)
        .toArrow()
    )
    step = max(math.ceil(len(sample) / n_axes), _FEWEST_ROWS_PER_AXIS)
    directions = {
        width: normalize_vectors(_to_embedding_matrix(rows))[1]
        for width, rows in _group_by_width(sample)
    }
    return {
        width: fit_axes(unit_vectors, unit_vectors[::step])
        for width, unit_vectors in directions.items()
    }


def _split_into_partitions(
    vectors: DataFrame, keys: list[str], max_rows: int, name: str
) -> DataFrame:
    """Salt each key into partitions of bounded size, with a hashed partition id in ``name``."""
    load_factor = F.greatest(
        F.count("*") / max_rows, F.sum("width") / _VALUES_PER_BLOCK
    )
    partition_counts = Lookup.of(
        vectors.groupBy(*keys).agg(F.ceil(load_factor).alias("n_parts")), *keys
    )
    salt = F.pmod(F.xxhash64("vec_id"), "n_parts")
    return partition_counts.join(vectors).withColumn(name, F.xxhash64(*keys, salt))


def _group_by_width(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, pa.Table]]:
    for width in rows["width"].unique().to_pylist():
        yield width, pa.table(rows.filter(pc.equal(rows["width"], width)))


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )


def _to_column_dict(rows: pa.Table) -> dict[str, pa.ChunkedArray]:
    return dict(zip(rows.column_names, rows.columns))


def _assign_cells(batches: Batches, axes: Broadcast) -> Iterator[Columns]:
    for width, rows in (group for batch in batches for group in _group_by_width(batch)):
        norms, unit_vectors = normalize_vectors(_to_embedding_matrix(rows))
        bands = np.rint(_BANDS_PER_DOUBLING * np.log2(np.nan_to_num(norms))).astype(
            np.int64
        )
        axis_indices = nearest_axes(
            unit_vectors, axes.value.get(width, unit_vectors[:1])
        )
        yield _to_column_dict(rows) | {"band": bands, "axis": axis_indices}


def _index_block(rows: pa.Table, n_projections: int, seed: int) -> Columns:
    rows = rows.sort_by("vec_id")
    block = IndexBlock.of(
        rows["vec_id"].to_numpy(), _to_embedding_matrix(rows), n_projections, seed
    )
    arrays = {
        "cones": Cones.around(block.vectors, CONES_PER_BLOCK).table,
        **vars(block),
    }
    serialized = {name: [array.tobytes()] for name, array in arrays.items()}
    return {
        "block": rows["block"][:1],
        "width": rows["width"][:1],
        "size": [len(rows)],
        **serialized,
    }


def _route_queries(
    index: VectorIndex, queries: DataFrame, choose: Callable
) -> DataFrame:
    """Return one row per query and selected ``block``, with the block's score as ``promise``.

    The cones are broadcast in as many pages as needed to fit the broadcast budget.
    """
    sc = queries.sparkSession.sparkContext
    page_bytes = max(1, get_broadcast_budget(queries.sparkSession) // 2)
    n_pages = max(1, min(math.ceil(index.cone_bytes / page_bytes), index.n_blocks))

    def route_page(page_id: int) -> DataFrame:
        page = index.blocks.where(F.pmod("block", n_pages) == page_id)
        summaries = _group_by_width(
            page.select("block", "width", "size", "cones").toArrow()
        )
        directories = {
            width: _BlockDirectory.of(width, blocks) for width, blocks in summaries
        }
        task = partial(
            _route_query_batches, directories=sc.broadcast(directories), choose=choose
        )
        schema = f"{_VECTORS}, floor double, block long, promise double"
        return materialize(map_partitions(queries, task, schema))

    return reduce(DataFrame.unionByName, map(route_page, range(n_pages)))


@dataclass(frozen=True)
class _BlockDirectory:
    """Routing metadata for ``blocks`` of one width: sizes, cones, and each block's cone offset.

    The routing methods return query indices, selected block indices, and those blocks' scores:
    estimates for `homes`, and upper bounds for `rivals`.
    """

    blocks: np.ndarray
    sizes: np.ndarray
    cones: Cones
    firsts: np.ndarray

    @classmethod
    def of(cls, width: int, blocks: pa.Table) -> _BlockDirectory:
        cone_data = Ragged.from_binary(blocks["cones"], np.float64)
        cones = Cones.load(cone_data.values, width)
        cone_offsets = cone_data.offsets[:-1] // cones.table.shape[1]
        return cls(
            blocks["block"].to_numpy(), blocks["size"].to_numpy(), cones, cone_offsets
        )

    def homes(
        self, unit_queries: np.ndarray, _: np.ndarray, least_size: int
    ) -> tuple[np.ndarray, ...]:
        estimates = np.maximum.reduceat(
            self.cones.typical(unit_queries), self.firsts, axis=1
        )
        estimates[:, self.sizes < least_size] = -np.inf
        return (
            np.arange(len(unit_queries)),
            estimates.argmax(axis=1),
            estimates.max(axis=1),
        )

    def rivals(
        self, unit_queries: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        upper_bounds = np.maximum.reduceat(
            self.cones.highest(unit_queries), self.firsts, axis=1
        )
        query_indices, block_indices = np.nonzero(~(upper_bounds < min_scores[:, None]))
        return query_indices, block_indices, upper_bounds[query_indices, block_indices]


def _route_query_batches(
    batches: Batches, directories: Broadcast, choose: Callable
) -> Iterator[Columns]:
    for width, rows in (group for batch in batches for group in _group_by_width(batch)):
        if directory := directories.value.get(width):
            norms, unit_queries = normalize_vectors(_to_embedding_matrix(rows))
            min_scores = rows["floor"].to_numpy() / norms
            for chunk in chunk_slices(unit_queries, directory.cones.table):
                query_indices, block_indices, block_scores = choose(
                    directory, unit_queries[chunk], min_scores[chunk]
                )
                query_cols = _to_column_dict(rows[chunk].take(query_indices))
                yield query_cols | {
                    "block": directory.blocks[block_indices],
                    "promise": block_scores,
                }


def _visit(
    index: VectorIndex, visits: DataFrame, k: int, threshold: int, batch_size: int
) -> DataFrame:
    """Search the blocks that each query is routed to, returning query_id, vec_id and score."""
    tiled_queries = _split_into_partitions(
        visits, ["block"], batch_size * _BATCHES_PER_TILE, "tile"
    )
    tiles = Lookup.of(
        tiled_queries.groupBy("block").agg(F.collect_set("tile").alias("tiles")),
        "block",
    )
    block_replicas = tiles.join_unskewed(index.blocks).select(
        F.explode("tiles").alias("tile"), "ids", "vectors", "values", "order"
    )
    task = partial(
        _search_tile, k=k, threshold=threshold, seed=index.seed, batch_size=batch_size
    )
    return map_cogroups(
        block_replicas,
        tiled_queries,
        ["tile"],
        task,
        "query_id long, vec_id long, score double",
    )


def _search_tile(
    stored: pa.Table,
    visits: pa.Table,
    k: int,
    threshold: int,
    seed: int,
    batch_size: int,
) -> Columns:
    def load_array(name: str, dtype: type, *shape: int) -> np.ndarray:
        return np.frombuffer(stored[name][0].as_py(), dtype).reshape(shape)

    ids = load_array("ids", np.int64, -1)
    block = IndexBlock(
        ids,
        load_array("vectors", np.float64, len(ids), -1),
        load_array("values", np.float32, -1, len(ids)),
        load_array("order", np.int32, -1, len(ids)),
    )
    visits = visits.sort_by("vec_id")

    def search_batch(start: int) -> tuple[np.ndarray, ...]:
        batch = visits.slice(start, batch_size)
        query_ids = batch["vec_id"].to_numpy()
        min_scores = batch["floor"].to_numpy()
        rows, scores, _ = block.nearest(
            query_ids, _to_embedding_matrix(batch), k, threshold, seed, min_scores
        )
        result_query_ids = np.repeat(query_ids, list(map(len, rows)))
        return result_query_ids, ids[np.concatenate(rows)], np.concatenate(scores)

    results = map(search_batch, range(0, len(visits), batch_size))
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )


def _random_projections(n_projections: int, width: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal(
        (n_projections, width + 1), np.float32
    )


def _outside_window_bitmaps(
    order: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return, for each window of a sorted array, a bitmap of the vectors outside it.

    Each window is the difference of two prefix bitmaps, which are built cumulatively.
    """
    is_boundary = np.zeros(len(order) + 1, bool)
    is_boundary[starts] = is_boundary[ends] = True
    boundary_ranks = np.cumsum(is_boundary)
    prefixes = np.zeros((boundary_ranks[-1] + 1, _n_words(len(order))), np.uint64)
    bits = np.uint64(1) << (order & 63).astype(np.uint64)
    np.add.at(
        prefixes.ravel(), boundary_ranks[:-1] * prefixes.shape[1] + (order >> 6), bits
    )
    np.bitwise_or.accumulate(prefixes, axis=0, out=prefixes)
    inside = prefixes.take(boundary_ranks[ends] - 1, axis=0)
    inside ^= prefixes.take(boundary_ranks[starts] - 1, axis=0)
    return np.invert(inside, out=inside)


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores in descending order; ties go to the smaller id."""
    kth_score = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    indices = np.flatnonzero(scores >= kth_score)
    return indices[np.lexsort((ids[indices], -scores[indices]))[:k]]


def _n_words(n_bits: int) -> int:
    return (n_bits + 63) // 64


def _set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )
