"""Tests for approximate nearest neighbour search using collision counting."""

import math

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from wordvote.llm import neighbours, queries
from wordvote.llm.cones import Cones, normalize_vectors
from wordvote.llm.neighbours import (
    IndexBlock,
    build_index,
    compute_collision_threshold,
    search,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, score string, block string"


def brute_force(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        candidate_ids = [
            i
            for i in vectors
            if i != query_id and len(vectors[i]) == len(vectors[query_id])
        ]
        top_k = sorted(
            (-float(np.dot(vectors[i], vectors[query_id])), i) for i in candidate_ids
        )[:k]
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_k, 1)
        ]
    return rows


def compute_recall(result, vectors, k):
    expected = brute_force(vectors, [i for i in vectors if i % 20 == 0], k)
    assert sorted(row[:2] for row in result) == sorted(row[:2] for row in expected)
    assert sorted(result) == sorted(
        result, key=lambda row: (row[0], -row.score, row.vec_id)
    )
    for query_id, _, vec_id, score in result:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    return len({row[:3:2] for row in result} & {row[:3:2] for row in expected}) / len(
        expected
    )


@pytest.mark.parametrize("shape", ["clusters", "unequal lengths", "one hot vector"])
def test_recall_over_many_blocks(table, shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 24))
    if shape == "clusters":
        points = points[rng.integers(30, size=3000)] + 0.2 * points
    elif shape == "unequal lengths":
        points *= rng.lognormal(size=(3000, 1))
    else:
        points[::3] = points[0]
    vectors_df = table(list(enumerate(points.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors_df, block_size=800)
    result_df = search(index, vectors_df.where("vec_id % 20 = 0"), 10, batch_size=90)
    assert compute_recall(result_df.collect(), dict(enumerate(points)), 10) >= 0.95


def test_collision_counts_are_exact():
    rng = np.random.default_rng(1)
    block = IndexBlock.of(
        np.arange(150), rng.normal(size=(150, 6)), n_projections=40, seed=0
    )
    centres = rng.normal(size=(40, 9)).astype("f4")
    radii = np.linspace(0, 4, 9, dtype="f4")
    projections = np.take_along_axis(block.values, np.argsort(block.order), axis=1)
    counts = (np.abs(projections[:, None] - centres[..., None]) <= radii[:, None]).sum(
        axis=0
    )
    for threshold in (1, 16, 29, 40):
        bitmap = block.frequent(centres, radii, threshold).view(np.uint8)
        candidate_mask = np.unpackbits(bitmap, axis=1, bitorder="little")
        assert (
            np.array_equal(candidate_mask[:, :150], counts >= threshold)
            and not candidate_mask[:, 150:].any()
        )


def test_prunes_most_vectors_before_verification():
    points = make_clustered_vectors(4000, 100)
    block = IndexBlock.of(np.arange(4000), points, n_projections=128, seed=0)
    threshold = compute_collision_threshold(128, recall=0.95)
    *_, n_verified = block.nearest(np.arange(800), points[:800], 10, threshold, seed=0)
    assert n_verified < 0.05 * 800 * 4000


def make_clustered_vectors(n_vectors, n_clusters):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(n_clusters, 32))[
        rng.integers(n_clusters, size=n_vectors)
    ]
    return normalize_vectors(centres + 0.3 * rng.normal(size=centres.shape))[1]


def test_clustered_queries_skip_most_blocks(table, monkeypatch, broadcast_budget):
    probe_counts = []
    original_probe = neighbours._visit

    def probe_spy(index, probes, **kwargs):
        probe_counts.append(probes.count())
        return original_probe(index, probes, **kwargs)

    monkeypatch.setattr(neighbours, "_visit", probe_spy)
    points = make_clustered_vectors(4000, 60)
    vectors_df = table(list(enumerate(points.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors_df, block_size=250)
    broadcast_budget(index.cone_bytes)
    result = search(index, vectors_df.where("vec_id % 20 = 0"), 20).collect()
    assert compute_recall(result, dict(enumerate(points)), 20) >= 0.95
    assert index.n_blocks >= 16 and sum(probe_counts) < 0.15 * 200 * index.n_blocks


def test_high_norm_outlier_does_not_degrade_pruning(table):
    points = make_clustered_vectors(4000, 100)
    points[7] *= 10
    blocks_df = build_index(
        table(list(enumerate(points.tolist())), VECTORS_SCHEMA)
    ).blocks.orderBy("size")
    outlier_ids, inlier_ids = (
        np.frombuffer(row.ids, np.int64) for row in blocks_df.select("ids").collect()
    )
    assert outlier_ids.tolist() == [7]
    block = IndexBlock.of(inlier_ids, points[inlier_ids], n_projections=128, seed=0)
    threshold = compute_collision_threshold(128, recall=0.95)
    *_, n_verified = block.nearest(np.arange(800), points[:800], 10, threshold, seed=0)
    assert n_verified < 0.05 * 800 * 4000


def test_cones_upper_bound_every_inner_product():
    rng = np.random.default_rng(3)
    for n_vectors, n_dims in [(1, 1), (2, 1), (5, 2), (300, 3), (300, 20)]:
        vectors = rng.normal(1, size=(n_vectors, n_dims)) * rng.lognormal(
            size=(n_vectors, 1)
        )
        unit_vectors = normalize_vectors(
            np.vstack([rng.normal(size=(200, n_dims)), vectors, -vectors])
        )[1]
        upper_bounds = Cones.around(vectors, 4).highest(unit_vectors).max(axis=1)
        assert (upper_bounds >= (unit_vectors @ vectors.T).max(axis=1)).all()


def test_ignores_invalid_and_duplicate_vectors(table):
    valid_vectors = {1: [1.0, 0.0], 2: [2.0, 0.0], 3: [2.0, 5.0], 4: [-1e-200, 0.0]}
    valid_vectors |= {5: [1.0], 6: [3.0], 7: [1.0] * 3}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    bad_id_rows = [(None, [9.0, 9.0]), (3, [1.0, 9.0]), (1, None)]
    vectors_df = table(
        [*valid_vectors.items(), *enumerate(invalid_vectors, 10), *bad_id_rows] * 5,
        VECTORS_SCHEMA,
    )
    result_df = search(build_index(vectors_df), vectors_df, 20, batch_size=1)
    assert_rows_equal(result_df, brute_force(valid_vectors, valid_vectors, 20))


def test_empty_index_or_queries(table):
    vectors_df = table([(1, [1.0])], VECTORS_SCHEMA)
    empty_df = table([], VECTORS_SCHEMA)
    assert search(build_index(empty_df), vectors_df, 3).collect() == []
    assert search(build_index(vectors_df), empty_df, 3).collect() == []


def test_query_meets_recall_target(spark, data_dir):
    table_dir = str(data_dir / "sf0.1")
    rows = spark.read.parquet(f"{table_dir}/embeddings.parquet").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, table_dir).collect(), vectors, 20
        )
        >= 0.95
    )
