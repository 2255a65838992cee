"""Tests comparing Hilbert-curve nearest neighbour search with brute force."""

from collections import defaultdict

import numpy as np
import pytest

from sectorflow.llm import neighbours
from sectorflow.llm.vector_codes import Decoded, encode
from tests.compare import assert_same_rows, collect_rows, settings
from tests.llm import plain
from tests.llm.corpus import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(
    ("spread", "widest"),
    [(0.05, 64), (10, 600)],
    ids=["clustered", "without structure"],
)
def test_recall_generalizes_beyond_trial_queries(spark, monkeypatch, spread, widest):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 500)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 30)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(100, 32))[
        rng.integers(100, size=3000)
    ] + spread * rng.normal(size=(3000, 32))
    vectors = dict(enumerate(points.tolist()))
    df = table(spark, VECTORS_SCHEMA, vectors.items())
    result = collect_rows(
        neighbours.nearest_neighbours(
            df, df.filter("vec_id % 20 = 0"), trial_queries=40
        )
    )
    matches, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score, window, _ in sorted(result):
        assert score == pytest.approx(
            np.linalg.norm(points[query_id] - points[vec_id]), rel=1e-5
        )
        matches[query_id].append((score, vec_id))
        assert rank == len(matches[query_id]) and window <= widest
    for query_id in range(0, 3000, 20):
        assert len(matches[query_id]) == 10 and matches[query_id] == sorted(
            matches[query_id]
        )
        hits += len(
            {vec_id for _, vec_id in matches[query_id]}
            & {v for _, v in plain.find_nearest_neighbours(vectors, query_id)}
        )
    assert hits >= 0.9 * 1500


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors = {
        vec_id: [1, 2, 3] if vec_id % 3 else [vec_id, 1, 1e30] for vec_id in range(900)
    }
    df = table(spark, VECTORS_SCHEMA, vectors.items())
    result = neighbours.nearest_neighbours(df, df.filter("vec_id % 100 = 0"), recall=1)
    expected = [
        (query_id, rank, vec_id, score)
        for query_id in range(0, 900, 100)
        for rank, (score, vec_id) in enumerate(
            plain.find_nearest_neighbours(vectors, query_id), 1
        )
    ]
    assert_same_rows(result.select("query_id", "rank", "vec_id", "score"), expected)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
        [1, 2, 3],
    ]
    rows = [
        (0, [1, 0]),
        (1, [4, 4]),
        (1, [4, 4]),
        (None, [1, 0]),
        *enumerate(invalid_vectors, 2),
    ]
    df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows), "rank", "score", "curve", "is_query"
    )
    result = neighbours.nearest_neighbours(df, df)
    assert sorted(collect_rows(result, "query_id", "rank", "vec_id", "score")) == [
        (0, 1, 1, 5),
        (1, 1, 0, 5),
    ]
    single_vector_df = df.filter("vec_id = 0")
    assert neighbours.nearest_neighbours(single_vector_df, single_vector_df).isEmpty()


@pytest.mark.parametrize("scale", [1e-42, 1e-20, 1, 1e30])
def test_quantized_distance_bounds_contain_exact_distances(scale):
    rng = np.random.default_rng(2)
    points = scale * rng.normal(size=(60, 64))
    points = np.vstack([points, points[:9], points[:9] * (1 + 1e-7), np.zeros((1, 64))])
    codes = Decoded.of(encode(points)[1:])
    distances = np.linalg.norm(points[1:, None] - points[1:], axis=2)
    lower, upper = codes.distance_bounds(codes)
    assert (lower <= distances).all() and (distances <= upper).all()
    assert scale < 1e-38 or (upper - lower).max() < 0.04 * np.median(distances)


def test_quantization_and_partitioning_preserve_exact_results_within_windows(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 12)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1200, 16))
    # Include exact duplicates, plus near-duplicates that are indistinguishable after quantization.
    points[:400], points[400:600] = points[0], points[400] + 1e-4 * points[400:600]
    points = rng.permutation(points).astype(np.float32).astype(float)
    df = table(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    with settings(spark, {"spark.sql.shuffle.partitions": 10}):
        result = neighbours.nearest_neighbours(
            df, df.filter("vec_id % 20 = 0"), recall=0.5, curves=2
        )
        actual = collect_rows(result, "query_id", "rank", "vec_id", "score", "window")
    hashes = collect_rows(
        df.orderBy("vec_id"),
        "xxhash64(vec_id)",
        "xxhash64(embedding)",
        "xxhash64(vec_id, 0)",
    )
    id_hashes, embedding_hashes, sample_hashes = np.array(hashes).T
    landmark_weights = neighbours.LANDMARK_INTERVAL * (
        id_hashes % neighbours.LANDMARK_INTERVAL == 0
    )
    candidates_by_query = defaultdict(set)
    for keys in (
        neighbours.Curves.fit(points[sample_hashes.argsort()], 2, 8, 0).keys(points).T
    ):
        order = sorted(range(1200), key=lambda i: (keys[i], embedding_hashes[i], i))
        ranks = dict(
            zip(order, np.cumsum(landmark_weights[order]) - landmark_weights[order])
        )
        for query_id in range(0, 1200, 20):
            query_rank = min(
                rank
                for i, rank in ranks.items()
                if embedding_hashes[i] == embedding_hashes[query_id]
            )
            candidates_by_query[query_id] |= {
                i
                for i, rank in ranks.items()
                if abs(rank - query_rank) <= actual[0][-1]
            }
    expected = [
        (query_id, rank, vec_id, score)
        for query_id, candidate_ids in candidates_by_query.items()
        for vectors in [{i: points[i].tolist() for i in candidate_ids | {query_id}}]
        for rank, (score, vec_id) in enumerate(
            plain.find_nearest_neighbours(vectors, query_id), 1
        )
    ]
    assert max(map(len, candidates_by_query.values())) < 600
    assert_same_rows([row[:-1] for row in actual], expected)
