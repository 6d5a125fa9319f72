"""Tests that collision-counting search has high recall against brute force while verifying only a subset of vectors."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import table, with_conflicting_columns
from tillhouse.llm.collision_index import CollisionIndex, HashFamily
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.queries import similar_vectors

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(
    retrieved_pairs: set[tuple[int, int]],
    vectors: np.ndarray,
    query_stride: int,
    k: int,
) -> float:
    scores = vectors[::query_stride] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, len(vectors), query_stride)] = -np.inf
    true_pairs = {
        (i * query_stride, neighbour_id)
        for i, row in enumerate(scores)
        for neighbour_id in np.argsort(-row, kind="stable")[:k]
    }
    return len(true_pairs & retrieved_pairs) / len(true_pairs)


@pytest.mark.parametrize(
    "shape, most_verified", [("sphere", 0.35), ("clusters", 0.1), ("mixed_norms", 1)]
)
def test_index_has_high_recall(shape, most_verified):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(5000, 48))
    if shape == "clusters":
        vectors += 4 * rng.normal(size=(30, 48))[rng.integers(30, size=5000)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "mixed_norms":
        vectors *= rng.lognormal(size=(5000, 1))
    ids = np.arange(5000)
    index = CollisionIndex(ids, vectors, HashFamily())
    query_ids, neighbour_ids, _ = index.search(ids[::25], vectors[::25], 20)
    assert compute_recall(set(zip(query_ids, neighbour_ids)), vectors, 25, 20) >= 0.95
    assert index.n_verified <= most_verified * 200 * 5000


def test_query_ranks_by_exact_score_with_high_recall(spark, large_data):
    embeddings_table = pq.read_table(f"{large_data}/embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings_table["embedding"].to_pylist())
    rows = sorted(similar_vectors(spark, large_data).collect())
    assert (
        compute_recall({(row.query_id, row.vec_id) for row in rows}, vectors, 20, 20)
        >= 0.95
    )
    assert [row.rank for row in rows] == list(range(1, 21)) * len(vectors[::20])
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert [row.score for row in rows] == pytest.approx(
        [vectors[q] @ vectors[v] for q, _, v, _ in rows], rel=1e-12
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [3, 4]),
        (2, [3, 4]),
        (3, [3, -4]),
        (4, [-1e30, 0]),
        (5, [1, 1, 1]),
    ]
    invalid_rows = [
        (6, None),
        (7, []),
        (8, [0, 0]),
        (9, [1, None]),
        (10, [math.nan, 1]),
        (11, [math.inf, 1]),
        (None, [9, 9]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, valid_rows + invalid_rows, VECTOR_SCHEMA)
    )
    rows = sorted(
        find_nearest_neighbours(
            vectors_df, vectors_df, 20, shard_size=2, block_size=2
        ).collect()
    )
    assert [row.query_id for row in rows] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]
    assert [(row.vec_id, row.score) for row in rows[:3]] == [
        (2, 3),
        (3, 3),
        (4, pytest.approx(-1e30)),
    ]
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0), 3).isEmpty()
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df, 3).isEmpty()


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = table(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(600)], VECTOR_SCHEMA
    )
    rows = sorted(
        find_nearest_neighbours(
            vectors_df.filter("vec_id IN (1, 599)"), vectors_df, 3, shard_size=250
        ).collect()
    )
    assert [row.vec_id for row in rows] == [0, 2, 3, 0, 1, 2]
