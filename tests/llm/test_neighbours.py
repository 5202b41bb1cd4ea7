"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns, stored
from tillhouse.llm import neighbours
from tillhouse.llm.vantage import NearestNeighbours, VantageTree
from tillhouse.operators.frames import literal_frame


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        candidate_ids = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        ]
        top_k = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )[:k]
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(top_k, start=1)
        )


def test_relaxation_one_is_exact_and_higher_values_prune_more_within_error_bound():
    points = np.random.default_rng(2).normal(size=(20_000, 4))
    tree = VantageTree.build(np.arange(len(points)), points)
    queries = points[:50]
    exact_distances = np.sort(np.linalg.norm(queries[:, None] - points, axis=2))[
        :, 1:11
    ]
    comparison_counts = []
    for relaxation in (1, 2, 8):
        nearest = NearestNeighbours(np.arange(50), 10, skip_own=True)
        tree.search(queries, nearest, relaxation)
        assert (exact_distances - 1e-12 <= nearest.distances).all()
        assert (nearest.distances <= relaxation * exact_distances + 1e-12).all()
        comparison_counts.append(nearest.comparisons)
        if relaxation == 2:
            assert np.mean(nearest.distances <= exact_distances[:, -1:] + 1e-12) >= 0.9
    assert (
        50 * len(points) / 5
        > comparison_counts[0]
        > comparison_counts[1]
        > comparison_counts[2]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_exact_search_breaks_ties_by_id_and_skips_invalid_vectors(spark):
    grid = np.random.default_rng(3).integers(1, 6, (600, 3)).astype(float).tolist()
    valid_vectors = dict(enumerate(grid + [[2.0, 2.0, 2.0]] * 300)) | {
        -10: [1.0, 0.0],
        -11: [0.0, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [1.0, 1.0, -math.inf],
    ]
    rows = [*valid_vectors.items(), (0, valid_vectors[0]), (None, grid[0])]
    rows += [(1000 + 10 * n, vector) for n, vector in enumerate(invalid_vectors)]
    vectors_df = with_conflicting_columns(
        literal_frame(spark, rows, "vec_id bigint, embedding array<float>")
    )

    index = neighbours.build_index(vectors_df, 300)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    actual_df = neighbours.search_index(
        index, queries_df, k=7, relaxation=1, queries_per_block=40
    )
    expected = brute_force_neighbours(
        valid_vectors, sorted(vec_id for vec_id in valid_vectors if vec_id % 10 == 0), 7
    )
    assert sorted(actual_df.collect()) == [pytest.approx(row) for row in expected]

    empty_df = vectors_df.limit(0)
    assert neighbours.search_index(index, empty_df).collect() == []
    assert (
        neighbours.search_index(neighbours.build_index(empty_df), queries_df).collect()
        == []
    )


def test_default_search_has_at_least_90_percent_recall(spark, large_dir):
    vectors = dict(stored(large_dir, "embeddings", "vec_id, embedding"))
    expected = list(
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
        )
    )
    actual = neighbours.nearest_neighbours(spark, large_dir).collect()
    assert len(actual) == len(expected)
    for query_id, _, neighbour_id, distance in actual:
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), abs=1e-12
        )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
