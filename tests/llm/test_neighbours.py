"""Tests for cross-polytope LSH and nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from tests.comparing import to_sorted_tuples
from tests.llm.corpora import with_conflicting_columns
from turnwise.llm.cross_polytope import CrossPolytopeHash, hadamard
from turnwise.llm.neighbours import SearchSettings, nearest_neighbours

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        3
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.array(
        [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    )
    assert np.allclose(hadamard(np.eye(16)), matrix / 4)


def test_probes_start_at_query_bucket_and_visit_every_bucket_once():
    hasher = CrossPolytopeHash(8, 6, 3, 0)
    vectors = np.random.default_rng(0).normal(size=(50, 8))
    probes = hasher.probes(vectors, 1_000)
    assert (probes[:, :, 0] == hasher.buckets(vectors * 1e200)).all()
    assert (np.sort(probes.reshape(50, -1)) == np.arange(3 * 64)).all()
    assert (hasher.probes(vectors, 5) == probes[:, :, :5]).all()


@pytest.mark.parametrize("shape", ["even", "crowded"])
def test_recall_generalizes_beyond_sampled_queries_and_scores_are_exact(spark, shape):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4_000, 24))
    if shape == "crowded":
        points[:1_300] = points[0] + rng.normal(0, 1e-3, (1_300, 24))
        points[1_300:1_700] = points[1_300]
    vectors = table(spark, list(enumerate(points.tolist())))
    settings = SearchSettings(sample_queries=40, bucket_rows=16, slice_rows=100)
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), settings=settings
    )
    neighbours = to_sorted_tuples(result, *RESULT_COLUMNS)
    hits = 0
    for query_id in range(0, 4_000, 20):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*(row for row in neighbours if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and list(zip(scores, ids)) == sorted(
            zip(scores, ids)
        )
        assert np.allclose(scores, distances[list(ids)], rtol=1e-13, atol=0)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10].tolist()))
    assert hits >= 0.92 * len(neighbours)
    assert result.first().probes < 16


def test_handles_edge_case_vectors_ties_and_duplicates(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [1.0, -1.0]),
        (4, [1.0, 1.0]),
        (6, [3.0]),
    ]
    rows += [
        (6, [9.0]),
        (None, [1.0, 0.0]),
        (7, None),
        (8, []),
        (9, [-0.0]),
        (10, [1.0, None]),
    ]
    rows += [(11, [1.0, float("nan")]), (12, [1.0, float("-inf")])]
    vectors = with_conflicting_columns(table(spark, rows), "bucket", "rank", "score")
    result = nearest_neighbours(vectors, vectors.filter("vec_id = 0 OR vec_id > 6"))
    assert to_sorted_tuples(result, *RESULT_COLUMNS) == [
        (0, 1, 4, 1.0),
        (0, 2, 5, 1.0),
        (0, 3, 6, 2.0),
    ]
    assert nearest_neighbours(table(spark, []), table(spark, [])).collect() == []


def test_outlier_query_still_returns_k_neighbours(spark):
    cluster = 1 + np.random.default_rng(2).normal(0, 1e-4, (600, 8))
    vectors = table(spark, [*enumerate(cluster.tolist()), (600, [-1.0] * 8)])
    result = nearest_neighbours(vectors, vectors, 3, SearchSettings(sample_queries=5))
    assert result.count() == 601 * 3
