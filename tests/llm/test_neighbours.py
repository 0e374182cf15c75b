import math

import numpy as np
import pytest

from edgeloom.llm.kdtree import KdTree
from edgeloom.llm.neighbours import chi_square_quantile, nearest_neighbours
from tests.helpers import bag
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.95, 12, 21.026), (0.5, 7, 6.346)],
)
def test_chi_square_quantiles(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


@pytest.mark.parametrize(("size", "dimensions"), [(1, 2), (5_000, 2), (3_001, 8)])
def test_kdtree_yields_each_point_once_in_distance_order(size, dimensions):
    points = np.random.default_rng(0).integers(0, 30, (size, dimensions)).astype(float)
    batches = list(KdTree(points).outwards(points[0], 10))
    indices, distances = map(np.concatenate, zip(*batches, strict=True))
    assert sorted(indices) == list(range(size))
    np.testing.assert_array_equal(
        distances, ((points[indices] - points[0]) ** 2).sum(axis=1)
    )
    assert all(
        near.max() <= far.min()
        for (_, near), (_, far) in zip(batches, batches[1:], strict=False)
    )


@pytest.mark.parametrize("spanned", [3, 32])
def test_recall_against_brute_force_with_varying_vector_norms(spark, spanned):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(2_000, spanned))
        @ rng.normal(size=(spanned, 32))
        * rng.uniform(0.2, 3, (2_000, 1))
    )
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    result = nearest_neighbours(
        vectors, vectors.where("vec_id < 60"), shard_rows=700, block_queries=25
    ).collect()
    dot_products = matrix[:60] @ matrix.T
    np.fill_diagonal(dot_products, -np.inf)
    exact_neighbours = np.argsort(-dot_products)[:, :20]
    assert bag(row[:2] for row in result) == bag(
        (query_id, rank + 1) for query_id in range(60) for rank in range(20)
    )
    assert all(
        row.score == pytest.approx(dot_products[row.query_id, row.vec_id], rel=1e-12)
        for row in result
    )
    assert (
        np.mean([row.vec_id in exact_neighbours[row.query_id] for row in result]) >= 0.9
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors = spark.createDataFrame(
        [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(900, 0, -1)], VECTORS_SCHEMA
    )
    result = nearest_neighbours(
        vectors, vectors.where("vec_id = 2"), neighbours=3, shard_rows=500
    )
    assert bag(result.select("rank", "vec_id")) == bag([(1, 1), (2, 3), (3, 4)])


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-3.0]), (2, [-4.0, 9.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(
            [*valid_rows, (None, [1.0]), *enumerate(invalid_vectors, 3)], VECTORS_SCHEMA
        )
    )
    assert bag(nearest_neighbours(vectors, vectors)) == bag(
        [(1, 1, 2, -3.0), (2, 1, 1, -3.0)]
    )
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


@pytest.mark.parametrize("scale", [1e-100, 1e100])
def test_ranks_scores_beyond_float32_range_and_precision(spark, scale):
    rows = [(vec_id, [scale * (1 + vec_id * 1e-12), scale]) for vec_id in range(1_000)]
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result = nearest_neighbours(vectors, vectors.where("vec_id = 0"), neighbours=3)
    assert bag(result.select("rank", "vec_id")) == bag([(1, 999), (2, 998), (3, 997)])
