"""Tests of the kd-tree and nearest neighbour search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillstream.llm import plans
from tillstream.llm.kdtree import KdTree
from tillstream.llm.neighbours import (
    SearchConfig,
    chi_square_quantile,
    nearest_neighbours,
    recall,
)
from tillstream.sources.tables import table_path

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def brute_force_neighbours(vectors: dict, query_ids, k=5):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1) / (
            norms * np.linalg.norm(vectors[query_id])
        )
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        )


def table(spark, rows):
    vectors_df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    )
    return vectors_df.withColumns(
        {
            name: F.lit("extra")
            for name in ("rank", "score", "cell", "shard", "query_id")
        }
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 10) == pytest.approx(23.209, abs=1e-3)


def test_kdtree_yields_all_points_in_distance_order():
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(size=(700, 3)), np.ones((300, 3))])
    query = rng.normal(size=3)
    tree = KdTree(points, 16)
    order, distances = map(np.concatenate, zip(*tree.nearest_first(query)))
    assert sorted(order) == list(range(1000)) and np.all(np.diff(distances) >= 0)
    assert np.allclose(distances, ((points[order] - query) ** 2).sum(axis=1))
    assert all(
        tree.gaps(point)[leaf] == 0
        for point, leaf in zip(5 * points, tree.leaf_of(5 * points))
    )


def test_sharded_search_handles_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(12, 24))[rng.integers(12, size=1500)] + 0.3 * rng.normal(
        size=(1500, 24)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, vectors.items())
    expected = list(brute_force_neighbours(vectors, range(0, 1500, 10)))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    exhaustive_config = SearchConfig(confidence=1, shard_rows=60, sample_rows=20)
    assert_same_rows(
        nearest_neighbours(vectors_df, queries_df, exhaustive_config).collect(),
        expected,
    )
    approximate_df = nearest_neighbours(
        vectors_df, queries_df, SearchConfig(shard_rows=100)
    )
    assert (
        recall(approximate_df, spark.createDataFrame(expected, RESULT_SCHEMA)) >= 0.97
    )


def test_ignores_invalid_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 1e300]),
        (2, [9.0, 9.0]),
        (3, [2.0]),
        (4, [3.0, 0.0, 4.0]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [1.0, -math.inf]),
    ]
    vectors_df = table(spark, rows + [(None, [1.0, 0.0])])
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id != 3 AND vec_id != 4 OR vec_id IS NULL")
    ).collect()
    expected = [
        (1, 1, 3, 1.0),
        (1, 2, 4, 0.6),
        (1, 3, 2, 0.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, 0.0),
        (2, 3, 4, 0.0),
    ]
    assert_same_rows(result, expected)


def test_handles_empty_input(spark):
    assert (
        nearest_neighbours(table(spark, []), table(spark, [(1, [1.0])])).collect() == []
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    vectors = dict(
        spark.read.parquet(table_path(data_dir, "embeddings"))
        .select("vec_id", "embedding")
        .collect()
    )
    expected = {
        (row[0], row[2]): row[3]
        for row in brute_force_neighbours(vectors, [n for n in vectors if n % 50 == 0])
    }
    result_df = plans.similar_vectors(spark, data_dir)
    actual = {(row.query_id, row.vec_id): row.score for row in result_df.collect()}
    assert result_df.dtypes == spark.createDataFrame([], RESULT_SCHEMA).dtypes
    assert len(actual) == len(expected) and len(actual.keys() & expected) >= 0.97 * len(
        expected
    )
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected
    )
