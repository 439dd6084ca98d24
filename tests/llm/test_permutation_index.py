"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from riskloom.llm.jobs import find_embedding_neighbours
from riskloom.llm.permutation_index import PermutationIndex, compute_recall
from riskloom.storage import create_small_df
from tests.helpers import assert_same_rows, query_duckdb_rows

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def make_vectors_df(spark, rows):
    return create_small_df(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_knn(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        top_k = [n for n in np.lexsort((ids, -scores))[: k + 1] if ids[n] != query_id][
            :k
        ]
        yield from (
            (query_id, rank, int(ids[n]), float(scores[n]))
            for rank, n in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("clustered", [True, False])
def test_recall_against_brute_force(spark, clustered):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(6000, 48))
    if clustered:
        vectors += 2 * rng.normal(size=(60, 48))[rng.integers(60, size=6000)]
    else:
        vectors *= rng.lognormal(sigma=0.2, size=(6000, 1))
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    index = PermutationIndex.build(vectors_df, shard_rows=2000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    candidate_fraction = index.tune(queries_df, 10)
    exact_df = create_small_df(
        spark, brute_force_knn(rows, range(0, 6000, 20), 10), NEIGHBOURS_SCHEMA
    )
    assert (
        compute_recall(index.search(queries_df, 10, candidate_fraction), exact_df)
        >= 0.94
    )
    assert candidate_fraction < (0.03 if clustered else 0.4)


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [(-20, [1.0, 0.0]), (1, [2.0, 5.0]), (2, [2.0, 5.0]), (3, [-1.0, 0.5])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 5000,
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        (3, [9.0, 9.0]),
        (None, [7.0, 7.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = make_vectors_df(spark, rows).withColumns(
        {c: lit(0) for c in ("id", "score", "shard")}
    )
    neighbours_df = PermutationIndex.build(vectors_df).search(vectors_df, 20)
    assert_same_rows(neighbours_df, brute_force_knn(valid_rows, [-20, 1, 2, 3], 20))


def test_duplicate_vectors_do_not_skew_shards_and_return_smallest_ids(spark):
    vectors = np.random.default_rng(6).normal(size=(3000, 16))
    vectors[::3] = vectors[0]
    rows = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )
    index = PermutationIndex.build(make_vectors_df(spark, rows), shard_rows=500)
    assert index.shards.agg(F.max(size("ids"))).first()[0] < 600
    neighbours_df = index.search(make_vectors_df(spark, rows[300:301]), 5)
    assert_same_rows(neighbours_df, brute_force_knn(rows, [300], 5))


def test_empty_index_returns_no_neighbours(spark):
    index = PermutationIndex.build(make_vectors_df(spark, []))
    assert (
        index.search(make_vectors_df(spark, [(1, [1.0]), (2, [1.0, 2.0])]), 3).collect()
        == []
    )


def test_job_finds_neighbours_for_every_twentieth_vector(spark, supplied):
    rows = query_duckdb_rows(supplied, "SELECT vec_id, embedding FROM embeddings")
    exact_rows = list(
        brute_force_knn(rows, [row[0] for row in rows if row[0] % 20 == 0], 20)
    )
    neighbours_df = find_embedding_neighbours(spark, supplied)
    assert neighbours_df.dtypes == create_small_df(spark, [], NEIGHBOURS_SCHEMA).dtypes
    assert neighbours_df.count() == len(exact_rows)
    assert (
        compute_recall(
            neighbours_df, create_small_df(spark, exact_rows, NEIGHBOURS_SCHEMA)
        )
        >= 0.9
    )
