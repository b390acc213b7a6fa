"""Test the pruned inner product search against a brute-force matrix product."""

import math

import numpy as np
import pytest

from spendlake.llm.inner_product_search import top_inner_products
from spendlake.sources.tables import create_small_table


def create_vectors_df(spark, rows, element_type="bigint"):
    return create_small_table(
        spark, rows, {"vec_id": "bigint", "embedding": f"array<{element_type}>"}
    )


def brute_force_top_k(matrix, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return rows


def skewed(chance):
    scales = chance.lognormal(3, 1, (1500, 1)) * 0.7 ** np.arange(12)
    return np.rint(chance.normal(size=(1500, 12)) * scales).astype(int)


def tied(chance):
    matrix = chance.integers(-1, 2, (1500, 3))
    matrix[::3] = 1
    return matrix


@pytest.mark.parametrize("make", [skewed, tied])
def test_pruned_search_matches_brute_force(spark, make):
    matrix = make(np.random.default_rng(5))
    vectors = create_vectors_df(spark, list(enumerate(matrix.tolist())))
    queries = vectors.filter("vec_id % 20 = 0")
    result = top_inner_products(
        queries, vectors, 5, block_vectors=400, group_queries=30
    )
    assert sorted(result.collect()) == brute_force_top_k(matrix, range(0, 1500, 20), 5)


def test_handles_negative_scores_and_blocks_smaller_than_k(spark):
    matrix = np.array([[-9, -9], *([x, 1] for x in range(1, 9))])
    vectors = create_vectors_df(spark, list(enumerate(matrix.tolist())))
    result = top_inner_products(vectors, vectors, 4, block_vectors=2)
    assert sorted(result.collect()) == brute_force_top_k(matrix, range(9), 4)


def test_handles_invalid_vectors_edge_case_ids_and_column_collisions(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.5]), (3, []), (None, [9.0, 9.0])]
    vectors = create_vectors_df(
        spark, [*rows, *enumerate(invalid_vectors, start=4)], "double"
    )
    vectors = vectors.selectExpr("*", "0 AS length", "1 AS block")
    result = top_inner_products(vectors.filter("vec_id NOT IN (2, 3)"), vectors, 5)
    assert sorted(result.collect()) == [(1, 1, 2, 0.5), (1, 2, 3, 0.0)]


def test_single_vector_matches_only_itself(spark):
    single_vector = create_vectors_df(spark, [(0, [3])])
    assert top_inner_products(single_vector, single_vector, 5).isEmpty()
    assert top_inner_products(
        single_vector, single_vector, 5, exclude_own_id=False
    ).collect() == [(0, 1, 0, 9)]


def test_empty_input_returns_no_rows(spark):
    empty = create_vectors_df(spark, [])
    assert top_inner_products(create_vectors_df(spark, [(0, [1])]), empty, 5).isEmpty()
    assert top_inner_products(empty, empty, 5).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
