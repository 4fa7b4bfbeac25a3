import random
from operator import mul

import numpy as np
import pytest

from holdfast.llm.vector_search import KDTree, quantize, top_inner_products

_VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(vectors, queries, k):
    neighbors = []
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize("dimensions, spread", [(2, 3), (12, 100)])
def test_search_matches_brute_force_across_shards_and_blocks_with_ties(
    spark, dimensions, spread
):
    rng = random.Random(dimensions)
    vectors = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(dimensions)])
        for vec_id in range(-50, 550)
    ]
    input_dfs = (
        spark.createDataFrame(rows, _VECTOR_SCHEMA) for rows in (vectors, vectors[::20])
    )
    neighbors_df = top_inner_products(
        *input_dfs, k=5, shard_size=100, block_size=8, leaf_size=4
    )
    assert sorted(neighbors_df.collect()) == brute_force_knn(vectors, vectors[::20], 5)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [2, 2]),
        (2, [3]),
        (3, []),
        (4, [2**31, 2**30 + 1]),
        (5, [2**31 + 1, 3]),
    ]
    edge_case_rows = [(1, [2, 1]), (2, [3]), (6, None), (7, [1, None]), (None, [9, 9])]
    df = spark.createDataFrame(valid_rows + edge_case_rows, _VECTOR_SCHEMA).selectExpr(
        "*", "1 AS shard", "'x' AS score", "2 AS query_id"
    )
    assert sorted(top_inner_products(df, df, k=9).collect()) == brute_force_knn(
        valid_rows, valid_rows, 9
    )
    assert top_inner_products(df.limit(0), df).isEmpty()
    assert top_inner_products(df, df.limit(0)).isEmpty()


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.001], [float("nan")], [float("-inf")], [1.0, None], None]
    df = spark.createDataFrame([(row,) for row in rows], "embedding array<float>")
    assert [row[0] for row in df.select(quantize("embedding")).collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
    ]


def test_bounding_boxes_are_tight_and_score_lower_bound_prunes_entire_tree():
    points = np.random.default_rng(0).integers(-50, 50, (200, 3)).astype(float)
    tree = KDTree(np.arange(200), points, leaf_size=10)
    for indices, box in zip(tree.members, tree.boxes, strict=True):
        assert box.tolist() == [
            *points[indices].max(axis=0),
            *points[indices].min(axis=0),
        ]
    assert {len(indices) for indices in tree.members[tree.first_leaf :]} == {12, 13}
    _, scores = tree.search(
        np.array([-1]), np.ones((1, 3)), floors=np.array([151.0]), k=3
    )
    assert (scores == -np.inf).all()
