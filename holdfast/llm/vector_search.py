"""Exact top-k search by inner product, with one KD-tree per shard.

Candidates are hash-partitioned into shards and queries into blocks, so a task holds one shard and one block regardless
of table size. Each block first searches one shard. A query's kth score from that shard is then used as a lower bound
to prune tree nodes in all other shards before they are scanned. With many uncorrelated dimensions, pruning is
ineffective and the cost approaches that of a brute-force search.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.arrays import run_start_mask
from holdfast.runtime import (
    truncate_lineage,
    materialize_durable,
    get_task_count,
    temporary_results,
)

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if the vector or a component is null or not finite."""
    all_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


class KDTree:
    """A complete binary tree of median splits, in which node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self.ids, self.points = ids, points
        self.first_leaf = 2 ** (max(1, len(ids) // leaf_size).bit_length() - 1) - 1
        self.members, boxes = [np.arange(len(ids))], []
        for node in range(2 * self.first_leaf + 1):
            rows = self.members[node]
            high = points[rows].max(axis=0)
            low = points[rows].min(axis=0)
            boxes.append(np.concatenate([high, low]))
            if node < self.first_leaf:
                middle = len(rows) // 2
                self.members += np.split(
                    rows[np.argpartition(points[rows, np.argmax(high - low)], middle)],
                    [middle],
                )
        self.boxes = np.array(boxes)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of each query's top ``k`` points; scores below ``floors`` may be omitted as -inf.

        This is a best-first search: each query expands its frontier node with the highest upper bound, until no node
        can reach its kth score. Queries advance in lockstep, so those at the same node share one matrix product.
        """
        top_ids = np.zeros((len(queries), k), np.int64)
        top_scores = np.full((len(queries), k), -np.inf, queries.dtype)
        # Within a bounding box, a positive component scores highest at the maximum and a negative one at the minimum.
        queries_by_sign = np.hstack([queries.clip(min=0), queries.clip(max=0)])
        frontier = np.full((len(queries), len(self.boxes)), -np.inf, queries.dtype)
        frontier[:, 0] = queries_by_sign @ self.boxes[0]
        active = np.arange(len(queries))
        while len(active):
            thresholds = np.fmax(top_scores[:, -1], floors)
            nodes = frontier[active].argmax(axis=1)
            upper_bounds = frontier[active, nodes]
            unpruned = np.flatnonzero(
                (upper_bounds > -np.inf) & (upper_bounds >= thresholds[active])
            )
            unpruned = unpruned[np.argsort(nodes[unpruned])]
            active, nodes = active[unpruned], nodes[unpruned]
            frontier[active, nodes] = -np.inf
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(nodes)), len(nodes)]
            ):
                node, batch = nodes[start], active[start:stop]
                if node < self.first_leaf:
                    children = slice(2 * node + 1, 2 * node + 3)
                    frontier[batch, children] = (
                        queries_by_sign[batch] @ self.boxes[children].T
                    )
                    continue
                ids = self.ids[self.members[node]]
                scores = queries[batch] @ self.points[self.members[node]].T
                scores[query_ids[batch, None] == ids] = -np.inf
                can_improve = scores.max(axis=1) >= thresholds[batch]
                batch = batch[can_improve]
                top_ids[batch], top_scores[batch] = _merged(
                    top_ids[batch], top_scores[batch], ids, scores[can_improve]
                )
        return top_ids, top_scores


def _merged(
    top_ids: np.ndarray, top_scores: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    all_ids = np.hstack([top_ids, np.broadcast_to(ids, scores.shape)])
    all_scores = np.hstack([top_scores, scores])
    order = np.lexsort((all_ids, -all_scores))[:, : top_scores.shape[1]]
    return np.take_along_axis(all_ids, order, 1), np.take_along_axis(
        all_scores, order, 1
    )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Zero-pad the vectors to a common width, using a float dtype that represents their inner products exactly."""
    columns = [table["vector"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    values = [column.flatten().to_numpy() for column in columns]
    width = max(part.max(initial=1) for part in lengths)
    max_abs = max(np.abs(part.astype(float)).max(initial=0) for part in values)
    dtype = np.float64 if width * max_abs**2 < 2**53 else np.longdouble
    matrices = [np.zeros((len(part), width), dtype) for part in lengths]
    for matrix, row_lengths, flat_values in zip(matrices, lengths, values):
        matrix[np.arange(width) < row_lengths[:, None]] = flat_values
    return matrices


def _search_tiles(
    candidates: DataFrame, queries: DataFrame, k: int, leaf_size: int
) -> DataFrame:
    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), pa.array([], pa.int64()))
            )
        points, query_matrix = _to_padded_matrices(shard, block)
        query_ids = block["query_id"].to_numpy()
        limits = np.iinfo(np.int64)
        floors = block["floor"].fill_null(limits.min).to_numpy()
        floors = np.where(floors == limits.min, -np.inf, floors.astype(np.longdouble))
        ids, scores = KDTree(shard["vec_id"].to_numpy(), points, leaf_size).search(
            query_ids, query_matrix, floors, k
        )
        hits = np.nonzero(scores > -np.inf)
        int_scores = scores[hits].clip(limits.min, limits.max).astype(np.int64)
        return pa.table(
            {"query_id": query_ids[hits[0]], "vec_id": ids[hits], "score": int_scores}
        )

    return (
        candidates.groupBy("shard", "block")
        .cogroup(queries.groupBy("shard", "block"))
        .applyInArrow(search_tile, _RESULT_SCHEMA)
    )


def _deduplicate_vectors(vectors: DataFrame, id_alias: str) -> DataFrame:
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )
    grouped = valid_df.groupBy(F.col("vec_id").cast("bigint").alias(id_alias))
    return truncate_lineage(
        grouped.agg(F.max("vector").cast("array<bigint>").alias("vector"))
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    shard_size: int = 32_768,
    block_size: int = 4_096,
    leaf_size: int = 128,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``, such as :func:`quantize` produces. Self-matches are
    excluded by id, ties go to the smaller id, and a query with fewer than ``k`` candidates returns all of them.
    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the greatest
    vector. Shorter vectors are zero-padded, and scores are clipped to the int64 range.
    """
    if min(k, shard_size, block_size, leaf_size) < 1:
        raise ValueError("k and all sizes must be positive")
    spark = vectors.sparkSession
    with temporary_results(spark):
        candidates_df, queries_df = _deduplicate_vectors(
            vectors, "vec_id"
        ), _deduplicate_vectors(queries, "query_id")
        n_shards = get_task_count(spark, candidates_df.count(), shard_size)
        n_blocks = max(1, math.ceil(queries_df.count() / block_size))
        candidates_df = candidates_df.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {n_shards})) AS shard",
            f"explode(sequence(0, {n_blocks - 1})) AS block",
        )

        def search(queries_with_floors: DataFrame, tile_filter: str) -> DataFrame:
            tiled_queries = queries_with_floors.selectExpr(
                "*",
                f"int(pmod(xxhash64(query_id), {n_blocks})) AS block",
                f"explode(sequence(0, {n_shards - 1})) AS shard",
            )
            return _search_tiles(
                candidates_df.filter(tile_filter),
                tiled_queries.filter(tile_filter),
                k,
                leaf_size,
            )

        first_pass = truncate_lineage(
            search(
                queries_df.selectExpr("*", "bigint(NULL) AS floor"),
                f"shard = block % {n_shards}",
            )
        )
        floors = first_pass.groupBy("query_id").agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        second_pass = search(
            queries_df.join(floors, "query_id", "left"), f"shard != block % {n_shards}"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        ranked_df = first_pass.union(second_pass).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return materialize_durable(
            ranked_df.filter(F.col("rank") <= k), "top-inner-products"
        )
