"""Scoring for random forests with millions of nodes.

MLlib's ``transform`` ships the whole forest with every task as Java objects. Serialising and deserialising them takes
far longer than scoring, and every running task holds a copy. This module broadcasts the nodes once, at 17 bytes each.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.runtime import run_concurrently, ensure_checkpoint_dir
from holdfast.sources.folders import temporary_folder

# Saving makes several in-memory copies of a model, so forests above this node count are saved tree by tree.
_NODES_PER_SAVE = 1_000_000

_SAVED_NODE = (
    "id int, impurityStats array<double>, leftChild int, rightChild int, "
    "split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>"
)


class _PackedTree(NamedTuple):
    """Node-indexed arrays, root first. ``values`` holds split thresholds or leaf votes; leaves point to themselves."""

    features: np.ndarray
    values: np.ndarray
    children: np.ndarray


def _pack_trees(saved_nodes: DataFrame) -> list[_PackedTree]:
    vote_sql = "coalesce(get(impurityStats, 1), 0D) / (impurityStats[0] + coalesce(get(impurityStats, 1), 0D))"
    nodes_df = saved_nodes.selectExpr(
        "treeID",
        "id",
        "tinyint(greatest(split.featureIndex, 0)) AS feature",
        f"if(leftChild < 0, {vote_sql}, split.leftCategoriesOrThreshold[0]) AS value",
        "if(leftChild < 0, id, rightChild) AS above",
        "if(leftChild < 0, id, leftChild) AS at_most",
    )
    sorted_nodes = nodes_df.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    _, ids, features, values, *children = (
        column.to_numpy() for column in sorted_nodes.columns
    )
    roots = np.flatnonzero(ids == 0)[1:]
    return list(
        map(
            _PackedTree,
            *(
                np.split(part, roots)
                for part in (features, values, np.column_stack(children))
            ),
        )
    )


def _read_trees(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[_PackedTree]:
    # PySpark only exposes tree nodes through the saved model.
    with temporary_folder(spark, ensure_checkpoint_dir(spark)) as folder:
        if forest.totalNumNodes <= _NODES_PER_SAVE:
            forest.save(f"{folder}/all")
            nodes_df = spark.read.schema(
                f"treeID int, nodeData struct<{_SAVED_NODE}>"
            ).parquet(f"{folder}/all/data")
            return _pack_trees(nodes_df.select("treeID", "nodeData.*"))
        trees = forest.trees

        def read_tree(index: int) -> _PackedTree:
            trees[index].save(f"{folder}/{index}")
            nodes_df = spark.read.schema(_SAVED_NODE).parquet(f"{folder}/{index}/data")
            return _pack_trees(nodes_df.withColumn("treeID", F.lit(0)))[0]

        return run_concurrently(spark, read_tree, range(len(trees)))


def _predict_tree(
    tree: _PackedTree, flat_values: np.ndarray, row_offsets: np.ndarray
) -> np.ndarray:
    node_ids = np.zeros_like(row_offsets)
    while True:
        go_left = flat_values.take(
            row_offsets + tree.features.take(node_ids)
        ) <= tree.values.take(node_ids)
        prev_node_ids = node_ids
        node_ids = tree.children.take(2 * node_ids + go_left).astype(np.intp)
        if np.array_equal(prev_node_ids, node_ids):
            return tree.values.take(node_ids)


def make_forest_vote_udf(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> Callable[[str], Column]:
    """Return a UDF that maps a column of feature arrays to the sum of the trees' probabilities."""
    trees = spark.sparkContext.broadcast(
        [tuple(tree) for tree in _read_trees(spark, forest)]
    )

    def forest_votes(features: pa.Array) -> pa.Array:
        flat_values = features.flatten().to_numpy()
        offsets = features.offsets.to_numpy().astype(np.intp)
        return pa.array(
            sum(
                _predict_tree(
                    _PackedTree(*tree), flat_values, offsets[:-1] - offsets[0]
                )
                for tree in trees.value
            )
        )

    return F.arrow_udf(forest_votes, "double")
