"""Additive tree ensembles, loaded from a node table and used for scoring.

Trees are evaluated on Arrow batches. As a single SQL expression, a hundred trees exceed the JVM's method size
limit for compilation, whereas here each distinct split test runs once per batch as a vectorized comparison.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import constant
from holdfast.functions.scores import logistic
from holdfast.operators.cleaning import require_columns
from holdfast.runtime import collect_bounded
from holdfast.schema import INPUTS

# Maps a numeric matrix of shape (n_features, n_rows) to one value per data row.
type MatrixFunction = Callable[[np.ndarray], np.ndarray]

MAX_NODES = 2_000_000

# Up to this depth, a row's decision path fits in a byte and evaluating every node is cheaper than per-row traversal.
_MAX_LEVELWISE_DEPTH = 8


class Node(NamedTuple):
    """A tree node, which is a leaf if ``feature`` is None. Otherwise a row goes to ``yes_child`` if the feature is
    below ``threshold`` or equals ``category``, and to ``no_child`` in all other cases, including null.
    """

    feature: str | None
    threshold: float | None
    category: str | None
    yes_child: int | None
    no_child: int | None
    leaf_value: float | None
    cover: float


class Tree(NamedTuple):
    """A tree's nodes, root first, and a mapping from internal node index to split test index."""

    nodes: Sequence[Node]
    tests: dict[int, int]


class Test(NamedTuple):
    """A split test: whether a column equals a category code (categorical) or is below a threshold (numeric)."""

    column: int
    is_category: bool
    value: float


def evaluate_splits(
    tests: Sequence[Test], columns: Sequence[pa.Array]
) -> list[np.ndarray]:
    """Evaluate each split test on every row of a batch. Nulls become NaN and fail every test."""
    values = [column.to_numpy(zero_copy_only=False) for column in columns]
    return [
        values[i] == value if is_category else values[i] < value
        for i, is_category, value in tests
    ]


class _SplitOutcomes(NamedTuple):
    """A batch's split outcomes, as a boolean matrix of shape (n_tests, n_rows) and in bit-packed form."""

    flags: np.ndarray
    bits: np.ndarray


def _predict_levelwise(
    tests_by_level: Sequence[np.ndarray], values: np.ndarray, outcomes: _SplitOutcomes
) -> np.ndarray:
    """Evaluate a tree one level at a time. Each row's decision path, encoded as bits, indexes its leaf value."""
    paths = np.zeros(outcomes.flags.shape[1], np.uint8)
    node_masks = np.uint8(255)
    for level, tests in enumerate(tests_by_level):
        yes_masks = node_masks & outcomes.bits.take(tests, axis=0)
        paths += np.unpackbits(
            np.bitwise_or.reduce(yes_masks), count=len(paths)
        ) * np.uint8(2**level)
        node_masks = np.concatenate([node_masks ^ yes_masks, yes_masks])
    return values.take(paths)


def _depth(tree: Tree, node_id: int = 0) -> int:
    node = tree.nodes[node_id]
    return (
        0
        if node.feature is None
        else 1 + max(_depth(tree, node.yes_child), _depth(tree, node.no_child))
    )


def _predict_by_traversal(
    tests: np.ndarray,
    children: np.ndarray,
    depth: int,
    values: np.ndarray,
    outcomes: _SplitOutcomes,
) -> np.ndarray:
    row_indices = np.arange(outcomes.flags.shape[1])
    offsets = tests * len(row_indices)
    node_ids = np.zeros_like(row_indices)
    for _ in range(depth):
        node_ids = children.take(
            2 * node_ids + outcomes.flags.take(offsets.take(node_ids) + row_indices)
        )
    return values.take(node_ids)


def _make_tree_predictor(tree: Tree) -> Callable[[_SplitOutcomes], np.ndarray]:
    """Build a function that maps a batch's split outcomes to each row's leaf value."""
    # Leaves point to themselves, so rows that reach a shallow leaf stay there for the remaining levels.
    child_pairs = [
        (node.no_child, node.yes_child) if i in tree.tests else (i, i)
        for i, node in enumerate(tree.nodes)
    ]
    tests = np.array([tree.tests.get(node_id, 0) for node_id in range(len(tree.nodes))])
    children = np.array(child_pairs)
    values = np.array([node.leaf_value or 0.0 for node in tree.nodes])
    depth = _depth(tree)
    if depth > _MAX_LEVELWISE_DEPTH:
        return partial(_predict_by_traversal, tests, children, depth, values)
    tests_by_level, node_ids = [], [0]
    for _ in range(depth):
        tests_by_level.append(tests[node_ids])
        node_ids = children[node_ids].T.ravel()
    return partial(_predict_levelwise, tests_by_level, values[node_ids])


class TreeEnsemble:
    """Trees whose leaf values sum to a margin. Calling it scores cleaned records, treating the margin as log-odds."""

    def __init__(
        self, trees: Iterable[Sequence[Node]], features: Sequence[str] = INPUTS
    ) -> None:
        self.features = tuple(features)
        self._categories: dict[str, dict[str, int]] = {}
        test_ids: dict[Test, int] = {}
        self.trees = []
        for nodes in trees:
            tests = {
                node_id: self._test(node)
                for node_id, node in enumerate(nodes)
                if node.feature is not None
            }
            self.trees.append(
                Tree(
                    nodes,
                    {
                        i: test_ids.setdefault(test, len(test_ids))
                        for i, test in tests.items()
                    },
                )
            )
        self.tests = list(test_ids)

    @classmethod
    def from_table(cls, trees_df: DataFrame, features: Sequence[str] = INPUTS) -> Self:
        """Load a model from a DataFrame with ``tree_id`` and ``nodes`` columns."""
        nodes_df = trees_df.selectExpr(
            "tree_id", "posexplode(nodes) AS (position, node)"
        )
        flattened_df = nodes_df.select(
            "tree_id", "position", *(f"node.{field}" for field in Node._fields)
        )
        trees: dict[int, list[Node]] = {}
        for row in sorted(
            collect_bounded(flattened_df, MAX_NODES, "tree nodes"),
            key=lambda row: row[:2],
        ):
            trees.setdefault(row.tree_id, []).append(Node(*row[2:]))
        return cls(trees.values(), features)

    def _test(self, node: Node) -> Test:
        if node.feature not in self.features:
            raise ValueError(f"A tree tests the unknown input {node.feature!r}")
        feature_index = self.features.index(node.feature)
        if node.category is None:
            return Test(feature_index, False, node.threshold)
        codes = self._categories.setdefault(node.feature, {})
        return Test(
            feature_index, True, codes.setdefault(node.category, len(codes) + 1)
        )

    @cached_property
    def coded_inputs(self) -> list[Column]:
        """The features, numerically encoded for the split tests. Strings and unused columns never leave the JVM."""
        used_features = {self.features[test.column] for test in self.tests}
        encoded = {
            name: F.expr(f"double({name})" if name in used_features else "0Y")
            for name in self.features
        }
        for name, codes in self._categories.items():
            encoded[name] = F.array_position(
                constant(list(codes), "array<string>"), F.col(name)
            ).cast("float")
        return list(encoded.values())

    @cached_property
    def _batch_margins(self) -> Callable[..., pa.Array]:
        """A function that maps a batch of encoded inputs to each row's sum of leaf values."""
        tests = self.tests
        predictors = [_make_tree_predictor(tree) for tree in self.trees]

        def tree_margin(*columns: pa.Array) -> pa.Array:
            margins = np.zeros(len(columns[0]))
            flags = np.array(evaluate_splits(tests, columns), dtype=bool).reshape(
                len(tests), len(margins)
            )
            outcomes = _SplitOutcomes(flags, np.packbits(flags, axis=1))
            for predict in predictors:
                margins += predict(outcomes)
            return pa.array(margins)

        return tree_margin

    @cached_property
    def _margin_of(self) -> Callable[..., Column]:
        return F.arrow_udf(self._batch_margins, "double")

    @property
    def margin_of_matrix(self) -> MatrixFunction:
        """A function that computes margins from an all-numeric feature matrix, for use inside Spark tasks."""
        predict_margins = self._batch_margins
        return lambda matrix: predict_margins(*map(pa.array, matrix)).to_numpy()

    def margin_of_array(self, column: str) -> Column:
        """Compute the margin from an array column of all-numeric features, given in model feature order."""
        predict_margins = self._batch_margins

        # Pass the array as one argument: Spark's optimizer can take exponential time on many references to an array.
        def tree_margin(arrays: pa.Array) -> pa.Array:
            return predict_margins(
                *map(
                    pa.array,
                    arrays.flatten().to_numpy().reshape(len(arrays), -1).T.copy(),
                )
            )

        return F.arrow_udf(tree_margin, "double")(column)

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Append ``margin`` and ``score``."""
        require_columns(df, self.features)
        margins_df = df.withColumn("margin", self._margin_of(*self.coded_inputs))
        return margins_df.withColumn("score", logistic(F.col("margin")))

    def __call__(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.features)
        return df.withColumn("score", logistic(self._margin_of(*self.coded_inputs)))

    def code(self, df: DataFrame) -> DataFrame:
        """Replace the features with their encoded values, so rows scored repeatedly are encoded only once."""
        require_columns(df, self.features)
        return df.withColumns(dict(zip(self.features, self.coded_inputs)))

    def score_coded(self, df: DataFrame) -> DataFrame:
        """Score rows already encoded by :meth:`code`."""
        return df.withColumn("score", logistic(self._margin_of(*self.features)))
