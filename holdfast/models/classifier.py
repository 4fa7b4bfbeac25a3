"""Fitted classifiers, standalone or combined with their preprocessing."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce
from typing import Self

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.literals import constant_table
from holdfast.functions.scores import Scorer, logistic
from holdfast.models.dataset import (
    VECTOR,
    TrainingRows,
    feature_vector,
    max_concurrent_fits,
)
from holdfast.models.large_forests import make_forest_vote_udf
from holdfast.models.learners import Forest, Learner, Logistic, make_learner
from holdfast.models.trees import MAX_NODES, MatrixFunction, Node, TreeEnsemble
from holdfast.operators.rebalancing import class_weights, row_weight
from holdfast.runtime import (
    collect_bounded,
    truncate_lineage,
    run_concurrently,
    ensure_checkpoint_dir,
)
from holdfast.schema import FEATURES, KEY, LABEL, SPLIT
from holdfast.sources.folders import read_json, temporary_folder, write_json

# Above this node count, converting nodes to Python objects costs more than batch scoring saves.
_BATCH_SCORED_NODES = 250_000


@dataclass(frozen=True)
class Classifier:
    """A fitted MLlib model. Call it on a DataFrame with a ``features`` array to append a ``score`` column."""

    learner: Learner
    model: Model

    @classmethod
    def fit(cls, learner: Learner, training: TrainingRows) -> Self:
        weighting = learner.weighting if all(training.sizes.values()) else "none"
        weights = class_weights(training.sizes, weighting)
        estimator = learner.estimator(
            sum(weights[label] * size for label, size in training.sizes.items())
        )
        estimator.setParams(featuresCol=VECTOR, labelCol=LABEL, weightCol="weight")
        model = estimator.fit(
            training.rows.withColumn("weight", row_weight(training.sizes, weighting))
        )
        return cls(
            learner,
            model.setProbabilityCol("_probability")
            .setRawPredictionCol("")
            .setPredictionCol(""),
        )

    def __call__(self, points: DataFrame) -> DataFrame:
        if self._batch_scorer:
            margin = self._batch_scorer.margin_of_array("features")
            # Sum a forest's votes before dividing, so that a tied vote scores exactly 0.5.
            is_forest = isinstance(self.learner, Forest)
            return points.withColumn(
                "score",
                margin / self.learner.n_trees if is_forest else logistic(margin),
            )
        if isinstance(self.learner, Forest):
            return points.withColumn(
                "score", self._vote_counter("features") / self.learner.n_trees
            )
        predictions = self.model.transform(points.select("*", feature_vector()))
        score = F.coalesce(F.get(vector_to_array(F.col("_probability")), 1), F.lit(0.0))
        return predictions.withColumn("score", score).drop(VECTOR, "_probability")

    @property
    def matrix_scorer(self) -> MatrixFunction | None:
        """An equivalent NumPy scorer for executors, or None unless the model has trees small enough to ship in a task."""
        if not self._batch_scorer:
            return None
        margin_fn = self._batch_scorer.margin_of_matrix
        n_trees = self.learner.n_trees
        if isinstance(self.learner, Forest):
            return lambda matrix: margin_fn(matrix) / n_trees
        return lambda matrix: 1 / (1 + np.exp(-margin_fn(matrix)))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the model's feature importances, highest first: absolute coefficients or normalised split gain."""
        is_linear = isinstance(self.learner, Logistic)
        values = (
            (self.model.coefficients if is_linear else self.model.featureImportances)
            .toArray()
            .tolist()
        )
        ranked = sorted(
            zip(FEATURES, values), key=lambda pair: (-abs(pair[1]), pair[0])
        )
        records = (
            {
                "feature": feature,
                "coefficient": value,
                "importance": abs(value),
                "place": rank,
            }
            for rank, (feature, value) in enumerate(ranked, start=1)
        )
        coefficient_field = "coefficient double, " if is_linear else ""
        return constant_table(
            spark,
            records,
            f"feature string, {coefficient_field}importance double, place int",
        )

    def trees(self, spark: SparkSession) -> TreeEnsemble:
        """Return the fitted trees. Leaf values sum to log-odds for boosted trees and to a probability for a forest."""
        if isinstance(self.learner, Logistic):
            raise ValueError("A logistic model has no trees")
        vote_divisor = self.learner.n_trees if isinstance(self.learner, Forest) else 1
        return TreeEnsemble(self._read_trees(spark, vote_divisor), FEATURES)

    @cached_property
    def _batch_scorer(self) -> TreeEnsemble | None:
        """The tree ensemble if batch scoring is faster than MLlib's row-by-row scoring, otherwise None."""
        if (
            isinstance(self.learner, Logistic)
            or self.model.totalNumNodes > _BATCH_SCORED_NODES
        ):
            return None
        return TreeEnsemble(self._read_trees(SparkSession.active()), FEATURES)

    @cached_property
    def _vote_counter(self) -> Callable[[str], Column]:
        return make_forest_vote_udf(SparkSession.active(), self.model)

    def _read_trees(
        self, spark: SparkSession, vote_divisor: int = 1
    ) -> list[list[Node]]:
        # PySpark only exposes tree nodes through the saved model.
        with temporary_folder(spark, ensure_checkpoint_dir(spark)) as folder:
            self.model.save(f"{folder}/model")
            nodes_df = spark.read.parquet(f"{folder}/model/data").select(
                "treeID", "nodeData.*", "nodeData.split.*"
            )
            node_rows = collect_bounded(nodes_df.drop("split"), MAX_NODES, "tree nodes")
        weights, trees = self.model.treeWeights, {}
        for row in sorted(node_rows, key=lambda row: (row.treeID, row.id)):
            trees.setdefault(row.treeID, []).append(
                self._node(row, weights[row.treeID], vote_divisor)
            )
        return list(trees.values())

    def _node(self, row: Row, tree_weight: float, vote_divisor: int) -> Node:
        if isinstance(self.learner, Forest):
            cover = sum(row.impurityStats)
            value = sum(row.impurityStats[1:]) / cover / vote_divisor
        else:
            # MLlib's boosted margin is half the log-odds.
            cover = row.impurityStats[0]
            value = 2 * tree_weight * row.prediction
        if row.leftChild < 0:
            return Node(None, None, None, None, None, value, cover)
        # MLlib branches left on x <= threshold, which is equivalent to x < the next representable double.
        threshold = math.nextafter(row.leftCategoriesOrThreshold[0], math.inf)
        return Node(
            FEATURES[row.featureIndex],
            threshold,
            None,
            row.leftChild,
            row.rightChild,
            None,
            cover,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        PipelineModel([self.model]).save(f"{folder}/mllib")
        write_json(
            spark,
            f"{folder}/learner.json",
            {"model_type": self.learner.name, **asdict(self.learner)},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        learner = make_learner(**read_json(spark, f"{folder}/learner.json"))
        return cls(learner, PipelineModel.load(f"{folder}/mllib").stages[0])


def fit_classifiers(
    learners: Sequence[Learner], points: DataFrame
) -> dict[str, Classifier]:
    """Fit one classifier per learner on the same data, concurrently as far as memory allows."""
    spark = points.sparkSession
    training = TrainingRows.of(points)
    parallelism = max_concurrent_fits(spark, sum(training.sizes.values()))
    classifiers = run_concurrently(
        spark, lambda learner: Classifier.fit(learner, training), learners, parallelism
    )
    return {classifier.learner.name: classifier for classifier in classifiers}


def scored_table(scorer: Scorer, points: DataFrame) -> DataFrame:
    """Score a dataset's points once and materialize the result in the schema that the metrics expect."""
    return truncate_lineage(
        scorer(points).selectExpr(
            f"row_id AS {KEY}", SPLIT, f"{LABEL} AS churned", "score"
        )
    )


def union_with_key(key_col: str, tables: Mapping[object, DataFrame]) -> DataFrame:
    """Union the tables by column name, tagging each row with its table's key in ``key_col``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(key).alias(key_col), "*") for key, df in tables.items()),
    )
