"""Hyperparameters for the four classifier types, used to configure MLlib's distributed estimators."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from holdfast.functions.draws import DEFAULT_SEED


@dataclass(frozen=True)
class Logistic:
    """Logistic regression that minimises total weighted log loss plus half the squared L2 norm of the coefficients."""

    name: ClassVar[str] = "logistic"
    max_iterations: int = 1_000
    weighting: str = "balanced"

    def estimator(self, total_weight: float) -> LogisticRegression:
        # MLlib averages the loss over the weights, so the penalty is divided by their total to match.
        return LogisticRegression(
            maxIter=self.max_iterations,
            regParam=1 / total_weight,
            standardization=False,
            tol=1e-12,
        )


@dataclass(frozen=True)
class Forest:
    """A random forest whose probability is the mean of its trees' probabilities."""

    name: ClassVar[str] = "forest"
    n_trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 1
    features_per_split: str = "sqrt"
    weighting: str = "balanced"
    seed: int = DEFAULT_SEED

    def estimator(self, total_weight: float) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=self.features_per_split,
            cacheNodeIds=True,
            seed=self.seed,
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with log loss.

    ``feature_share`` is the fraction of features sampled at each split. ``min_child_weight`` is the minimum training
    weight in each child, and ``min_split_gain`` is the minimum reduction in squared error required to split the root.
    """

    name: ClassVar[str] = "boosted_trees"
    n_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    min_child_weight: float = 0.0
    min_split_gain: float = 0.0
    weighting: str = "ratio"
    seed: int = DEFAULT_SEED

    @property
    def depth(self) -> int:
        return self.max_depth

    def estimator(self, total_weight: float) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            minWeightFractionPerNode=min(self.min_child_weight / total_weight, 0.49),
            minInfoGain=self.min_split_gain / total_weight,
            seed=self.seed,
        )


@dataclass(frozen=True)
class LeafLimitedTrees(BoostedTrees):
    """Compact boosted trees. MLlib grows trees level-wise, so ``max_leaves`` is enforced by capping the depth."""

    name: ClassVar[str] = "leaf_limited_trees"
    min_leaf_rows: int = 20
    max_leaves: int = 32

    @property
    def depth(self) -> int:
        return min(self.max_depth, self.max_leaves.bit_length() - 1)


type Learner = Logistic | Forest | BoostedTrees

LEARNERS = {
    learner_cls.name: learner_cls
    for learner_cls in (Logistic, Forest, BoostedTrees, LeafLimitedTrees)
}
DEFAULT_LEARNERS = tuple(learner_cls() for learner_cls in LEARNERS.values())


def make_learner(model_type: str, **params: object) -> Learner:
    if model_type not in LEARNERS:
        raise ValueError(
            f"Unknown model type {model_type!r}; choose from {tuple(LEARNERS)}"
        )
    return LEARNERS[model_type](**params)
