"""Train models and report feature attributions and importances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.explain.attributions import (
    global_importance,
    leading_factors,
    with_top_features,
)
from holdfast.explain.consensus import METHODS, consensus, consensus_summary
from holdfast.explain.linear_shapley import INTERCEPT, Term, with_linear_attributions
from holdfast.explain.permutation import permutation_importance
from holdfast.explain.tree_shapley import with_tree_attributions
from holdfast.jobs.training import fit_on_train
from holdfast.models.classifier import Classifier, fit_classifiers, union_with_key
from holdfast.models.dataset import Dataset
from holdfast.models.learners import (
    DEFAULT_LEARNERS,
    BoostedTrees,
    Forest,
    LeafLimitedTrees,
    Learner,
    Logistic,
)
from holdfast.operators.encoding import feature_array, with_feature_columns
from holdfast.operators.metrics import example_customers
from holdfast.runtime import truncate_lineage
from holdfast.schema import FEATURES, KEY, LABEL, SPLIT
from holdfast.sources.tables import publish, repartition_to_cores

_REPORTED_FEATURES = 15

# Permutation and Shapley importance are measured on the first of these that was fitted.
_EXPLAINED_MODELS = (
    BoostedTrees.name,
    LeafLimitedTrees.name,
    Forest.name,
    Logistic.name,
)


def with_attributions(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Add feature columns, ``base_value`` and Shapley values ``phi`` (probability for a forest, otherwise log-odds)."""
    features_df = with_feature_columns(repartition_to_cores(df))
    if not isinstance(classifier.learner, Logistic):
        return with_tree_attributions(features_df, classifier.trees(df.sparkSession))
    weights = zip(
        (INTERCEPT, *FEATURES),
        (classifier.model.intercept, *classifier.model.coefficients),
    )
    return with_linear_attributions(
        features_df,
        [Term(feature, None, weight) for feature, weight in weights],
        FEATURES,
    )


def train_and_explain(
    dataset: Dataset, output: str, learner: Learner = BoostedTrees()
) -> DataFrame:
    """Fit a model and attribute every customer's score to the 32 features.

    Writes ``explanations``, ``global_importance``, three validation ``examples`` and the
    ``high_risk_factors`` of the high-risk example.
    """
    classifier = fit_on_train(dataset, learner)
    explained = classifier(
        with_attributions(dataset.points, classifier)
    ).withColumnRenamed("row_id", KEY)
    explained = truncate_lineage(
        explained.select(KEY, SPLIT, LABEL, "score", "base_value", "phi", "features")
    )
    examples = example_customers(
        explained.filter(F.col(SPLIT) == "val").withColumnRenamed(LABEL, "churned")
    )
    high_risk = with_feature_columns(
        explained.filter(F.col(KEY) == examples.first().high_risk)
    )
    return publish(
        output,
        explanations=with_top_features(explained.drop("features"), FEATURES),
        global_importance=global_importance(explained, FEATURES),
        examples=examples,
        high_risk_factors=leading_factors(
            high_risk, FEATURES, keep=[KEY, "score", "base_value"]
        ),
    )["explanations"]


def compare_feature_importance(
    dataset: Dataset, output: str, learners: Sequence[Learner] = DEFAULT_LEARNERS
) -> DataFrame:
    """Rank features by the consensus of built-in model importances, permutation importance and Shapley values.

    Writes the unscaled ``importances``, the ``comparison``, its fifteen ``best_features`` and a ``summary``.
    """
    classifiers = fit_classifiers(learners, dataset.split("train"))
    val_df = dataset.split("val")
    explained_model = next(
        classifiers[name] for name in _EXPLAINED_MODELS if name in classifiers
    )
    method_dfs = {
        "coefficients" if name == Logistic.name else name: classifier.importances(
            dataset.spark
        )
        for name, classifier in classifiers.items()
    }
    method_dfs["shapley"] = global_importance(
        with_attributions(val_df, explained_model), FEATURES
    )
    method_dfs["permutation"] = permutation_importance(
        with_feature_columns(val_df),
        lambda df: explained_model(df.withColumn("features", feature_array())),
        FEATURES,
        key="row_id",
        matrix_scorer=explained_model.matrix_scorer,
    )
    importances = truncate_lineage(
        union_with_key(
            "method_name",
            {
                name: df.select("feature", "importance")
                for name, df in method_dfs.items()
            },
        )
    )
    comparison = truncate_lineage(
        consensus(importances).select("feature", *METHODS, "avg_rank", "place")
    )
    return publish(
        output,
        importances=importances.coalesce(1),
        comparison=comparison,
        best_features=comparison.filter(F.col("place") <= _REPORTED_FEATURES),
        summary=consensus_summary(comparison),
    )["comparison"]
