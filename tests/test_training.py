"""Tests for the training workflows, evaluated on held-out customers. Small ensembles keep the suite fast."""

import json
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from holdfast.jobs import campaigns, deployment, explaining
from holdfast.jobs.retraining import find_due_retrainings
from holdfast.models.classifier import Classifier
from holdfast.models.dataset import Dataset, TrainingRows
from holdfast.models.learners import BoostedTrees, Forest, LeafLimitedTrees, Logistic
from holdfast.models.run_store import RunStore
from holdfast.operators.economics import Costs
from holdfast.operators.interventions import score_scenarios
from holdfast.plans import training as queries
from holdfast.plans.inputs import load_encoded_subscribers
from holdfast.schema import FEATURES
from holdfast.sources.tables import read_subscribers, read_table
from tests.builders import collect_by_key, pairwise_auc

BOOSTED = BoostedTrees(n_trees=4, max_depth=3, learning_rate=0.3)
FOREST = Forest(n_trees=6, max_depth=4)
LEARNERS = (
    Logistic(max_iterations=10),
    FOREST,
    BOOSTED,
    LeafLimitedTrees(n_trees=3, max_leaves=9),
)


@pytest.fixture(scope="module")
def raw(spark, medium_dir):
    return read_subscribers(spark, medium_dir)


@pytest.fixture(scope="module")
def dataset(raw):
    return Dataset.prepare(raw)


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(
        str(tmp_path / "version=1" / name)
    ).toPandas()


def auc_on_test_rows(dataset, scores):
    test_pdf = dataset.split("test").toPandas()
    return pairwise_auc(test_pdf.churn, scores[test_pdf.row_id])


def fit_logistic_newton(features, labels):
    """Fit a class-balanced, L2-regularised logistic regression and return its coefficients, intercept last."""
    design = np.c_[features, np.ones(len(labels))]
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    coefs = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * (weights * probs * (1 - probs)) @ design + penalty
        coefs -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + penalty @ coefs
        )
    return coefs


def test_numeric_features_are_standardised_on_train_split(dataset):
    train_values = np.stack(dataset.split("train").toPandas().features)[
        :, FEATURES.index("service_count")
    ]
    assert (train_values.mean(), train_values.std()) == pytest.approx((0, 1), abs=1e-9)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_coefficients_match_newton_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    encoded = load_encoded_subscribers(spark, data_dir).toPandas()
    expected = dict(
        zip(
            FEATURES,
            fit_logistic_newton(np.stack(encoded.features), encoded.churn.to_numpy()),
        )
    )
    actual = (
        queries.coefficient_importance(spark, data_dir).toPandas().sort_values("place")
    )
    np.testing.assert_allclose(
        actual.coefficient, actual.feature.map(expected), atol=1e-4
    )
    assert len(actual) == 32 and actual.importance.is_monotonic_decreasing


def test_no_coefficients_without_both_classes(spark, empty_dir):
    assert queries.coefficient_importance(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "learner", [Logistic(), FOREST, BOOSTED], ids=lambda learner: learner.name
)
def test_single_class_training_produces_probabilities(dataset, learner):
    non_churners_df = dataset.split("val").where("churn = 0")
    scores = (
        Classifier.fit(learner, TrainingRows.of(non_churners_df))(non_churners_df)
        .select("score")
        .toPandas()
        .score
    )
    assert scores.between(0, 0.2).all()


def test_seeded_training_is_independent_of_parallelism(dataset, monkeypatch):
    replicated_df = dataset.points.selectExpr(
        "row_id", "churn", "features", "explode(sequence(1, 7)) AS copy"
    )
    replicated_df = replicated_df.withColumn("row_id", F.concat("row_id", "copy"))

    def fit_and_score(parallelism):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        forest = Classifier.fit(
            FOREST, TrainingRows.of(replicated_df.repartition(parallelism))
        )
        return (
            forest(dataset.split("val"))
            .orderBy("row_id")
            .select("score")
            .toPandas()
            .score
        )

    np.testing.assert_allclose(fit_and_score(2), fit_and_score(4), atol=1e-9)


@pytest.mark.parametrize(
    ("count", "tasks"), [(9_000, 1), (35_000, 4), (350_000, 4), (600_000, 5)]
)
def test_training_rows_use_few_large_partitions(spark, count, tasks):
    input_df = spark.range(count).selectExpr(
        "id AS row_id", "int(id % 2) AS churn", "array(0D) AS features"
    )
    train_df = TrainingRows.of(input_df).rows
    assert (train_df.count(), train_df.rdd.getNumPartitions()) == (count, tasks)


@pytest.mark.parametrize("learner", LEARNERS[:3], ids=lambda learner: learner.name)
def test_attributions_sum_to_model_output(dataset, tmp_path, written, learner):
    result = explaining.train_and_explain(dataset, str(tmp_path), learner).toPandas()
    phi = np.stack(result.phi)
    model_output = (
        result.score if learner is FOREST else np.log(result.score / (1 - result.score))
    )
    np.testing.assert_allclose(
        result.base_value + phi.sum(axis=1), model_output, atol=1e-9
    )
    assert list(result.top_risk_feature) == [
        FEATURES[row.argmax()] if row.max() > 0 else None for row in phi
    ]
    assert {"contract", "contract_value"} & set(
        written("global_importance").query("place <= 5").feature
    )
    assert set(written("high_risk_factors").customer_id) == set(
        written("examples").high_risk.dropna()
    )


def test_importance_comparison_ranks_contract_highly(dataset, tmp_path, written):
    result = (
        explaining.compare_feature_importance(dataset, str(tmp_path), LEARNERS)
        .toPandas()
        .set_index("feature")
    )
    importances = result.drop(columns=["avg_rank", "place"])
    assert list(importances.max()) == [1.0] * 6 and sorted(result.place) == list(
        range(1, 33)
    )
    np.testing.assert_allclose(
        result.avg_rank, importances.rank(ascending=False).mean(axis=1)
    )
    assert (
        min(result.place["contract"], result.place["contract_value"]) <= 10
        and result.place["gender"] > 5
    )
    assert len(written("importances")) == 6 * 32 and len(written("best_features")) == 15
    assert list(written("summary").top_features[0]) == list(
        result.sort_values("place").index[:5]
    )


def test_best_threshold_beats_contacting_all_customers(dataset, tmp_path, written):
    thresholds = campaigns.train_and_choose_threshold(
        dataset, str(tmp_path), learner=BOOSTED
    ).toPandas()
    (best,) = thresholds[thresholds.is_best].itertuples()
    assert len(thresholds) == 17 and best.net_savings == thresholds.net_savings.max()
    assert best.net_savings > 500 * best.test_churners - 100 * best.test_rows
    assert list(written("business_impact").threshold) == [best.threshold]


def test_retention_plan_respects_budget(raw, dataset, tmp_path, written):
    plan = campaigns.train_and_plan_retention(
        dataset, raw, str(tmp_path), Costs(budget=20_000), BOOSTED
    ).toPandas()
    assert len(plan) == 4 and plan.customers.sum() == plan.test_rows[0] == 750
    funded = plan.dropna(subset="plan_order")
    assert (
        0 < funded.investment.sum() <= 20_000 < plan.investment[plan.savings > 0].sum()
    )
    assert set(written("recommendations").segment) == set(funded.segment)
    assert written("profiles").customers.sum() == 750
    np.testing.assert_allclose(
        written("contract_mix").groupby("segment").share.sum(), 1
    )


def test_run_store_appends_runs_and_returns_best(spark, dataset, tmp_path):
    store = RunStore(spark, str(tmp_path))
    with pytest.raises(LookupError):
        store.best_run("trial")
    weak_run_id = deployment.train_and_log_run(
        dataset, store, "trial", replace(BOOSTED, n_trees=1, max_depth=1)
    )
    strong_run_id = deployment.train_and_log_run(
        dataset, store, "trial", BOOSTED, "class_weight"
    )
    assert collect_by_key(store.runs("trial"), "run_id").keys() == {
        weak_run_id,
        strong_run_id,
    }
    (best,) = store.best_run("trial").collect()
    assert (best.run_id, best.tags) == (
        strong_run_id,
        {"imbalance_strategy": "class_weight"},
    )
    curve = (
        spark.read.parquet(f"{best.folder}/roc_curve")
        .toPandas()
        .sort_values("point_no")
    )
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(best.metrics.roc_auc)
    assert spark.read.parquet(f"{best.folder}/top_features").count() == 15


def test_retraining_is_due_quarterly_and_after_performance_drop():
    period = (date(2025, 1, 6), date(2026, 1, 1))
    drops = {date(2025, 5, 1)}
    due = [
        (retraining.as_of.month, retraining.reason)
        for retraining in find_due_retrainings(*period, drops, None)
    ]
    assert due == [
        (1, "first_model"),
        (4, "quarterly"),
        (6, "performance_drop"),
        (9, "quarterly"),
        (12, "quarterly"),
    ]
    assert find_due_retrainings(*period, drops, date(2025, 12, 1)) == []
