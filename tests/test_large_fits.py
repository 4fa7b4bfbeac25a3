"""Test the optimizations for fitting and scoring on large tables, using synthetic data."""

import cProfile
import threading
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from holdfast.explain.permutation import permutation_importance
from holdfast.jobs.explaining import compare_feature_importance
from holdfast.models.classifier import Classifier, fit_classifiers
from holdfast.models.dataset import Dataset, TrainingRows, feature_vector
from holdfast.models.learners import BoostedTrees, Forest, LeafLimitedTrees
from holdfast.models.trees import Node, TreeEnsemble
from holdfast.operators.encoding import feature_array, with_feature_columns
from holdfast.plans.training import scheduled_retraining
from holdfast.schema import FEATURES

BOOSTED = BoostedTrees(n_trees=2, max_depth=3)


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(5)
    matrix = rng.integers(0, 9, (3_000, len(FEATURES))) / 2
    labels = matrix[:, 0] + rng.normal(0, 3, len(matrix)) > 3
    rows = [
        (str(i), int(labels[i]), features.tolist()) for i, features in enumerate(matrix)
    ]
    return spark.createDataFrame(
        rows, "row_id string, churn int, features array<double>"
    )


@pytest.fixture(scope="module")
def dataset(points):
    return Dataset(
        points.selectExpr("*", "if(int(row_id) % 4 = 0, 'val', 'train') AS split_name"),
        None,
        42,
    )


@pytest.fixture
def fitting_threads(monkeypatch):
    """Simulate a low-memory cluster and record the IDs of the threads that fit models."""
    thread_ids, original_fit = set(), Classifier.fit
    monkeypatch.setattr(
        "holdfast.models.dataset._CACHED_ROWS_PER_CORE", 10, raising=False
    )
    monkeypatch.setattr(
        Classifier,
        "fit",
        lambda *args: thread_ids.add(threading.get_ident()) or original_fit(*args),
    )
    return thread_ids


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def assert_batch_scores_match_mllib(classifier, points, capsys):
    boundary_df = points.withColumn(
        "features", F.expr("transform(features, value -> value + 0.25D)")
    )
    scored_df = classifier(points.union(boundary_df))
    assert "tree_margin" in get_query_plan(scored_df, capsys)
    comparison_df = classifier.model.transform(
        scored_df.select("score", feature_vector())
    )
    actual, expected = zip(
        *comparison_df.select(
            "score", vector_to_array(F.col("_probability"))[1]
        ).collect()
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-14)
    assert [score > 0.5 for score in actual] == [score > 0.5 for score in expected]


def test_boosted_trees_are_scored_in_batches(points, capsys):
    assert_batch_scores_match_mllib(
        Classifier.fit(BOOSTED, TrainingRows.of(points)), points, capsys
    )


def test_reloaded_leaf_limited_trees_are_scored_in_batches(
    spark, points, capsys, tmp_path
):
    Classifier.fit(LeafLimitedTrees(n_trees=2), TrainingRows.of(points)).save(
        spark, str(tmp_path)
    )
    assert_batch_scores_match_mllib(
        Classifier.load(spark, str(tmp_path)), points, capsys
    )


@pytest.mark.parametrize("depth", [0, 5, 7, 8, 9])
def test_batch_scoring_call_count_scales_with_depth_not_node_count(depth):
    # Build a binary search tree over integers, where each leaf returns the integer routed to it.
    thresholds = [
        (offset + 0.5) * 2 ** (depth - level)
        for level in range(depth)
        for offset in range(2**level)
    ]
    splits = [
        Node("x", threshold, None, 2 * i + 1, 2 * i + 2, None, 1.0)
        for i, threshold in enumerate(thresholds)
    ]
    leaf_values = [float(value) for value in range(2**depth)]
    leaves = [Node(None, None, None, None, None, value, 1.0) for value in leaf_values]
    compute_margins = TreeEnsemble([splits + leaves], ["x"])._batch_margins
    column = pa.array([*leaf_values, None])
    assert compute_margins(column).to_pylist() == [*leaf_values, leaf_values[-1]]
    with cProfile.Profile() as profile:
        compute_margins(column)
    assert sum(entry.callcount for entry in profile.getstats()) <= 30 + 8 * depth


@pytest.mark.parametrize("depth", [3, 20])
def test_forests_are_scored_in_batches(points, capsys, depth):
    forest = Classifier.fit(
        Forest(n_trees=20, max_depth=depth), TrainingRows.of(points)
    )
    assert_batch_scores_match_mllib(forest, points, capsys)


@pytest.mark.parametrize(
    ("nodes_per_save", "labels"), [(10**6, [0, 1]), (0, [0, 1]), (0, [0])]
)
def test_large_forest_scores_match_mllib_without_serializing_model_into_tasks(
    points, capsys, monkeypatch, nodes_per_save, labels
):
    monkeypatch.setattr("holdfast.models.classifier._BATCH_SCORED_NODES", 0)
    monkeypatch.setattr("holdfast.models.large_forests._NODES_PER_SAVE", nodes_per_save)
    forest = Classifier.fit(
        Forest(n_trees=4, max_depth=20),
        TrainingRows.of(points.filter(F.col("churn").isin(labels))),
    )
    boundary_df = points.withColumn(
        "features", F.expr("transform(features, value -> value + 0.25D)")
    )
    scored_df = forest(points.union(boundary_df))
    assert "forest_votes" in get_query_plan(scored_df, capsys)
    comparison_df = forest.model.transform(scored_df.select("score", feature_vector()))
    probability = F.coalesce(
        F.get(vector_to_array(F.col("_probability")), 1), F.lit(0.0)
    )
    actual, expected = np.array(comparison_df.select("score", probability).collect()).T
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-14)
    np.testing.assert_array_equal(actual > 0.5, expected > 0.5)


def test_permuted_rows_are_scored_in_batches(points, capsys):
    classifier = Classifier.fit(BOOSTED, TrainingRows.of(points))
    plans = []

    def scorer(df):
        scored_df = classifier(df.withColumn("features", feature_array()))
        plans.append(get_query_plan(scored_df, capsys))
        return scored_df

    importance_df = permutation_importance(
        with_feature_columns(points), scorer, FEATURES, repeats=2, key="row_id"
    )
    assert (
        max(importance_df.collect(), key=lambda row: row.importance).feature
        == FEATURES[0]
    )
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1, 1]


@pytest.mark.parametrize(
    ("learner", "count"), [(BOOSTED, 700), (Forest(n_trees=4), 7), (BOOSTED, 0)]
)
def test_matrix_and_dataframe_scorers_give_same_importances(
    points, monkeypatch, learner, count
):
    monkeypatch.setattr("holdfast.explain.permutation._ROWS_PER_MATRIX", 300)
    classifier = Classifier.fit(learner, TrainingRows.of(points))
    subset_df = points.filter(f"int(row_id) < {count}")
    duplicate_keys_df = with_feature_columns(
        subset_df.union(subset_df.filter("int(row_id) % 5 = 0"))
    )

    def scorer(df):
        return classifier(df.withColumn("features", feature_array()))

    expected, actual = (
        permutation_importance(
            duplicate_keys_df,
            scorer,
            FEATURES,
            key="row_id",
            matrix_scorer=matrix_scorer,
        ).collect()
        for matrix_scorer in (None, classifier.matrix_scorer)
    )
    assert actual == expected and any(row.importance for row in actual) == bool(count)


def test_importance_comparison_does_not_explode_permutations_into_rows(
    dataset, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "holdfast.explain.permutation._variants",
        lambda *_: pytest.fail("Variants became rows"),
    )
    comparison_df = compare_feature_importance(dataset, str(tmp_path), [BOOSTED])
    assert [
        row.feature for row in comparison_df.filter("permutation = 1").collect()
    ] == [FEATURES[0]]


def test_learners_fit_sequentially_only_when_memory_is_low(
    points, fitting_threads, monkeypatch
):
    learners = [BOOSTED, Forest(n_trees=2, max_depth=2)]
    assert len(fit_classifiers(learners, points)) == 2 and len(fitting_threads) == 1
    fitting_threads.clear()
    monkeypatch.setattr("holdfast.models.dataset._CACHED_ROWS_PER_CORE", 10_000)
    assert len(fit_classifiers(learners, points)) == 2 and len(fitting_threads) == 2


def test_retraining_runs_sequentially_when_memory_is_low(
    spark, odd_dir, fitting_threads, tmp_path
):
    settings = {"learner": BOOSTED, "as_of": date(2025, 4, 1), "max_drop_pct": 100}
    assert scheduled_retraining(spark, odd_dir, str(tmp_path), **settings).count() == 2
    assert len(fitting_threads) == 1
