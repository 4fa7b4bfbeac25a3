"""End-to-end tests for the named training queries. Small ensembles keep the suite fast."""

import inspect
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from holdfast.models.dataset import DatasetConfig
from holdfast.models.learners import BoostedTrees, Forest, LeafLimitedTrees, Logistic
from holdfast.operators.economics import Costs
from holdfast.plans import training as queries
from holdfast.plans.inputs_sql import LATEST_RECORDS
from holdfast.runtime import run_concurrently
from holdfast.schema import FEATURES, FEED_SCHEMA, SCORE_LOG_SCHEMA
from holdfast.sources.tables import read_subscribers
from tests.builders import make_feed_record, make_score_log_record, write_parquet
from tests.sql_comparison import run_sql
from tests.test_training import BOOSTED, FOREST, LEARNERS

STUMPS = BoostedTrees(n_trees=2, max_depth=1)


def compute_f1(pdf):
    return (
        2 * (pdf.predicted & pdf.churn).sum() / (pdf.predicted.sum() + pdf.churn.sum())
    )


@pytest.fixture(scope="module")
def awkward(spark, odd_dir):
    """Run each workflow on the edge-case tables and return the results keyed by workflow name."""
    workflow_kwargs = {
        "train_logistic": {"learner": Logistic(10)},
        "train_forest": {"learner": FOREST},
        "train_boosted_trees": {"learner": STUMPS},
        "train_leaf_limited_trees": {"learner": LeafLimitedTrees(n_trees=2)},
        "train_and_select": {"learners": LEARNERS},
        "compare_rebalancing": {"learner": STUMPS},
        "train_and_calibrate": {"learner": STUMPS},
        "train_and_explain": {"learner": STUMPS},
        "compare_feature_importance": {"learners": LEARNERS},
        "train_and_choose_threshold": {
            "learner": STUMPS,
            "costs": Costs(offer_cost=59.5),
        },
        "train_and_plan_retention": {"learner": STUMPS, "costs": Costs(budget=0.5)},
        "train_and_log_run": {"learner": STUMPS},
        "promote_and_score": {"learner": STUMPS},
    }

    def run_workflow(name):
        return getattr(queries, name)(
            spark, odd_dir, **workflow_kwargs[name]
        ).toPandas()

    return dict(
        zip(workflow_kwargs, run_concurrently(spark, run_workflow, workflow_kwargs))
    )


@pytest.mark.parametrize(
    "name",
    [
        "train_logistic",
        "train_forest",
        "train_boosted_trees",
        "train_leaf_limited_trees",
    ],
)
def test_scores_each_customer_once_with_consistent_splits(
    spark, odd_dir, awkward, name
):
    scored, baseline = (
        awkward[key].set_index("customer_id").sort_index()
        for key in (name, "train_logistic")
    )
    assert list(scored.index) == sorted(
        row.customer_id for row in read_subscribers(spark, odd_dir).collect()
    )
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score > 0.5)).all()
    )
    assert scored.split_name.equals(baseline.split_name) and (
        scored.split_name == "train"
    ).sum() == int(0.7 * len(scored))


def test_comparisons_and_explanations_handle_edge_cases(awkward):
    customer_count = len(awkward["train_logistic"])
    assert (
        len(awkward["train_and_calibrate"])
        == len(awkward["train_and_explain"])
        == customer_count
    )
    assert awkward["train_and_calibrate"].score_after.between(0, 1).all()
    explained = awkward["train_and_explain"]
    np.testing.assert_allclose(
        1 / (1 + np.exp(-explained.base_value - explained.phi.map(sum))),
        explained.score,
    )
    assert sorted(awkward["train_and_select"].is_winner) == [False] * 3 + [True]
    assert sorted(awkward["compare_rebalancing"].is_best) == [False] * 4 + [True]
    assert sorted(awkward["compare_feature_importance"].feature) == sorted(FEATURES)


def test_campaign_workflows_accept_fractional_costs(awkward):
    thresholds = awkward["train_and_choose_threshold"]
    plan = awkward["train_and_plan_retention"]
    assert (
        len(thresholds) == 17
        and (
            thresholds.net_savings == 440.5 * thresholds.tp - 59.5 * thresholds.fp
        ).all()
    )
    assert (
        len(plan) == 4
        and plan.customers.sum() == plan.test_rows[0]
        and plan.plan_order.isna().all()
    )


def test_logged_run_reports_hyperparameters_and_counts(awkward):
    (run,) = awkward["train_and_log_run"].itertuples()
    assert (run.model_type, run.imbalance_strategy) == ("boosted_trees", "none")
    assert (run.n_trees, run.max_depth, run.learning_rate) == (2, 1, 0.1)
    validation = awkward["train_logistic"].query("split_name == 'val'")
    assert (run.val_rows, run.val_churners) == (len(validation), validation.churn.sum())
    assert run.accuracy == (run.tp + run.tn) / run.val_rows


def test_promoted_model_scores_latest_record_per_customer(odd_dir, awkward):
    latest = run_sql(LATEST_RECORDS, odd_dir).to_pandas()
    scored = awkward["promote_and_score"]
    assert sorted(zip(scored.customer_id, scored.update_id)) == sorted(
        zip(latest.customer_id, latest.update_id)
    )


def test_default_learner_hyperparameters():
    def get_default_learner(query):
        return inspect.signature(query).parameters["learner"].default

    assert get_default_learner(queries.train_logistic) == Logistic(
        max_iterations=1_000, weighting="balanced"
    )
    assert get_default_learner(queries.train_forest) == Forest(
        n_trees=100, max_depth=10, weighting="balanced", seed=42
    )
    params = {
        "n_trees": 100,
        "max_depth": 6,
        "learning_rate": 0.1,
        "weighting": "ratio",
        "seed": 42,
    }
    assert get_default_learner(queries.train_boosted_trees) == BoostedTrees(**params)
    assert get_default_learner(queries.train_leaf_limited_trees) == LeafLimitedTrees(
        **params, max_leaves=32, min_leaf_rows=20
    )


def test_split_ratios_seed_and_label_are_configurable(spark, small_dir, tmp_path):
    relabelled_df = read_subscribers(spark, small_dir).selectExpr(
        "* EXCEPT (churn)", "tenure > 30 AS loyal"
    )
    relabelled_df.write.parquet(str(tmp_path / "subscribers.parquet"))

    def train(seed):
        config = DatasetConfig(0.5, 0.3, 0.2, seed, "loyal")
        return queries.train_boosted_trees(
            spark, str(tmp_path), learner=STUMPS, setup=config
        ).toPandas()

    first, second = (
        pdf.set_index("customer_id").sort_index()
        for pdf in run_concurrently(spark, train, [1, 2])
    )
    assert first.split_name.value_counts().to_dict() == {
        "train": 250,
        "val": 150,
        "test": 100,
    }
    assert not first.split_name.equals(second.split_name)
    assert (
        first.churn.sum() == relabelled_df.where("loyal").count()
        and compute_f1(first) > 0.95
    )


def write_retraining_tables(spark, small_dir, output_dir, scores):
    """Write the sample subscribers, one January feed record and the given score log; return the directory path."""
    read_subscribers(spark, small_dir).write.parquet(
        str(output_dir / "subscribers.parquet")
    )
    write_parquet(
        output_dir / "subscriber_feed.parquet",
        [make_feed_record(1, "new", 0)],
        FEED_SCHEMA,
    )
    write_parquet(output_dir / "score_log.parquet", scores, SCORE_LOG_SCHEMA)
    return str(output_dir)


def test_retraining_handles_empty_score_log_and_keeps_worse_model_in_staging(
    spark, small_dir, tmp_path
):
    data_dir = write_retraining_tables(spark, small_dir, tmp_path / "data", [])
    store_dir = str(tmp_path / "store")
    assert (
        queries.scheduled_retraining(
            spark, data_dir, store_dir, learner=BOOSTED
        ).count()
        == 1
    )
    majority_learner = replace(STUMPS, weighting="none", min_leaf_rows=1_000)
    versions = queries.scheduled_retraining(
        spark, data_dir, store_dir, learner=majority_learner, as_of="2025-06-30"
    ).collect()
    assert [(row.as_of.month, row.reason, row.stage) for row in versions] == [
        (1, "first_model", "Production"),
        (4, "quarterly", "Staging"),
    ]


def test_retraining_handles_score_log_gap_and_monitors_only_watched_model(
    spark, small_dir, tmp_path
):
    churner_id = (
        read_subscribers(spark, small_dir).where("churn = 'Yes'").first().customer_id
    )
    events = [
        ("ours", 0.9, 0),
        ("ours", 0.1, 30),
        ("other", 0.9, 0),
        ("other", 0.1, 60),
        ("other", 0.1, 170),
    ]
    scores = [
        make_score_log_record(i, churner_id, score, 24 * day, model=model)
        for i, (model, score, day) in enumerate(events)
    ]
    data_dir = write_retraining_tables(spark, small_dir, tmp_path, scores)
    versions = queries.scheduled_retraining(
        spark, data_dir, learner=STUMPS, watch="ours"
    ).collect()
    assert [(row.as_of, row.reason) for row in versions] == [
        (date(2025, 1, 1), "first_model"),
        (date(2025, 3, 1), "performance_drop"),
        (date(2025, 6, 1), "quarterly"),
    ]
