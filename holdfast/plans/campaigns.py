"""Retention campaign economics: contact thresholds, campaign scenarios, segment ROI and budgets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.scores import DEFAULT_THRESHOLD
from holdfast.jobs.campaigns import recommendations, retention_plan
from holdfast.operators import economics
from holdfast.operators.economics import OBJECTIVES, THRESHOLDS, Costs
from holdfast.operators.metrics import confusion
from holdfast.operators.rules import FULL_CARD
from holdfast.operators.segments import segment_sizes
from holdfast.plans.inputs import (
    MODEL,
    MODEL_AND_SPLIT,
    load_cleaned_subscribers,
    load_holdout_scores,
    load_scored_subscribers,
)
from holdfast.runtime import truncate_lineage, new_scratch_path
from holdfast.sources.tables import publish, read_table


def threshold_costs(
    spark: SparkSession,
    data_dir: str,
    costs: Costs = Costs(),
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute each model's misclassification costs and savings at every contact threshold."""
    return economics.threshold_costs(
        load_holdout_scores(spark, data_dir), MODEL_AND_SPLIT, costs, thresholds
    )


def optimal_threshold(
    spark: SparkSession,
    data_dir: str,
    costs: Costs = Costs(),
    objectives: Sequence[str] = OBJECTIVES,
) -> DataFrame:
    """Select each model's optimal threshold for savings, cost and F1."""
    return economics.optimal_thresholds(
        threshold_costs(spark, data_dir, costs), MODEL_AND_SPLIT, objectives
    )


def business_impact(
    spark: SparkSession,
    data_dir: str,
    costs: Costs = Costs(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare each model with the no-action and contact-everyone baselines, assuming every offer succeeds."""
    counts = confusion(
        load_holdout_scores(spark, data_dir, "test"), MODEL, threshold, inclusive=True
    )
    return economics.business_impact(counts, MODEL, costs)


def campaign_scenarios(
    spark: SparkSession,
    data_dir: str,
    costs: Costs = Costs(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare the no-campaign, blanket and targeted campaign scenarios for each model."""
    return economics.campaign_scenarios(
        load_holdout_scores(spark, data_dir, "test"), MODEL, costs, threshold
    )


def campaign_roi(
    spark: SparkSession,
    data_dir: str,
    costs: Costs = Costs(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the gain and ROI of a targeted campaign for each model."""
    return economics.campaign_roi(
        load_holdout_scores(spark, data_dir, "test"), MODEL, costs, threshold
    )


def campaign_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    costs: Costs = Costs(),
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Find the threshold that maximizes a targeted campaign's net benefit when only some offers succeed."""
    return economics.campaign_sweep(
        load_holdout_scores(spark, data_dir, "test"), MODEL, costs, thresholds
    )


def threshold_by_cost_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a threshold per cost plan and model on the validation set, and evaluate it on the test set."""
    return economics.thresholds_by_plan(
        load_holdout_scores(spark, data_dir),
        read_table(spark, data_dir, "cost_plans"),
        MODEL,
    )


def rule_retention_plan(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Find the risk segments where a campaign is profitable, using only the raw table and the rule-based scorecard."""
    return retention_plan(
        FULL_CARD(load_cleaned_subscribers(spark, data_dir)), costs
    ).select(
        *(
            "segment",
            "priority",
            "customers",
            "mean_score",
            "expected_churners",
            "retained",
        ),
        *("investment", "savings", "roi_pct", "recommended"),
    )


def segment_roi(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Estimate campaign cost, savings and ROI for each non-empty risk segment."""
    roi_df = retention_plan(load_scored_subscribers(spark, data_dir), costs).filter(
        "customers > 0"
    )
    return roi_df.select(
        *("segment", "customers", "expected_churners", "retained", "investment"),
        *("cost_no_action", "cost_with_action", "savings", "roi_pct", "recommended"),
    )


def budget_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Allocate each cost plan's budget to the profitable segments and publish the recommended action for each."""
    sizes = segment_sizes(load_scored_subscribers(spark, data_dir))
    roi_df = economics.segment_returns(
        economics.cross_join_cost_plans(
            sizes, read_table(spark, data_dir, "cost_plans")
        )
    )
    allocations = truncate_lineage(
        economics.allocate_segment_budget(roi_df, ["plan_id"])
    )
    publish(
        output or new_scratch_path(spark, "budget"),
        recommendations=recommendations(allocations, "plan_id"),
    )
    return allocations.select(
        *(
            "plan_id",
            "segment",
            "plan_order",
            "priority",
            "customers",
            "expected_churners",
            "retained",
        ),
        *("investment", "savings", "roi_pct", "budget_left"),
    )
