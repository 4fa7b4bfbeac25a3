"""Retention campaign planning: contact threshold selection and segment ROI from churn scores."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.jobs.training import fit_on_train
from holdfast.models.classifier import scored_table
from holdfast.models.dataset import Dataset
from holdfast.models.learners import BoostedTrees, Learner
from holdfast.operators.cleaning import clean
from holdfast.operators.economics import (
    Costs,
    business_impact,
    allocate_segment_budget,
    is_best,
    segment_returns,
    threshold_costs,
)
from holdfast.operators.metrics import CONFUSION_COLUMNS
from holdfast.operators.segments import (
    PROFILE_MEASURES,
    category_mix,
    segment_profile,
    segment_sizes,
)
from holdfast.runtime import truncate_lineage
from holdfast.schema import KEY
from holdfast.sources.tables import publish


def retention_plan(
    scored: DataFrame,
    costs: Costs = Costs(),
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each standard segment's size, recommended action and the ROI of contacting all its customers."""
    return segment_returns(costs.attach(segment_sizes(scored, totals=totals)))


def train_and_choose_threshold(
    dataset: Dataset,
    output: str,
    costs: Costs = Costs(),
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Fit a model and evaluate the cost of each contact threshold on the test set.

    Writes ``thresholds`` and the best threshold's ``business_impact``. That threshold is selected and evaluated on
    the same rows; :func:`holdfast.operators.economics.thresholds_by_plan` avoids this selection bias.
    """
    scored = scored_table(fit_on_train(dataset, learner), dataset.split("test"))
    cost_curve = threshold_costs(scored, costs=costs).withColumn(
        "is_best", is_best([], "net_savings")
    )
    impact = truncate_lineage(business_impact(cost_curve, cost_curve.columns, costs))
    thresholds = impact.selectExpr(
        "threshold",
        "tp + fp + fn + tn AS test_rows",
        "tp + fn AS test_churners",
        *CONFUSION_COLUMNS,
        *("total_cost", "net_savings", "model_net", "gain_vs_no_action", "is_best"),
    )
    return publish(
        output, thresholds=thresholds, business_impact=impact.filter("is_best")
    )["thresholds"]


def train_and_plan_retention(
    dataset: Dataset,
    raw: DataFrame,
    output: str,
    costs: Costs = Costs(),
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Fit a model, segment the test customers and prioritize the segments to fund from ``costs.budget``.

    Writes the ``plan``, the ``recommendations`` with their actions, and the segments' ``profiles`` and
    ``contract_mix``. The last two use the original customer attributes from ``raw``.
    """
    scored = scored_table(fit_on_train(dataset, learner), dataset.split("test"))
    customers = truncate_lineage(
        scored.join(clean(raw).select(KEY, "contract", *PROFILE_MEASURES.values()), KEY)
    )
    segment_roi = truncate_lineage(
        retention_plan(scored, costs, totals={"actual_churners": F.col("churned")})
    )
    funded = allocate_segment_budget(segment_roi)
    plan = segment_roi.join(
        funded.select("segment", "plan_order"), "segment", "left"
    ).selectExpr(
        *(
            "segment",
            "priority",
            "sum(customers) OVER () AS test_rows",
            "customers",
            "actual_churners",
            "mean_score",
        ),
        *(
            "expected_churners",
            "retained",
            "investment",
            "savings",
            "roi_pct",
            "plan_order",
        ),
    )
    return publish(
        output,
        plan=plan,
        recommendations=recommendations(funded),
        profiles=segment_profile(customers),
        contract_mix=category_mix(customers, "contract"),
    )["plan"]


def recommendations(funded: DataFrame, *by: str) -> DataFrame:
    """Return the recommended action for each funded segment."""
    return funded.selectExpr(
        *by,
        "plan_order",
        "segment",
        "priority",
        "advice AS action",
        "customers",
        "investment",
        "savings",
        "roi_pct",
    )
