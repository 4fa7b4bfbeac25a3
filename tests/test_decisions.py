"""Test settings and edge cases of the campaign, cohort, what-if and tracking reports."""

import pytest
from pyspark.sql import functions as F

from holdfast.jobs.campaigns import retention_plan
from holdfast.operators import economics
from holdfast.operators.cleaning import clean
from holdfast.operators.cohorts import Cohort
from holdfast.operators.economics import Costs
from holdfast.operators.interventions import best_interventions, score_scenarios
from holdfast.operators.rules import FULL_CARD
from holdfast.plans import campaigns, customers, risk, tracking
from tests.builders import collect_by_key, make_customer, make_df, make_scored_df


def test_business_impact_matches_hand_computed_values(spark):
    row = economics.business_impact(
        make_df(spark, [(147, 77, 133, 700)], "tp long, fp long, fn long, tn long")
    ).first()
    assert (row.model_net, row.no_action_net, row.contact_all_net) == (
        -15_400,
        -140_000,
        34_300,
    )
    assert row.best_strategy == "other"


def test_costs_accept_floats_and_fractional_amounts(spark, small_dir):
    scored_df = make_scored_df(spark, model=([0.9, 0.9, 0.6, 0.1], [1, 1, 0, 1]))

    def compute_costs(costs):
        return economics.threshold_costs(
            scored_df, costs=costs, thresholds=[0.5]
        ).select("total_cost", "net_savings")

    assert (
        compute_costs(Costs(500.0, 100.0, 50.0)).toArrow()
        == compute_costs(Costs()).toArrow()
    )
    assert compute_costs(Costs(offer_cost=59.99)).first() == pytest.approx(
        (559.99, 1_000 - 3 * 59.99)
    )
    plan_df = campaigns.rule_retention_plan(spark, small_dir, Costs(offer_cost=59.99))
    assert collect_by_key(plan_df, "segment")["At Risk"].roi_pct > 0


@pytest.mark.parametrize(
    ("budget", "funded"), [(None, 2), (2_000.0, 2), (1_999.99, 1), (0.0, 0)]
)
def test_float_budget_limits_spending(spark, budget, funded):
    plan_df = retention_plan(
        make_scored_df(spark, model=([0.9] * 10 + [0.75] * 10, [0] * 20)),
        Costs(budget=budget),
    )
    assert economics.allocate_segment_budget(plan_df).count() == funded


@pytest.mark.parametrize(
    "setting", [{"churn_cost": float("nan")}, {"budget": -1}, {"success_pct": 0.5}]
)
def test_rejects_invalid_costs(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Costs(**setting)


def test_costs_and_thresholds_are_configurable(spark):
    scored_df = make_scored_df(spark, model=([0.35, 0.35, 0.1, 0.9], [1, 0, 1, 1]))
    costs = Costs(churn_cost=1_000, offer_cost=10, false_alarm_cost=3)
    actual = collect_by_key(
        economics.threshold_costs(scored_df, costs=costs, thresholds=[0.95, 0.35]),
        "threshold",
    )
    assert (actual[0.35].total_cost, actual[0.35].net_savings) == (1_003, 1_970)
    assert (actual[0.95].flagged, actual[0.95].precision) == (0, 0.0)


def test_rejects_unknown_objective(spark, odd_dir):
    with pytest.raises(ValueError, match="Unknown objectives"):
        campaigns.optimal_threshold(spark, odd_dir, objectives=["revenue"])


def test_allocation_skips_over_budget_segment_and_continues(spark):
    records = [
        ("first", 1, 50, 45),
        ("second", 2, 130, 100),
        ("third", 3, 20, 12),
        ("loss", 4, 1, 0),
    ]
    segments_df = make_df(
        spark,
        records,
        "segment string, priority int, customers long, expected_churners long",
    )
    funded_rows = economics.allocate_segment_budget(
        economics.segment_returns(Costs(budget=8_000).attach(segments_df))
    ).collect()
    allocations = [
        (row.plan_order, row.segment, row.budget_left) for row in funded_rows
    ]
    assert allocations == [(1, "first", 3_000), (2, "third", 1_000)]


def test_funded_segments_have_recommended_action(spark, odd_dir, tmp_path):
    funded_count = campaigns.budget_plan(spark, odd_dir, str(tmp_path)).count()
    actions_df = spark.read.parquet(
        str(tmp_path / "version=1" / "recommendations")
    ).filter("action != ''")
    assert actions_df.count() == funded_count > 0


def test_best_intervention_for_highest_risk_profile_is_two_year_contract(spark):
    row = best_interventions(
        clean(make_df(spark, [make_customer("a")])), FULL_CARD
    ).first()
    assert (row.score, row.intervention, row.new_score, row.reduction) == (
        0.812,
        "two_year",
        0.412,
        0.4,
    )
    assert row.contract == "Month-to-month"


def test_best_intervention_breaks_ties_by_order_and_requires_reduction_above_one_point(
    spark,
):
    def scorer(df):
        has_addon = F.expr("tech_support = 'Yes' OR online_security = 'Yes'")
        return df.withColumn(
            "score", 0.31 - F.when(has_addon, F.col("tenure") / 1000).otherwise(0)
        )

    customers_df = make_df(
        spark,
        [make_customer("marginal", tenure=10), make_customer("helped", tenure=11)],
    )
    actual = collect_by_key(best_interventions(customers_df, scorer))
    assert (actual["marginal"].intervention, actual["marginal"].reduction) == (
        "none",
        0.0,
    )
    assert (actual["helped"].intervention, actual["helped"].reduction) == (
        "add_support",
        0.011,
    )


def test_scenario_can_override_numeric_column(spark):
    row = score_scenarios(
        clean(make_df(spark, [make_customer("a")])),
        FULL_CARD,
        {"a_year_on": ("tenure", 24)},
    ).first()
    assert (row.scenario, row.new_score, row.change_points) == (
        "a_year_on",
        0.764,
        -4.8,
    )


def test_empty_cohort_filter_list_matches_no_customers(spark, odd_dir):
    assert tuple(risk.cohort_kpis(spark, odd_dir, Cohort(segments=[])).first()) == (
        0,
        None,
        0,
        0,
    )
    assert risk.risk_explorer_listing(spark, odd_dir, Cohort(contracts=[])).isEmpty()


def test_listing_sorts_ascending_and_rejects_unsupported_sort_column(spark, small_dir):
    cohort = Cohort(segments=["Safe"], min_tenure=30)
    rows = sorted(
        risk.risk_explorer_listing(
            spark, small_dir, cohort, "tenure", descending=False
        ).collect()
    )
    keys = [(row.tenure, row.customer_id) for row in rows]
    assert (
        keys == sorted(keys)
        and keys[0][0] >= 30
        and {row.segment for row in rows} == {"Safe"}
    )
    with pytest.raises(ValueError, match="Cannot sort"):
        risk.risk_explorer_listing(spark, small_dir, sort_by="gender")


def test_dimensions_are_configurable(spark, odd_dir):
    rows = customers.churn_by_dimension(spark, odd_dir, ["senior_citizen"]).collect()
    assert {row.category for row in rows} == {"0", "1", "(missing)"}


def test_best_run_filters_by_experiment(spark, odd_dir):
    assert {
        row.experiment for row in tracking.best_run(spark, odd_dir, "x").collect()
    } == {"x"}
    with pytest.raises(LookupError, match="no runs"):
        tracking.best_run(spark, odd_dir, "never run")


def test_tuning_history_includes_every_usable_trial(spark, odd_dir, tmp_path):
    usable_count = sum(
        row.n_usable
        for row in tracking.tuning_report(spark, odd_dir, str(tmp_path)).collect()
    )
    assert (
        spark.read.parquet(str(tmp_path / "version=1" / "history")).count()
        == usable_count
    )


def test_drift_above_psi_limit_writes_alerts(spark, odd_dir, tmp_path):
    drift_rows = tracking.weekly_score_drift(
        spark, odd_dir, str(tmp_path), psi_limit=0.1
    ).collect()
    alerts = (
        spark.read.parquet(str(tmp_path / "version=1" / "alerts"))
        .drop("psi_limit")
        .collect()
    )
    assert alerts and set(alerts) == {row for row in drift_rows if row.psi > 0.1}
