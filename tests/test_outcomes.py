"""Tests for campaign results, lifetime value and early warnings, using hand-computed cases and non-default settings."""

import pytest

from holdfast.operators import offers, survival
from holdfast.operators.cleaning import clean
from holdfast.operators.economics import Costs
from holdfast.operators.monitoring import early_warnings
from holdfast.plans import outcomes, outcomes_sql
from holdfast.schema import SCORE_LOG_SCHEMA
from tests.builders import (
    at,
    collect_by_key,
    make_customer,
    make_df,
    make_score_log_record,
)
from tests.sql_comparison import assert_same_rows, run_sql


def test_next_campaign_matches_sql_with_sufficient_group_sizes(
    spark, many_ranges, medium_dir, tmp_path
):
    campaign_plan = outcomes.plan_next_campaign(
        spark, medium_dir, str(tmp_path)
    ).toArrow()
    assert_same_rows(
        campaign_plan, run_sql(outcomes_sql.PLAN_NEXT_CAMPAIGN, medium_dir)
    )
    assert campaign_plan["best_offer"].null_count == 0
    assert spark.read.parquet(str(tmp_path / "version=1" / "uplifts")).count() > 4 * 6


def test_account_history_features_match_sql_across_partitions(
    spark, many_ranges, odd_dir
):
    actual = outcomes.account_history_features(spark, odd_dir).toArrow()
    assert_same_rows(actual, run_sql(outcomes_sql.ACCOUNT_HISTORY_FEATURES, odd_dir))


def test_uplift_ties_and_break_even_use_exact_comparison(spark):
    # In double precision, 0.3 - 0.1 is just below 0.2 and 0.9 - 0.7 is just above it.
    counts = [
        ("Safe", "a", 10, 10, 1, 3),
        ("Safe", "b", 10, 10, 7, 9),
        ("Critical", "b", 10, 10, 7, 9),
    ]
    schema = "segment string, offer string, treated bigint, controls bigint, treated_left bigint, controls_left bigint"
    uplifts_df = make_df(spark, [*counts, ("Safe", "rare", 9, 10, 0, 9)], schema)
    uplifts_df = uplifts_df.selectExpr(
        "*", "controls_left / controls - treated_left / treated AS uplift"
    )

    def get_decisions(costs):
        return {
            row.segment: (row.best_offer, row.contact)
            for row in offers.select_best_offers(uplifts_df, costs, 10).collect()
        }

    assert get_decisions(Costs()) == {"Safe": ("a", False), "Critical": ("b", False)}
    assert get_decisions(Costs(offer_cost=99.99)) == {
        "Safe": ("a", True),
        "Critical": ("b", True),
    }


def test_retention_and_lifetime_value_match_hand_computed_values(spark):
    tenures = {
        "new": (0, "No"),
        "early": (1, "Yes"),
        "late": (3, "Yes"),
        "loyal": (9, "No"),
        "unknown": (None, "No"),
    }
    records = [
        make_customer(customer_id, tenure=months, churn=churn)
        for customer_id, (months, churn) in tenures.items()
    ]
    customers_df = clean(make_df(spark, records))
    retention_df = survival.retention_curves(survival.life_table(customers_df))
    assert [row.retained for row in sorted(retention_df.collect())] == pytest.approx(
        [1, 2 / 3, 1 / 3, 1 / 3]
    )
    ltv_by_customer = collect_by_key(
        survival.lifetime_values(customers_df, retention_df, horizon=3)
    )
    assert ltv_by_customer.keys() == {"new", "loyal"}
    assert ltv_by_customer["new"][3:] == pytest.approx((1 / 3, 5 / 3, 70 * 5 / 3))
    assert ltv_by_customer["loyal"][3:] == (1, 3, 210)


def test_only_warnings_before_churn_are_counted(spark):
    scores = [("gone", 0.3, 0), ("gone", 0.6, 36), ("gone", 0.9, 48), ("here", 0.7, 0)]
    log_df = make_df(
        spark,
        [
            make_score_log_record(score_id, *score)
            for score_id, score in enumerate(scores)
        ],
        SCORE_LOG_SCHEMA,
    )
    churn_events = [("gone", at(48)), ("gone", at(99)), ("unseen", at(0))]
    churn_df = make_df(spark, churn_events, "customer_id string, churned_at timestamp")
    assert early_warnings(log_df, churn_df, 0.3).collect() == [
        ("a", 1, 1, 1, 1, 1, 1, 0.5, 2, 2)
    ]
    assert early_warnings(log_df, churn_df, 0.8).collect() == [
        ("a", 1, 1, 0, 0, 1, 0, None, None, None)
    ]
