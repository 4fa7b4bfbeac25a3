"""Queries for campaign uplift, customer lifetime value, churn backtesting and account history features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.scores import DEFAULT_THRESHOLD, segment
from holdfast.operators import history, monitoring, offers, survival
from holdfast.operators.economics import Costs
from holdfast.plans.inputs import load_cleaned_subscribers, load_scored_subscribers
from holdfast.runtime import new_scratch_path
from holdfast.schema import KEY
from holdfast.sources.tables import publish, read_subscribers, read_table


def campaign_outcomes(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Measure each offer's retention uplift relative to its control group."""
    return offers.offer_outcomes(
        read_table(spark, data_dir, "campaign_contacts"), costs
    )


def plan_next_campaign(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    costs: Costs = Costs(),
    min_group: int = 20,
) -> DataFrame:
    """Assign each active customer the highest-uplift offer for their segment and write all measured uplifts."""
    contacts, score_log = (
        read_table(spark, data_dir, name) for name in ("campaign_contacts", "score_log")
    )
    published_tables = publish(
        output or new_scratch_path(spark, "campaign"),
        uplifts=offers.uplifts_by_segment(contacts, score_log),
    )
    best_offers = offers.select_best_offers(
        published_tables["uplifts"], costs, min_group
    )
    churned_ids = read_table(spark, data_dir, "cancellations").select(KEY).distinct()
    active_customers = (
        load_scored_subscribers(spark, data_dir)
        .join(churned_ids, KEY, "anti")
        .withColumn("segment", segment())
    )
    return active_customers.join(
        F.broadcast(best_offers), "segment", "left"
    ).selectExpr(
        KEY,
        "score",
        "segment",
        "best_offer",
        "uplift",
        "expected_savings",
        "coalesce(contact, false) AS contact",
    )


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, output: str | None = None, horizon: int = 36
) -> DataFrame:
    """Estimate each active customer's revenue over ``horizon`` months and write the underlying retention curves."""
    customers = load_cleaned_subscribers(spark, data_dir)
    curves = survival.retention_curves(survival.life_table(customers))
    published_curves = publish(
        output or new_scratch_path(spark, "lifetimes"), retention_curves=curves
    )["retention_curves"]
    return survival.lifetime_values(customers, published_curves, horizon)


def early_warning_backtest(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count the churners each model flagged before cancellation and report the lead time in days."""
    score_log, cancellations = (
        read_table(spark, data_dir, name) for name in ("score_log", "cancellations")
    )
    return monitoring.early_warnings(score_log, cancellations, threshold)


def account_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each customer's contract changes, payment method changes and charge trend from their account history."""
    return history.history_features(
        read_subscribers(spark, data_dir),
        read_table(spark, data_dir, "subscriber_feed"),
    )
