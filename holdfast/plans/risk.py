"""Customer segments, rankings, cohorts and lookups based on current churn risk."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.scores import DEFAULT_THRESHOLD, flagged, priority, segment
from holdfast.operators import cohorts, segments
from holdfast.operators.cohorts import Cohort
from holdfast.operators.joins import lookup_join
from holdfast.operators.rules import with_reasons
from holdfast.plans.inputs import load_cleaned_subscribers, load_scored_subscribers
from holdfast.schema import KEY, SUBSCRIBER_COLUMNS
from holdfast.sources.tables import read_subscribers, read_table


def attach_scores(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Join current scores to the raw customer records and add the contact flag, segment and priority."""
    score_log_df = read_table(spark, data_dir, "score_log")
    scores_df = segments.current_scores(
        score_log_df, ("score_id", "model_name", "score", "scored_at")
    )
    derived_cols = {
        "flagged": flagged(threshold=threshold),
        "segment": segment(),
        "priority": priority(),
    }
    return (
        read_subscribers(spark, data_dir).join(scores_df, KEY).withColumns(derived_cols)
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of overall churn, churn by contract and segment sizes."""
    return segments.executive_summary(load_scored_subscribers(spark, data_dir, "left"))


def custom_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a risk band in every user-defined scheme."""
    schemes = segments.read_schemes(read_table(spark, data_dir, "risk_bands"))
    banded_df = segments.assign_bands(
        load_scored_subscribers(spark, data_dir).select(KEY, "score"), schemes
    )
    return banded_df.select(KEY, "scheme", "score", "band_id", "segment", "priority")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, share, mean score and advice for every defined risk band."""
    schemes = segments.read_schemes(read_table(spark, data_dir, "risk_bands"))
    return segments.band_sizes(load_scored_subscribers(spark, data_dir), schemes).drop(
        "expected_churners"
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each segment by size, score range, and mean and exact median tenure and charges."""
    return segments.segment_profile(load_scored_subscribers(spark, data_dir))


def approx_segment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's median tenure and charges in a single pass."""
    return segments.approx_segment_medians(load_scored_subscribers(spark, data_dir))


def segment_contract_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of contract types within each segment."""
    return segments.category_mix(load_scored_subscribers(spark, data_dir), "contract")


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every scored customer by churn risk."""
    ranked_df = segments.rank_by_risk(
        load_scored_subscribers(spark, data_dir).select(KEY, "score")
    )
    return ranked_df.withColumn("segment", segment())


def top_risk_customers(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the cleaned records of the customers with the highest churn risk."""
    # Shuffle only ids and scores for the ranking, then join the full records for the top rows.
    top_df = segments.top_risks(
        load_scored_subscribers(spark, data_dir).select(KEY, "score"), limit
    )
    joined_df = lookup_join(
        load_cleaned_subscribers(spark, data_dir), top_df, KEY, KEY, size=limit
    )
    return joined_df.select(
        "risk_rank", "score", segment().alias("segment"), *SUBSCRIBER_COLUMNS
    )


def cohort_kpis(
    spark: SparkSession, data_dir: str, cohort: Cohort = Cohort()
) -> DataFrame:
    """Compute the KPIs for a cohort."""
    return cohorts.cohort_kpis(cohort.select(load_scored_subscribers(spark, data_dir)))


def risk_explorer_listing(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = Cohort(),
    sort_by: str = "score",
    descending: bool = True,
) -> DataFrame:
    """Return a cohort's first 100 customers ordered by ``sort_by``, with their top two risk reasons."""
    display_cols = (
        KEY,
        "score",
        "segment",
        "contract",
        "tenure",
        "monthly_charges",
        "tech_support",
        "online_security",
    )
    cohort_df = cohort.select(load_scored_subscribers(spark, data_dir)).select(
        *display_cols
    )
    return with_reasons(cohorts.cohort_listing(cohort_df, sort_by, descending))


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's current risk and profile for each agent lookup request."""
    profile_cols = ("contract", "tenure", "monthly_charges")
    customers_df = load_scored_subscribers(spark, data_dir, "left").select(
        KEY, "score", *profile_cols
    )
    results_df = cohorts.look_up_customers(
        read_table(spark, data_dir, "lookup_requests"), customers_df
    )
    return results_df.select(
        "request_id", KEY, "found", "score", segment().alias("segment"), *profile_cols
    )
