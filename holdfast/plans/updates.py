"""Tables updated incrementally from the customer feed and the score log. Pass the same ``output`` again to resume."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.deployment import rescore_changed
from holdfast.plans.inputs import load_stored_model
from holdfast.runtime import new_scratch_path
from holdfast.schema import FEED_SCHEMA, SCORE_LOG_SCHEMA
from holdfast.sources.tables import (
    read_subscribers,
    read_table,
    stream_files,
    table_path,
)
from holdfast.streaming.feed import CustomerTable, FeedScores
from holdfast.streaming.score_log import CriticalAlerts, CurrentRisk, WeeklySegments


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, "subscriber_feed"), FEED_SCHEMA)


def _read_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, "score_log"), SCORE_LOG_SCHEMA)


def merge_subscriber_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep the customer table current by upserting the feed into the snapshot."""
    customer_table = CustomerTable(
        spark, output or new_scratch_path(spark, "customers")
    )
    customer_table.start_from(read_subscribers(spark, data_dir))
    return customer_table.catch_up(_read_feed_stream(spark, data_dir))


def rescore_changed_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored scores of changed customers and report their segment transitions."""
    snapshot_df = read_subscribers(spark, data_dir)
    feed_df = read_table(spark, data_dir, "subscriber_feed")
    return rescore_changed(
        snapshot_df,
        feed_df,
        load_stored_model(spark, data_dir),
        output or new_scratch_path(spark, "rescored"),
    )


def stream_score_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming feed record exactly once with the stored tree model."""
    feed_scores = FeedScores(
        spark,
        output or new_scratch_path(spark, "feed-scores"),
        load_stored_model(spark, data_dir),
    )
    return feed_scores.catch_up(_read_feed_stream(spark, data_dir))


def stream_current_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain every customer's current score and segment from the score stream."""
    return CurrentRisk(
        spark, output or new_scratch_path(spark, "current-risk")
    ).catch_up(_read_score_stream(spark, data_dir))


def stream_weekly_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each model's weekly score distribution by segment, updating past weeks as late scores arrive."""
    return WeeklySegments(spark, output or new_scratch_path(spark, "weekly")).catch_up(
        _read_score_stream(spark, data_dir)
    )


def stream_critical_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert whenever a customer enters the Critical segment."""
    return CriticalAlerts(spark, output or new_scratch_path(spark, "alerts")).catch_up(
        _read_score_stream(spark, data_dir)
    )
