"""Reduce the customer change feed to each customer's latest state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.scores import priority, segment
from holdfast.operators.ordering import latest_per_key
from holdfast.schema import KEY, SUBSCRIBER_COLUMNS

FEED_ORDER = ("changed_at", "update_id")


def drop_null_keys(feed_df: DataFrame) -> DataFrame:
    return feed_df.filter(F.col(KEY).isNotNull())


def get_latest_records(feed_df: DataFrame) -> DataFrame:
    """Return the latest record for each customer, by event time rather than arrival time."""
    return latest_per_key(
        drop_null_keys(feed_df).drop("received_at"), [KEY], FEED_ORDER
    )


def snapshot_to_feed_records(snapshot_df: DataFrame) -> DataFrame:
    """Add null ordering columns to snapshot rows so that any feed record supersedes them."""
    return snapshot_df.selectExpr(
        "*", "bigint(NULL) AS update_id", "timestamp(NULL) AS changed_at"
    )


def apply_changes(snapshot_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Upsert the latest feed records into the customer snapshot in a single batch."""
    unchanged_df = snapshot_df.join(
        drop_null_keys(feed_df).select(KEY).distinct(), KEY, "anti"
    )
    return unchanged_df.select(*SUBSCRIBER_COLUMNS).unionByName(
        get_latest_records(feed_df).select(*SUBSCRIBER_COLUMNS)
    )


def segment_movements(rescored_df: DataFrame) -> DataFrame:
    """Derive each customer's old and new segment and the direction of change from ``old_score`` and ``score``."""
    before = priority("old_score")
    after = priority("new_score")
    movement = (
        F.when(before.isNull(), "new")
        .when(after < before, "riskier")
        .when(after > before, "safer")
    )
    return (
        rescored_df.selectExpr(KEY, "update_id", "old_score", "score AS new_score")
        .withColumns(
            {"old_segment": segment("old_score"), "new_segment": segment("new_score")}
        )
        .withColumn("movement", movement.otherwise("same"))
    )
