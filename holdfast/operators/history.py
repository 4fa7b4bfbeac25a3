"""Features derived from an account's change history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import utc_date
from holdfast.functions.numbers import finite
from holdfast.operators.changes import (
    FEED_ORDER,
    snapshot_to_feed_records,
    drop_null_keys,
)
from holdfast.operators.ordering import with_previous_non_null
from holdfast.schema import KEY, MONTH_TO_MONTH, ONE_YEAR, TWO_YEAR

_TREND_DAYS = 30


def _select_tracked_values(df: DataFrame) -> DataFrame:
    """Select the tracked columns, setting invalid values to null. ``term`` ranks contracts by increasing length."""
    term = F.nullifzero(
        F.array_position(F.lit([MONTH_TO_MONTH, ONE_YEAR, TWO_YEAR]), F.col("contract"))
    )
    charge = finite(F.col("monthly_charges"))
    return df.select(
        KEY, *FEED_ORDER, term.alias("term"), "payment_method", charge.alias("charge")
    )


def history_features(snapshot_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Aggregate each customer's contract, payment method and charge changes across the snapshot and change feed.

    Each feature ignores records where its input is null or invalid. ``charge_trend`` is the least-squares slope
    of the charge per 30 days, fitted on feed records only. A customer's history may span multiple partitions.
    """
    history_df = _select_tracked_values(snapshot_to_feed_records(snapshot_df)).union(
        _select_tracked_values(drop_null_keys(feed_df)).distinct()
    )
    lag_cols = {
        "old_term": "term",
        "old_payment": "payment_method",
        "old_charge": "charge",
    }
    lagged_df = with_previous_non_null(history_df, KEY, FEED_ORDER, **lag_cols)
    return (
        lagged_df.withColumn(
            "day",
            F.when(F.col("charge").isNotNull(), F.unix_date(utc_date("changed_at"))),
        )
        .groupBy(KEY)
        .agg(
            F.expr("count(update_id) AS n_updates"),
            F.expr("max(changed_at) AS last_changed_at"),
            F.expr("count_if(term > old_term) AS contract_upgrades"),
            F.expr("count_if(term < old_term) AS contract_downgrades"),
            F.expr("count_if(payment_method != old_payment) AS payment_changes"),
            F.expr("count_if(charge > old_charge) AS price_rises"),
            F.expr(
                """max(if(charge IS NULL, NULL, struct(changed_at, update_id, charge))).charge
                      - max(if(old_charge IS NULL, charge, NULL)) AS charge_change"""
            ),
            F.expr(
                f"if(min(day) < max(day), {_TREND_DAYS} * regr_slope(charge, day), NULL) AS charge_trend"
            ),
        )
    )
