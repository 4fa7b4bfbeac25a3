"""Production model monitoring: score drift, performance over time, early warnings and error rates by customer group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import month_start, week_start
from holdfast.functions.scores import (
    DEFAULT_THRESHOLD,
    is_probability,
    score_bin,
    segment,
)
from holdfast.operators.joins import find_hot_key_hashes, lookup_join
from holdfast.operators.metrics import CONFUSION_COLUMNS, confusion
from holdfast.operators.ordering import describe, latest_per_key
from holdfast.operators.profiling import stack_dimensions
from holdfast.operators.segments import SCORE_ORDER, filter_valid_scores
from holdfast.runtime import truncate_lineage, get_task_count
from holdfast.schema import KEY, LABEL

AUDIT_DIMENSIONS = ("gender", "senior_citizen", "contract", "internet_service")

# By convention, a population stability index above this is a significant shift.
PSI_LIMIT = 0.2

_DRIFT_BINS = 10
_SKETCH_BITS = 14
_ROWS_PER_TASK = 400_000


def deduplicate_scores(score_log: DataFrame, *columns: str) -> DataFrame:
    """Return valid scores without duplicate deliveries, with ``week_start`` and the requested columns."""
    week = week_start("scored_at").alias("week_start")
    return (
        score_log.filter(is_probability())
        .select("score_id", "model_name", "score", *columns, week)
        .distinct()
    )


def weekly_segments(scores: DataFrame) -> DataFrame:
    """Summarize scores per model, week and segment, including how many were logged over an hour late."""
    return scores.groupBy("model_name", "week_start", segment().alias("segment")).agg(
        F.expr("count(*) AS n_scores"),
        F.expr("avg(score) AS mean_score"),
        F.expr(
            "count_if(unix_micros(logged_at) - unix_micros(scored_at) > 3600 * 1000000L) AS n_late"
        ),
    )


def weekly_drift(score_log: DataFrame) -> DataFrame:
    """Compute each model's weekly population stability index (``psi``), with its first week as the baseline.

    Bin counts use add-one smoothing, so that an empty bin cannot make the index infinite.
    """
    bins = range(_DRIFT_BINS)
    shares = ", ".join(
        f"(count_if(bin = {i}) + 1) / (count(*) + {_DRIFT_BINS})" for i in bins
    )
    psi = " + ".join(
        f"(shares[{i}] - baseline.shares[{i}]) * ln(shares[{i}] / baseline.shares[{i}])"
        for i in bins
    )
    first_week = F.first(F.struct("mean_score", "shares")).over(
        Window.partitionBy("model_name").orderBy("week_start")
    )
    return (
        deduplicate_scores(score_log)
        .withColumn("bin", score_bin("score", _DRIFT_BINS))
        .groupBy("model_name", "week_start")
        .agg(
            F.expr("count(*) AS n_scores"),
            F.expr("avg(score) AS mean_score"),
            F.expr(f"array({shares}) AS shares"),
        )
        .withColumn("baseline", first_week)
        .selectExpr(
            "* EXCEPT (shares, baseline)",
            "mean_score - baseline.mean_score AS mean_shift",
            f"{psi} AS psi",
        )
    )


def drift_alerts(drift: DataFrame, limit: float = PSI_LIMIT) -> DataFrame:
    """Return the rows of :func:`weekly_drift` whose PSI exceeds ``limit``."""
    return drift.filter(F.col("psi") > limit).withColumn(
        "psi_limit", F.lit(float(limit))
    )


def approx_weekly_profile(score_log: DataFrame) -> DataFrame:
    """Estimate distinct customers and score percentiles per model and week, using mergeable sketches."""
    return (
        deduplicate_scores(score_log, KEY)
        .groupBy("model_name", "week_start")
        .agg(
            F.expr("count(*) AS n_scores"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg({KEY}, {_SKETCH_BITS})) AS customers_estimate"
            ),
            F.expr(
                "percentile_approx(score, array(0.1D, 0.5D, 0.9D), 1000) AS quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p10",
            "quantiles[1] AS p50",
            "quantiles[2] AS p90",
        )
    )


def _get_latest_monthly_scores(score_log: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each known customer's latest score per model and month, joined to their label.

    Both tables are co-partitioned by customer, with the partition count scaled to their size, so one bounded sort
    serves both the deduplication and the sort-merge join. Hot keys are pre-aggregated to avoid skew.
    """
    month = month_start("scored_at").alias("month_start")
    group_cols = [KEY, "model_name", "month_start"]
    scores = filter_valid_scores(score_log).select(
        KEY, "model_name", month, *SCORE_ORDER, "score"
    )
    n_partitions = get_task_count(
        scores.sparkSession, score_log.count() + labels.count(), _ROWS_PER_TASK
    )
    is_hot = F.xxhash64(KEY).isin(find_hot_key_hashes(score_log, KEY, n_partitions))
    pre_aggregated = scores.filter(~is_hot).union(
        latest_per_key(scores.filter(is_hot), group_cols, SCORE_ORDER)
    )
    latest = latest_per_key(
        pre_aggregated.repartition(n_partitions, KEY), group_cols, SCORE_ORDER
    )
    return latest.join(labels.repartition(n_partitions, KEY).hint("merge"), KEY)


def monthly_performance(
    score_log: DataFrame, cleaned: DataFrame, max_drop_pct: int = 5
) -> DataFrame:
    """Compare predicted and actual churn per model and month, using each customer's latest score of the month.

    ``retrain`` flags months whose F1 is more than ``max_drop_pct`` percent below that of the model's first month.
    """
    positive = f"score > {DEFAULT_THRESHOLD}D"
    monthly_stats = (
        _get_latest_monthly_scores(score_log, cleaned.select(KEY, LABEL))
        .groupBy("model_name", "month_start")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("avg(score) AS predicted_rate"),
            F.expr(f"avg({LABEL}) AS actual_rate"),
            F.expr(f"2 * count_if({positive} AND {LABEL} = 1) AS hits"),
            F.expr(
                f"greatest(count_if({positive}) + count_if({LABEL} = 1), 1) AS chances"
            ),
        )
    )
    first_month = F.first(F.struct("hits", "chances")).over(
        Window.partitionBy("model_name").orderBy("month_start")
    )
    return monthly_stats.withColumn("baseline", first_month).selectExpr(
        "* EXCEPT (hits, chances, baseline)",
        "hits / chances AS f1",
        "baseline.hits / baseline.chances AS baseline_f1",
        f"100BD * hits * baseline.chances < {100 - max_drop_pct}BD * baseline.hits * chances AS retrain",
    )


def early_warnings(
    score_log: DataFrame, cancellations: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count scored and flagged churners and non-churners per model, with the lead time from first warning to churn.

    Only scores logged before the customer's first cancellation count. A score at or above ``threshold`` is a warning.
    """
    churners = (
        cancellations.dropna(subset=KEY)
        .groupBy(KEY)
        .agg(F.min("churned_at").alias("left_at"))
    )
    warned_at = F.min(F.when(F.col("score") >= threshold, F.col("logged_at")))
    customers = truncate_lineage(
        filter_valid_scores(score_log)
        .groupBy(KEY, "model_name")
        .agg(F.min("logged_at").alias("seen_at"), warned_at.alias("warned_at"))
        .join(churners, KEY, "left")
        .filter("left_at IS NULL OR seen_at < left_at")
        .selectExpr(
            "model_name",
            "left_at IS NOT NULL AS has_left",
            "left_at IS NULL AND warned_at IS NOT NULL AS false_alarm",
            "if(warned_at < left_at, (unix_micros(left_at) - unix_micros(warned_at)) / 86400e6, NULL) AS lead_days",
        )
    )
    counts = customers.groupBy("model_name").agg(
        F.expr("count_if(has_left) AS leavers"),
        F.expr("count_if(NOT has_left) AS stayers"),
        F.expr("count(lead_days) AS warned_leavers"),
        F.expr("count_if(false_alarm) AS warned_stayers"),
    )
    return counts.join(
        describe(customers, ["model_name"], "lead_days"), "model_name", "left"
    ).selectExpr(
        *counts.columns,
        f"{churners.count()} - leavers AS unscored_leavers",
        "try_divide(warned_leavers, leavers) AS recall",
        "try_divide(warned_leavers, warned_leavers + warned_stayers) AS precision",
        "mean AS mean_lead_days",
        "median AS median_lead_days",
    )


def error_rates_by_group(
    scored: DataFrame,
    customers: DataFrame,
    dimensions: Sequence[str] = AUDIT_DIMENSIONS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the flagged, false positive and false negative rates per model and customer group.

    ``impact_ratio`` is the group's flagged rate divided by the model's overall rate. Rows are aggregated per customer
    before the join, so customers with many rows do not skew it.
    """
    group_counts = truncate_lineage(
        confusion(scored, [KEY, "model_name"], threshold, inclusive=True)
        .join(customers.select(KEY, *dimensions), KEY)
        .selectExpr("model_name", *CONFUSION_COLUMNS, stack_dimensions(dimensions))
        .groupBy("model_name", "dimension", "category")
        .agg(*(F.sum(name).alias(name) for name in CONFUSION_COLUMNS))
    )
    overall = group_counts.groupBy("model_name").agg(
        F.expr("sum(tp + fp) / sum(tp + fp + fn + tn) AS overall_rate")
    )
    return lookup_join(group_counts, overall, "model_name", "category").selectExpr(
        "model_name",
        "dimension",
        "category",
        "tp + fp + fn + tn AS n_rows",
        "tp + fn AS churners",
        "(tp + fp) / n_rows AS flagged_rate",
        "try_divide(fp, fp + tn) AS false_positive_rate",
        "try_divide(fn, tp + fn) AS false_negative_rate",
        "try_divide(flagged_rate, overall_rate) AS impact_ratio",
    )
