"""Probability calibration diagnostics. Inputs are scored DataFrames, as for the metrics operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.scores import score_bin
from holdfast.operators.joins import join_group_values

# Probabilities are considered well calibrated if the expected calibration error is below this threshold.
ECE_LIMIT = 0.05


def _aggregate_score_bins(
    scored_df: DataFrame, group_cols: Sequence[str], bins: int
) -> DataFrame:
    return scored_df.groupBy(*group_cols, score_bin("score", bins).alias("bin_no")).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(score) AS mean"),
        F.expr("avg(churned) AS rate"),
        F.expr("sum((score - churned) * (score - churned)) AS squared_error"),
        F.expr("var_pop(score) AS variance"),
        F.expr("min(score) AS lowest"),
        F.expr("max(score) AS highest"),
    )


def calibration_curve(
    scored_df: DataFrame, group_cols: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Return the mean score and observed churn rate for each non-empty score bin."""
    bin_stats = _aggregate_score_bins(scored_df, group_cols, bins)
    return bin_stats.selectExpr(
        *group_cols, "bin_no", "n AS n_rows", "mean AS mean_score", "rate AS churn_rate"
    )


def assess_calibration(
    scored_df: DataFrame, group_cols: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the Brier score, expected calibration error (``ece``) and score statistics in a single scan."""
    ece = "sum(n * abs(rate - mean)) / sum(n)"
    variance = (
        "sum(n * (variance + mean * mean)) / sum(n) - pow(sum(n * mean) / sum(n), 2)"
    )
    agg_exprs = (
        "sum(n) AS n_rows",
        "sum(squared_error) / sum(n) AS brier",
        f"{ece} AS ece",
        f"{ece} < {ECE_LIMIT}D AS well_calibrated",
        "sum(n * mean) / sum(n) AS mean_score",
        f"if(min(lowest) = max(highest), 0D, sqrt(greatest({variance}, 0D))) AS std_score",
        "min(lowest) AS min_score",
        "max(highest) AS max_score",
    )
    return (
        _aggregate_score_bins(scored_df, group_cols, bins)
        .groupBy(*group_cols)
        .agg(*map(F.expr, agg_exprs))
    )


def compare_calibration(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    before_col: str = "score",
    after_col: str = "calibrated",
) -> DataFrame:
    """Compute the Brier score and calibration error of two score columns, and the reduction from first to second."""
    unpivoted_df = df.selectExpr(
        *group_cols,
        "churned",
        f"posexplode(array({before_col}, {after_col})) AS (stage, score)",
    )
    agg_exprs = []
    for metric in ("brier", "ece"):
        before, after = (
            f"max(if(stage = {stage}, {metric}, NULL))" for stage in (0, 1)
        )
        agg_exprs += [f"{before} AS {metric}_before", f"{after} AS {metric}_after"]
        agg_exprs += [f"{before} - {after} AS {metric}_reduction"]
    return (
        assess_calibration(unpivoted_df, [*group_cols, "stage"])
        .groupBy(*group_cols)
        .agg(F.expr("max(n_rows) AS n_rows"), *map(F.expr, agg_exprs))
        .withColumn("calibration_needed", F.col("ece_before") > ECE_LIMIT)
    )


def score_histogram(
    scored_df: DataFrame, group_cols: Sequence[str] = (), bins: int = 30
) -> DataFrame:
    """Compute each class's score density in equal-width bins over its own score range, including empty bins."""
    keys = [*group_cols, "churned"]
    padding = "if(min(score) = max(score), 0.5D, 0D)"
    bounds = (f"min(score) - {padding} AS lo", f"max(score) + {padding} AS hi")
    scores_with_bounds = join_group_values(
        scored_df.select(*keys, "score"),
        scored_df.groupBy(*keys).agg(*map(F.expr, bounds)),
        keys,
    )
    bin_no = F.expr(
        f"int(least({bins - 1}, floor({bins} * (score - lo) / (hi - lo)))) AS bin_no"
    )
    return (
        scores_with_bounds.groupBy(*keys, "lo", "hi", bin_no)
        .count()
        .groupBy(*keys, "lo", "hi")
        .agg(
            F.expr("map_from_entries(collect_list((bin_no, count))) AS counts"),
            F.expr("sum(count) AS size"),
        )
        .selectExpr(
            "*",
            f"(hi - lo) / {bins} AS width",
            f"explode(sequence(0, {bins - 1})) AS bin_no",
        )
        .selectExpr(
            *keys,
            "bin_no",
            "lo + bin_no * width AS bin_from",
            "bin_from + width AS bin_to",
            "coalesce(counts[bin_no], 0) AS n_rows",
            "n_rows / (size * width) AS density",
        )
    )
