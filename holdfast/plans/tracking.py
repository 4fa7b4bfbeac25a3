"""Reports on training runs, hyperparameter searches and production models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.explain.consensus import consensus, logged_importances
from holdfast.operators import experiments, monitoring
from holdfast.plans.inputs import load_cleaned_subscribers
from holdfast.runtime import truncate_lineage, new_scratch_path
from holdfast.sources.tables import publish, read_table


def best_run(
    spark: SparkSession, data_dir: str, experiment: str | None = None
) -> DataFrame:
    """Find the best run for each metric in every experiment, or only in ``experiment`` if given."""
    runs_df = read_table(spark, data_dir, "experiment_runs")
    return (
        experiments.best_runs(runs_df)
        if experiment is None
        else experiments.best_runs_for_experiment(runs_df, experiment)
    )


def tuning_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise each hyperparameter search and write the history of its valid trials."""
    trials_df = read_table(spark, data_dir, "tuning_trials")
    publish(
        output or new_scratch_path(spark, "tuning"),
        history=experiments.tuning_history(trials_df),
    )
    return experiments.tuning_report(trials_df)


def consensus_features(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each run's top features by average rank across importance methods."""
    importances_df = logged_importances(read_table(spark, data_dir, "experiment_runs"))
    return consensus(importances_df, ["run_id"]).filter(F.col("place") <= top)


def weekly_score_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    psi_limit: float = monitoring.PSI_LIMIT,
) -> DataFrame:
    """Measure each model's weekly score drift from its first week and write alerts where PSI exceeds ``psi_limit``."""
    drift_df = truncate_lineage(
        monitoring.weekly_drift(read_table(spark, data_dir, "score_log"))
    )
    publish(
        output or new_scratch_path(spark, "drift"),
        alerts=monitoring.drift_alerts(drift_df, psi_limit),
    )
    return drift_df


def approx_weekly_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count and score percentiles for each model and week."""
    return monitoring.approx_weekly_profile(read_table(spark, data_dir, "score_log"))


def monthly_performance_check(
    spark: SparkSession, data_dir: str, max_drop_pct: int = 5
) -> DataFrame:
    """Compare predicted with actual churn each month, and flag the models whose F1 has dropped."""
    score_log_df = read_table(spark, data_dir, "score_log")
    return monitoring.monthly_performance(
        score_log_df, load_cleaned_subscribers(spark, data_dir), max_drop_pct
    )
