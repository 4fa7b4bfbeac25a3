"""Reports on training runs and hyperparameter searches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import is_finite

_LOWER_IS_BETTER = ("log_loss",)


def best_runs(runs_df: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Return each experiment's best run for each field of the ``metrics`` struct, breaking ties by latest start."""
    metric_names = metrics or runs_df.schema["metrics"].dataType.names
    stack_args = ", ".join(f"'{name}', metrics.{name}" for name in metric_names)
    unpivoted_df = runs_df.selectExpr(
        "*", f"stack({len(metric_names)}, {stack_args}) AS (metric, metric_value)"
    )
    value = F.col("metric_value")
    sort_key = F.when(F.col("metric").isin(*_LOWER_IS_BETTER), value).otherwise(-value)
    candidate = F.struct(
        sort_key,
        -F.unix_micros("started_at"),
        "run_id",
        "metric_value",
        "model_type",
        "params",
    )
    return (
        unpivoted_df.filter(is_finite(value))
        .groupBy("experiment", "metric")
        .agg(F.min(candidate).alias("best"), F.count("*").alias("runs_compared"))
        .selectExpr(
            "experiment",
            "metric",
            "best.run_id",
            "best.metric_value",
            "coalesce(best.model_type, 'unknown') AS model_type",
            "best.params",
            "runs_compared",
        )
    )


def best_runs_for_experiment(
    runs_df: DataFrame, experiment: str, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Return :func:`best_runs` for one experiment, raising ``LookupError`` if it has no runs."""
    experiment_runs_df = runs_df.filter(F.col("experiment") == experiment)
    if experiment_runs_df.isEmpty():
        raise LookupError(f"Experiment {experiment!r} has no runs")
    return best_runs(experiment_runs_df, metrics)


def _is_usable_trial() -> Column:
    return (F.col("trial_state") == "COMPLETE") & is_finite(F.col("objective"))


def tuning_history(trials_df: DataFrame) -> DataFrame:
    """Return the trial number and objective value of every completed trial with a finite objective."""
    return trials_df.filter(_is_usable_trial()).select(
        "study_id", "trial_id", "trial_number", "objective"
    )


def tuning_report(trials_df: DataFrame) -> DataFrame:
    """Return each study's trial counts and best usable trial, breaking ties by lowest trial number."""
    candidate = F.struct(
        -F.col("objective"), "trial_number", "trial_id", "objective", "params"
    )
    return (
        trials_df.groupBy("study_id")
        .agg(
            F.count("*").alias("n_trials"),
            F.count_if(_is_usable_trial()).alias("n_usable"),
            F.min(F.when(_is_usable_trial(), candidate)).alias("best"),
        )
        .selectExpr(
            "* EXCEPT (best)",
            "best.trial_number AS best_trial_number",
            "best.objective AS best_value",
            "best.params AS best_params",
        )
    )
