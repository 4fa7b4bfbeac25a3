"""Queries for evaluating and calibrating candidate models using their holdout predictions."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.isotonic import apply_isotonic, fit_isotonic
from holdfast.models.sigmoid import apply_sigmoid, fit_sigmoid
from holdfast.operators import metrics, monitoring, reliability
from holdfast.plans.inputs import MODEL, MODEL_AND_SPLIT, load_holdout_scores
from holdfast.runtime import new_scratch_path
from holdfast.schema import KEY
from holdfast.sources.tables import publish, read_subscribers


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix and eight evaluation metrics for each model and split."""
    return metrics.evaluate(load_holdout_scores(spark, data_dir), MODEL_AND_SPLIT)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by validation F1 and report the best model's test F1."""
    return metrics.build_leaderboard(load_holdout_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ROC curve points for each model and split."""
    return metrics.roc_curve(
        metrics.curve_points(load_holdout_scores(spark, data_dir), MODEL_AND_SPLIT)
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all precision-recall curve points for each model and split."""
    return metrics.pr_curve(
        metrics.curve_points(load_holdout_scores(spark, data_dir), MODEL_AND_SPLIT)
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC within 0.001 and average precision within 0.005, without sorting the scores."""
    return metrics.approx_ranking_metrics(
        load_holdout_scores(spark, data_dir), MODEL_AND_SPLIT
    )


def example_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a high-risk churner, a low-risk non-churner and a borderline customer for each model and split."""
    return metrics.example_customers(
        load_holdout_scores(spark, data_dir), MODEL_AND_SPLIT
    )


def error_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each model's contact and error rates by gender, age group, contract and internet service."""
    return monitoring.error_rates_by_group(
        load_holdout_scores(spark, data_dir, "test"), read_subscribers(spark, data_dir)
    )


def calibration_curve(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compare mean score with observed churn rate in each score bin."""
    return reliability.calibration_curve(
        load_holdout_scores(spark, data_dir), MODEL_AND_SPLIT, bins
    )


def calibration_assessment(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Assess whether each model's scores are well-calibrated probabilities."""
    return reliability.assess_calibration(
        load_holdout_scores(spark, data_dir), MODEL_AND_SPLIT, bins
    )


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Return score density histograms for churners and non-churners."""
    return reliability.score_histogram(
        load_holdout_scores(spark, data_dir), MODEL_AND_SPLIT, bins
    )


def _distinct_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load_holdout_scores(spark, data_dir, "test")
        .select(*MODEL, KEY, "score")
        .distinct()
    )


def calibrate_sigmoid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a sigmoid calibration curve on each model's validation split, save it and apply it to the test scores."""
    curves = fit_sigmoid(load_holdout_scores(spark, data_dir, "val"), MODEL)
    published_tables = publish(
        output or new_scratch_path(spark, "sigmoid"), curves=curves
    )
    return apply_sigmoid(
        _distinct_test_scores(spark, data_dir), published_tables["curves"], MODEL
    )


def calibrate_isotonic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an isotonic calibration curve on each model's validation split, save it and apply it to the test scores."""
    curves = fit_isotonic(load_holdout_scores(spark, data_dir, "val"), MODEL)
    published_tables = publish(
        output or new_scratch_path(spark, "isotonic"), curves=curves
    )
    return apply_isotonic(
        _distinct_test_scores(spark, data_dir), published_tables["curves"], MODEL
    )


def calibration_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's test calibration metrics before and after sigmoid calibration."""
    curves = fit_sigmoid(load_holdout_scores(spark, data_dir, "val"), MODEL)
    return reliability.compare_calibration(
        apply_sigmoid(load_holdout_scores(spark, data_dir, "test"), curves, MODEL),
        MODEL,
    )
