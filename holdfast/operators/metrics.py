"""Exact classification metrics and curves for any number of models at once.

Every operator takes a scored table, with a ``score`` and the true label in ``churned``, and the grouping columns
``by`` that identify the model, split or cohort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.literals import sql_double
from holdfast.functions.numbers import round_fraction
from holdfast.functions.scores import DEFAULT_THRESHOLD
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import running_counts
from holdfast.runtime import truncate_lineage
from holdfast.schema import KEY, SPLIT

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRICS = (
    "accuracy",
    "precision",
    "recall",
    "f1",
    "f1_macro",
    "roc_auc",
    "pr_auc",
    "log_loss",
)

# Numerator and denominator of each metric that is a ratio of counts.
_RATIO_METRICS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
    "f1_stayers": ("2 * tn", "2 * tn + fp + fn"),
    "roc_auc": (
        "twice_ordered_pairs",
        "CAST(2 * (tp + fn) AS decimal(38, 0)) * (fp + tn)",
    ),
}
_PROBABILITY_EPSILON = 1e-15
_REPORT_DECIMALS = 4


def filter_evaluable_scores(df: DataFrame) -> DataFrame:
    """Return the rows with a score in [0, 1] and a binary label."""
    return df.filter("score BETWEEN 0 AND 1 AND churned IN (0, 1)")


def rate(metric: str) -> str:
    """Return the SQL expression for a confusion matrix metric. A zero denominator gives 0."""
    numerator, denominator = _RATIO_METRICS[metric]
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def confusion(
    scored: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
    *,
    inclusive: bool = False,
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn``, predicting churn if ``score > threshold`` (``>=`` if ``inclusive``)."""
    positive = f"score {'>=' if inclusive else '>'} {sql_double(threshold)}"
    return scored.groupBy(*by).agg(
        F.expr(f"count_if(churned = 1 AND {positive}) AS tp"),
        F.expr(f"count_if(churned = 0 AND {positive}) AS fp"),
        F.expr(f"count_if(churned = 1 AND NOT {positive}) AS fn"),
        F.expr(f"count_if(churned = 0 AND NOT {positive}) AS tn"),
    )


def _cumulative_counts_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return class counts per distinct score, with cumulative counts at or above that score and group totals."""
    counts = {
        "churners": F.expr("sum(churned)"),
        "stayers": F.expr("sum(1 - churned)"),
        "points": F.lit(1),
    }
    return running_counts(scored, by, "score", counts, descending=True)


def _aggregate_metric_totals(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    positive = f"score > {DEFAULT_THRESHOLD}D"
    epsilon = sql_double(_PROBABILITY_EPSILON)
    sum_terms = {
        "tp": f"if({positive}, churners, 0)",
        "fp": f"if({positive}, stayers, 0)",
        "fn": f"if({positive}, 0, churners)",
        "tn": f"if({positive}, 0, stayers)",
        "twice_ordered_pairs": "CAST(stayers AS decimal(38, 0)) * (2 * running_churners - churners)",
        "precision_sum": "churners * (running_churners / (running_churners + running_stayers))",
        "loss": f"-churners * ln(greatest(score, {epsilon})) - stayers * ln(greatest(1 - score, {epsilon}))",
    }
    totals = [F.expr(f"sum({term}) AS {name}") for name, term in sum_terms.items()]
    return _cumulative_counts_by_score(scored, by).groupBy(*by).agg(*totals)


def evaluate(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix and all ``METRICS``. ``pr_auc`` is non-interpolated average precision."""
    auc_numerator, auc_denominator = _RATIO_METRICS["roc_auc"]
    return _aggregate_metric_totals(scored, by).selectExpr(
        *by,
        "tp + fp + fn + tn AS n_rows",
        *CONFUSION_COLUMNS,
        *(
            f"{rate(metric)} AS {metric}"
            for metric in ("accuracy", "precision", "recall", "f1")
        ),
        f"({rate('f1')} + {rate('f1_stayers')}) / 2 AS f1_macro",
        f"try_divide(double({auc_numerator}), double({auc_denominator})) AS roc_auc",
        "try_divide(precision_sum, tp + fn) AS pr_auc",
        "loss / (tp + fp + fn + tn) AS log_loss",
    )


def curve_points(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every operating point, numbered by descending threshold. Point 0 has no positive predictions."""
    point = "struct(running_points AS point_no, score AS threshold, running_churners AS tp, running_stayers AS fp)"
    origin = "struct(0L AS point_no, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    points_sql = (
        f"inline(if(running_points = 1, array({origin}, {point}), array({point})))"
    )
    return (
        _cumulative_counts_by_score(scored, by)
        .selectExpr(*by, points_sql, "total_churners", "total_stayers")
        .selectExpr(
            "* EXCEPT (total_churners, total_stayers)",
            "try_divide(fp, total_stayers) AS fpr",
            "coalesce(try_divide(tp, tp + fp), 1D) AS precision",
            "try_divide(tp, total_churners) AS recall",
        )
    )


def roc_curve(points: DataFrame) -> DataFrame:
    """Return the false and true positive rates from :func:`curve_points`."""
    return points.drop("precision").withColumnRenamed("recall", "tpr")


def pr_curve(points: DataFrame) -> DataFrame:
    """Return the precision and recall from :func:`curve_points`."""
    return points.drop("fpr")


def round_metric(metric: str) -> Column:
    """Round a ratio metric half-to-even to four decimals, as it is displayed and compared in reports."""
    numerator, denominator = _RATIO_METRICS[metric]
    rounded = round_fraction(F.expr(numerator), F.expr(denominator), _REPORT_DECIMALS)
    return rounded if metric == "roc_auc" else F.coalesce(rounded, F.lit(0.0))


def build_leaderboard(scored: DataFrame, model_col: str = "model_name") -> DataFrame:
    """Rank models by rounded validation F1. Test F1 is reported only for the best model."""
    metrics = ("accuracy", "precision", "recall", "f1", "roc_auc")
    validation = _aggregate_metric_totals(
        scored.filter(F.col(SPLIT) == "val"), [model_col]
    )
    test = confusion(scored.filter(F.col(SPLIT) == "test"), [model_col])
    return (
        validation.select(
            model_col, *(round_metric(metric).alias(metric) for metric in metrics)
        )
        .join(
            test.select(model_col, round_metric("f1").alias("test_f1")),
            model_col,
            "left",
        )
        .withColumn(
            "place", F.row_number().over(Window.orderBy(F.desc("f1"), model_col))
        )
        .selectExpr(
            model_col,
            "place",
            *metrics,
            "place = 1 AS is_winner",
            "if(place = 1, test_f1, NULL) AS test_f1",
        )
    )


def approx_ranking_metrics(
    scored: DataFrame,
    by: Sequence[str],
    roc_error: float = 0.001,
    pr_error: float = 0.005,
    bins: int = 2**14,
) -> DataFrame:
    """Estimate ROC AUC and average precision within the given tolerances, in one scan and without sorting scores.

    Binning loses only the order of the scores within each bin, which bounds the error. Groups whose scores are
    too tightly clustered to meet the tolerances fall back to exact evaluation.
    """
    binned = scored.groupBy(*by, F.floor(F.col("score") * bins).alias("bin")).agg(
        F.expr("double(sum(churned)) AS p"),
        F.expr("double(sum(1 - churned)) AS n"),
        F.expr("min(score) = max(score) AS tied"),
    )
    bin_window = Window.partitionBy(*by).orderBy(F.desc("bin"))
    cumulative = binned.withColumns(
        {"tp": F.sum("p").over(bin_window), "fp": F.sum("n").over(bin_window)}
    )
    bounds = cumulative.groupBy(*by).agg(
        F.expr("bigint(sum(p + n)) AS n_rows"),
        F.expr("bigint(sum(p)) AS churners"),
        F.expr(
            "try_divide(sum(n * (tp - p / 2)), sum(p) * sum(n)) AS roc_auc_estimate"
        ),
        F.expr("try_divide(sum(if(tied, 0, n * p / 2)), sum(p) * sum(n)) AS roc_slack"),
        F.expr(
            "try_divide(sum(p * if(tied, tp / (tp + fp), (tp - p + 1) / (tp - p + 1 + fp))), sum(p)) AS pr_low"
        ),
        F.expr(
            "try_divide(sum(p * try_divide(tp, tp + fp - if(tied, 0, n))), sum(p)) AS pr_high"
        ),
    )
    needs_exact = f"coalesce(roc_slack > {roc_error} OR pr_high - pr_low > 2 * {pr_error}, false) AS loose"
    columns = (*by, "n_rows", "churners", "roc_auc_estimate")
    estimates = truncate_lineage(
        bounds.selectExpr(
            *columns, "(pr_low + pr_high) / 2 AS pr_auc_estimate", needs_exact
        )
    )
    fallback_groups = estimates.filter("loose").select(F.struct(*by).alias("_group"))
    if not (n_fallback := fallback_groups.count()):
        return estimates.drop("loose")
    keyed = scored.withColumn("_group", F.struct(*by))
    exact = evaluate(
        lookup_join(
            keyed,
            fallback_groups,
            "_group",
            F.struct(*scored.columns),
            "semi",
            n_fallback,
        ),
        by,
    )
    within_tolerance = estimates.filter("NOT loose").drop("loose")
    return within_tolerance.union(
        exact.selectExpr(*by, "n_rows", "tp + fn", "roc_auc", "pr_auc")
    )


def example_customers(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select an example high-risk churner, low-risk non-churner and borderline customer, each by smallest ID."""
    cases = {
        "high_risk": "score > 0.8D AND churned = 1",
        "low_risk": "score < 0.2D AND churned = 0",
        "borderline": "score > 0.4D AND score < 0.6D",
    }
    return scored.groupBy(*by).agg(
        *(
            F.expr(f"min(if({cond}, {KEY}, NULL)) AS {name}")
            for name, cond in cases.items()
        )
    )
