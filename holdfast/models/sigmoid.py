"""Sigmoid recalibration of scores (Platt 1999), fitted for all groups of a scored table at once."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import join_group_values
from holdfast.runtime import truncate_lineage

_SUMMARY_BINS = 512
_MAX_STEPS = 200
_RIDGE = 1e-12
_LOSS_SLACK = 1 + 1e-12

# Newton's method converges quadratically, so the error after a final step this small is about the step squared.
_STEP_TOLERANCE = 1e-4


def _fit_histogram(bins: np.ndarray) -> np.ndarray:
    """Fit a sigmoid to (score, target, weight) rows by Newton's method, halving any step that increases the loss."""
    x, target, weight = bins.T
    design = np.c_[x, np.ones(len(x))]
    params = np.zeros(2)
    step = np.zeros(2)
    best_loss = np.inf
    for _ in range(_MAX_STEPS):
        z = design @ (params - step)
        loss = weight @ (np.logaddexp(0, z) - target * z)
        p = np.exp(-np.logaddexp(0, -z))
        if loss > best_loss * _LOSS_SLACK:
            step /= 2
            continue
        params, best_loss = params - step, loss
        hessian = design.T * (weight * p * (1 - p)) @ design + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weight * (p - target)))
        if np.abs(step).max() < _STEP_TOLERANCE:
            break
    return params - step


def _fit_histograms(histograms: pa.Array) -> pa.Array:
    fitted_params = [
        _fit_histogram(bins.values.flatten().to_numpy().reshape(-1, 3))
        for bins in histograms
    ]
    return pa.array(fitted_params, pa.list_(pa.float64()))


def _newton_step(
    scored: DataFrame, state: DataFrame, by: Sequence[str], n_groups: int
) -> DataFrame:
    """Run one iteration of :func:`_fit_histogram` for every group, over all rows. The logit is ``a * x + b``."""
    terms = {
        "loss": "greatest(z, 0) + log1p(exp(-abs(z))) - target * z",
        "gradient_a": "(p - target) * x",
        "gradient_b": "p - target",
        "aa": "p * (1 - p) * x * x",
        "ab": "p * (1 - p) * x",
        "bb": "p * (1 - p)",
    }
    determinant = f"((aa + {_RIDGE}) * (bb + {_RIDGE}) - ab * ab)"
    return (
        join_group_values(
            scored.select(*by, "score", "churned"), state, by, size=n_groups
        )
        .selectExpr(
            "*",
            f"{_rescaled_score_sql('score')} AS x",
            f"{_smoothed_target_sql('churned')} AS target",
            "(a - step_a) * x + (b - step_b) AS z",
            "1 / (1 + exp(-z)) AS p",
        )
        .groupBy(*state.columns)
        .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()))
        .withColumn("better", F.col("loss") <= F.col("least_loss") * _LOSS_SLACK)
        .selectExpr(
            *(*by, "churners", "stayers", "lowest", "span"),
            "if(better, a - step_a, a) AS a",
            "if(better, b - step_b, b) AS b",
            f"if(better, ((bb + {_RIDGE}) * gradient_a - ab * gradient_b) / {determinant}, step_a / 2) AS step_a",
            f"if(better, ((aa + {_RIDGE}) * gradient_b - ab * gradient_a) / {determinant}, step_b / 2) AS step_b",
            "if(better, loss, least_loss) AS least_loss",
        )
    )


def _rescaled_score_sql(score_col: str) -> str:
    """Return SQL that min-max scales scores to [0, 1] within each group, to keep the Hessian well-conditioned."""
    return f"coalesce(try_divide({score_col} - lowest, span), 0D)"


def _smoothed_target_sql(label_col: str) -> str:
    """Return SQL that smooths labels towards 0.5, so that the optimum is finite even if the classes are separable."""
    return f"if({label_col} = 1, (churners + 1) / (churners + 2), 1 / (stayers + 2))"


def _summarise(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with its class counts, score range and per-class score histogram."""
    return (
        scored.groupBy(*by, "churned", F.floor(F.col("score") * _SUMMARY_BINS))
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS n",
                    "avg(score) AS mean",
                    "min(score) AS low",
                    "max(score) AS high",
                ),
            )
        )
        .groupBy(*by)
        .agg(
            F.expr("sum(n * churned) AS churners"),
            F.expr("sum(n * (1 - churned)) AS stayers"),
            F.expr("min(low) AS lowest"),
            F.expr("max(high) - min(low) AS span"),
            F.expr("sort_array(collect_list((mean, churned, n))) AS bins"),
        )
        .filter("lowest IS NOT NULL")
    )


def fit_sigmoid(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with the ``slope`` and ``intercept`` that minimise cross-entropy on smoothed labels.

    The parameters are initialised from a small histogram of each group, then refined by Newton steps over all rows,
    which usually takes a single pass. They are never collected to the driver, so any number of groups is supported.
    """
    histogram = F.expr(
        f"transform(bins, bin -> array({_rescaled_score_sql('bin.mean')}, {_smoothed_target_sql('bin.churned')}, bin.n))"
    )
    initial_fit = _summarise(scored, by).withColumn(
        "curve", F.arrow_udf(_fit_histograms, "array<double>")(histogram)
    )
    init_exprs = (
        "curve[0] AS a",
        "curve[1] AS b",
        "0D AS step_a",
        "0D AS step_b",
        "double('inf') AS least_loss",
    )
    state = truncate_lineage(
        initial_fit.selectExpr("* EXCEPT (bins, curve)", *init_exprs)
    )
    n_groups = state.count()
    for _ in range(_MAX_STEPS):
        state = truncate_lineage(_newton_step(scored, state, by, n_groups))
        if state.filter(
            f"greatest(abs(step_a), abs(step_b)) >= {_STEP_TOLERANCE}"
        ).isEmpty():
            slope = "coalesce(try_divide(a - step_a, span), 0D) AS slope"
            return state.selectExpr(
                *by, slope, "b - step_b - slope * lowest AS intercept"
            )
    raise ArithmeticError("Sigmoid calibration did not converge")


def apply_sigmoid_calibration(rows: DataFrame) -> DataFrame:
    """Replace ``slope`` and ``intercept`` with ``calibrated``, the fitted sigmoid evaluated at each row's score."""
    return rows.selectExpr(
        "* EXCEPT (slope, intercept)",
        "1 / (1 + exp(-(slope * score + intercept))) AS calibrated",
    )


def apply_sigmoid(
    rows: DataFrame, curves: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Append a ``calibrated`` column. Rows whose group has no fitted curve are dropped."""
    return apply_sigmoid_calibration(
        join_group_values(rows, curves, by, size=curves.count())
    )
