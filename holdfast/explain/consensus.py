"""Aggregate feature importance measures with different scales into a consensus ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import is_finite

METHODS = (
    "coefficients",
    "forest",
    "boosted_trees",
    "leaf_limited_trees",
    "permutation",
    "shapley",
)


def logged_importances(runs: DataFrame, methods: Sequence[str] = METHODS) -> DataFrame:
    """Explode each run's ``importances`` array, keeping the first valid entry per method and feature.

    Runs are repartitioned by ``run_id`` before the explode, and every later step groups within a run, so only one
    shuffle is needed.
    """
    entries = runs.select("run_id", "importances").repartition("run_id")
    entries = entries.selectExpr(
        "run_id", "posexplode(importances) AS (position, entry)"
    )
    return (
        entries.select("run_id", "position", "entry.*")
        .filter(
            F.col("feature").isNotNull()
            & is_finite(F.col("importance"))
            & F.col("method_name").isin(*methods)
        )
        .groupBy("run_id", "method_name", "feature")
        .agg(F.min_by("importance", "position").alias("importance"))
    )


def consensus(
    importances: DataFrame, by: Sequence[str] = (), methods: Sequence[str] = METHODS
) -> DataFrame:
    """Compute each feature's ``place`` by mean rank, from rows of ``method_name``, ``feature`` and ``importance``.

    Tied features share their average rank. Each method also gets a column of importances normalized to a maximum
    of 1. Methods with no positive importance are uninformative and are excluded.
    """
    method_window = Window.partitionBy(*by, "method_name")
    rank_window = method_window.orderBy(F.desc("importance"))
    ranked = importances.withColumns(
        {
            "peak": F.max("importance").over(rank_window),
            "rank": (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2,
        }
    )
    normalized = [
        F.expr(f"max(if(method_name = '{name}', importance / peak, NULL)) AS {name}")
        for name in methods
    ]
    consensus_rank = F.row_number().over(
        Window.partitionBy(*by).orderBy("avg_rank", "feature")
    )
    return (
        ranked.filter("peak > 0")
        .groupBy(*by, "feature")
        .agg(F.avg("rank").alias("avg_rank"), *normalized)
        .select(*by, consensus_rank.alias("place"), "feature", "avg_rank", *methods)
    )


def consensus_summary(
    comparison: DataFrame, methods: Sequence[str] = METHODS, top_n: int = 5
) -> DataFrame:
    """Summarize a single :func:`consensus` ranking in one row: top features, best feature and methods compared."""
    used_methods_sql = ", ".join(
        f"if(count({name}) > 0, '{name}', NULL)" for name in methods
    )
    return comparison.selectExpr(
        f"sort_array(collect_list(if(place <= {top_n}, (place, feature), NULL))).feature AS top_features",
        "min_by(feature, place) AS best_feature",
        f"array_compact(array({used_methods_sql})) AS methods_compared",
    )
