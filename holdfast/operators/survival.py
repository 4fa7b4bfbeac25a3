"""Kaplan-Meier retention curves by contract and tenure month, and the resulting customer lifetime values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.joins import join_group_values
from holdfast.operators.ordering import running_counts
from holdfast.runtime import truncate_lineage
from holdfast.schema import KEY, LABEL

_YEAR = 12


def life_table(cleaned_df: DataFrame) -> DataFrame:
    """Return the at-risk count, churn count and hazard rate for each observed contract and tenure."""
    by_month = cleaned_df.filter("tenure >= 0").groupBy("contract", "tenure")
    monthly_counts = truncate_lineage(
        by_month.agg(F.count("*").alias("n"), F.sum(LABEL).alias("leavers"))
    )
    sum_exprs = {"n": F.sum("n"), "leavers": F.sum("leavers")}
    totals = running_counts(
        monthly_counts, ["contract"], "tenure", sum_exprs, descending=True
    )
    return totals.selectExpr(
        "contract",
        "tenure",
        "running_n AS at_risk",
        "leavers",
        "leavers / at_risk AS hazard",
    )


def retention_curves(life_table_df: DataFrame) -> DataFrame:
    """Add ``retained`` to a :func:`life_table`: the probability of surviving beyond each tenure, per contract."""
    # The window partitions are small because the life table has one row per contract and month.
    tenure_window = Window.partitionBy("contract").orderBy("tenure")
    return life_table_df.withColumn(
        "retained", F.product(1 - F.col("hazard")).over(tenure_window)
    )


def _project_survival(life_table_df: DataFrame, horizon: int) -> DataFrame:
    """Explode each month's hazard to the preceding tenures, then accumulate survival probabilities per tenure."""
    exploded_df = life_table_df.selectExpr(
        "*", f"explode(sequence(0, {max(horizon, _YEAR)})) AS ahead"
    )
    survival_expr = f"""aggregate(sequence(1, {max(horizon, _YEAR)}), array(1D), (chances, month) ->
        array_append(chances, element_at(chances, -1) * (1 - coalesce(hazards[month], 0))))"""
    return (
        exploded_df.groupBy("contract", F.expr("tenure - ahead AS tenure"))
        .agg(F.expr("map_from_entries(collect_list((ahead, hazard))) AS hazards"))
        .filter("map_contains_key(hazards, 0)")
        .withColumn("staying", F.expr(survival_expr))
        .selectExpr(
            "contract",
            "tenure",
            f"staying[{_YEAR}] AS stay_12_months",
            f"aggregate(slice(staying, 2, {horizon}), 0D, (total, chance) -> total + chance) AS expected_months",
        )
    )


def lifetime_values(
    cleaned_df: DataFrame, life_table_df: DataFrame, horizon: int = 36
) -> DataFrame:
    """Return each active customer's 12-month survival probability and expected months and revenue over ``horizon``."""
    if horizon < 0:
        raise ValueError("The horizon cannot be negative")
    active_df = cleaned_df.filter(f"tenure >= 0 AND {LABEL} = 0").select(
        KEY, "contract", "tenure", "monthly_charges"
    )
    return join_group_values(
        active_df, _project_survival(life_table_df, horizon), ["contract", "tenure"]
    ).selectExpr(
        "* EXCEPT (monthly_charges)",
        "monthly_charges * expected_months AS lifetime_value",
    )
