"""What-if analysis: rescore every customer after an account change, using any scorer and without a shuffle."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import explode_literals
from holdfast.functions.scores import Scorer, segment
from holdfast.schema import MONTH_TO_MONTH, ONE_YEAR, TWO_YEAR

type Changes = Mapping[str, tuple[str, object]]

# Each scenario overwrites one column with one value.
SCENARIOS = {
    "month_to_month": ("contract", MONTH_TO_MONTH),
    "one_year": ("contract", ONE_YEAR),
    "two_year": ("contract", TWO_YEAR),
    "add_support": ("tech_support", "Yes"),
    "add_security": ("online_security", "Yes"),
    "auto_card": ("payment_method", "Credit card (automatic)"),
    "auto_bank": ("payment_method", "Bank transfer (automatic)"),
}
# The scenarios that can be offered, in order of preference.
OFFERS = {
    name: SCENARIOS[name]
    for name in ("two_year", "one_year", "add_support", "add_security", "auto_card")
}

# Round score differences to 12 decimal places so that floating-point noise does not affect comparisons.
_ROUNDING_SCALE = "1e12"


def score_scenarios(
    customers_df: DataFrame, scorer: Scorer, scenarios: Changes = SCENARIOS
) -> DataFrame:
    """Return one modified record per customer and ``scenario``, with ``score``, ``new_score`` and ``change_points``."""
    dtypes = dict(customers_df.dtypes)
    override_cols = {column: f"_new_{column}" for column, _ in scenarios.values()}
    schema = ", ".join(
        [
            "scenario string",
            *(
                f"{new_col} {dtypes[column]}"
                for column, new_col in override_cols.items()
            ),
        ]
    )
    overrides = (
        {"scenario": name, override_cols[column]: value}
        for name, (column, value) in scenarios.items()
    )
    scenarios_df = (
        scorer(customers_df)
        .withColumnRenamed("score", "_score")
        .select("*", explode_literals(overrides, schema))
        .withColumns(
            {
                column: F.coalesce(new_col, column)
                for column, new_col in override_cols.items()
            }
        )
        .drop(*override_cols.values())
    )
    return scorer(scenarios_df).selectExpr(
        "* EXCEPT (_score, score)",
        "_score AS score",
        "score AS new_score",
        f"rint((score - _score) * {_ROUNDING_SCALE}) / ({_ROUNDING_SCALE} / 100) AS change_points",
    )


def best_interventions(
    customers_df: DataFrame,
    scorer: Scorer,
    offers: Changes = OFFERS,
    min_reduction: float = 0.01,
) -> DataFrame:
    """Append ``score`` and the ``intervention`` that lowers it most, with its ``new_score`` and ``reduction``.

    Ties are broken by offer order. The intervention is 'none' unless the reduction exceeds ``min_reduction``.
    Each offer is scored into a separate column, so selecting the best one requires no group-by.
    """
    offer_scores_df = customers_df
    for position, (column, value) in enumerate(offers.values()):
        modified_df = offer_scores_df.withColumns(
            {"_original": F.col(column), column: F.lit(value)}
        )
        restored_df = (
            scorer(modified_df).withColumn(column, F.col("_original")).drop("_original")
        )
        offer_scores_df = restored_df.withColumnRenamed("score", f"_offer_{position}")
    score_cols = [f"_offer_{position}" for position in range(len(offers))]
    when_clauses = " ".join(
        f"WHEN ({name} - _lowest) * {_ROUNDING_SCALE} <= 1 THEN {rank}"
        for rank, name in enumerate(score_cols, 1)
    )
    best_offer_df = scorer(offer_scores_df).selectExpr(
        "*",
        f"least(score, {', '.join(score_cols)}) AS _lowest",
        f"if(rint((score - _lowest) * {_ROUNDING_SCALE}) / {_ROUNDING_SCALE} > {min_reduction}D, CASE {when_clauses} END, 0) AS _choice",
    )
    return best_offer_df.select(
        *customers_df.drop("score").columns,
        "score",
        F.lit(["none", *offers])[F.col("_choice")].alias("intervention"),
        F.expr(f"array(score, {', '.join(score_cols)})[_choice] AS new_score"),
        F.expr(
            f"rint((score - new_score) * {_ROUNDING_SCALE}) / {_ROUNDING_SCALE} AS reduction"
        ),
    )


def intervention_mix(interventions_df: DataFrame) -> DataFrame:
    """Aggregate :func:`best_interventions` output into customer counts and avoided churn per segment and offer."""
    return interventions_df.groupBy(segment().alias("segment"), "intervention").agg(
        F.expr("count(*) AS customers"),
        F.expr("avg(score) AS mean_score"),
        F.expr("avg(new_score) AS mean_new_score"),
        F.expr("sum(score - new_score) AS churn_avoided"),
    )
