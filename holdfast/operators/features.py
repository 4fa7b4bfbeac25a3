"""The thirteen features derived from a cleaned customer record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import indicator
from holdfast.operators.ordering import describe
from holdfast.schema import DERIVED_FEATURES, ONE_YEAR, TWO_YEAR

# These add to service_count when set to 'Yes'. Internet service is counted unless it is 'No'.
_OPTIONAL_SERVICES = (
    "phone_service",
    "multiple_lines",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)

PAYS_AUTOMATICALLY = "payment_method RLIKE '(?i)automatic'"
_AVERAGE_CHARGE = "try_divide(total_charges, tenure + 1D)"

_FORMULAS = {
    "tenure_group": """
        CASE WHEN tenure > 72 THEN '72+' WHEN tenure > 48 THEN '49-72' WHEN tenure > 24 THEN '25-48'
             WHEN tenure > 12 THEN '13-24' WHEN tenure >= 0 THEN '0-12' END""",
    "is_new_customer": "if(tenure <= 6, 1, 0)",
    "monthly_to_total_ratio": "try_divide(monthly_charges, total_charges + 1)",
    "avg_monthly_charge": _AVERAGE_CHARGE,
    "charge_consistency": f"if({_AVERAGE_CHARGE} > 0, monthly_charges / {_AVERAGE_CHARGE}, 1D)",
    "service_count": " + ".join(
        [
            "int(NOT internet_service <=> 'No')",
            *(f"int({name} <=> 'Yes')" for name in _OPTIONAL_SERVICES),
        ]
    ),
    "has_premium_support": "int(online_security <=> 'Yes' OR tech_support <=> 'Yes')",
    "has_streaming": "int(streaming_tv <=> 'Yes' OR streaming_movies <=> 'Yes')",
    "contract_value": f"int(contract <=> '{ONE_YEAR}') + 2 * int(contract <=> '{TWO_YEAR}')",
    "auto_payment": f"if({PAYS_AUTOMATICALLY}, 1, 0)",
    "has_family": "int(partner <=> 'Yes' OR dependents <=> 'Yes')",
    "is_senior_alone": "int(senior_citizen <=> 1 AND partner <=> 'No' AND dependents <=> 'No')",
}

_PRICES_PER_TASK = 100_000


def tenure_group() -> Column:
    """Return the tenure bucket, or null if tenure is negative or null."""
    return F.expr(_FORMULAS["tenure_group"])


def median_monthly_charge(cleaned: DataFrame) -> float | None:
    """Compute the exact median monthly charge, the only global statistic that a derived feature depends on.

    Charges come from a price list, so their value counts usually fit in one task. If not, use a range-partitioned sort.
    """
    price_counts_df = (
        cleaned.filter("monthly_charges IS NOT NULL")
        .groupBy("monthly_charges")
        .count()
        .limit(_PRICES_PER_TASK + 1)
    )
    ((n_distinct, median),) = price_counts_df.selectExpr(
        "count(*)", "percentile(monthly_charges, 0.5, count)"
    ).collect()
    return (
        median
        if n_distinct <= _PRICES_PER_TASK
        else describe(cleaned, [], "monthly_charges").first()["median"]
    )


def derive_features(cleaned: DataFrame, median_charge: float | None) -> DataFrame:
    """Append the derived features, given the median charge. This is a single projection, so it supports streaming."""
    derived = {name: F.expr(formula) for name, formula in _FORMULAS.items()}
    derived["high_monthly_charge"] = indicator(
        F.col("monthly_charges") > F.lit(median_charge)
    )
    return cleaned.withColumns({name: derived[name] for name in DERIVED_FEATURES})


def engineer_features(cleaned: DataFrame) -> DataFrame:
    """Append the derived features, using the median monthly charge of the input DataFrame."""
    return derive_features(cleaned, median_monthly_charge(cleaned))
