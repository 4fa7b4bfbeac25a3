"""Row-level cleaning of raw customer records. No rows are dropped, and all steps support streaming DataFrames."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import finite, indicator, parse_decimal, parse_integer
from holdfast.schema import INPUTS, KEY, LABEL


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"Missing input columns: {', '.join(missing)}")


def _is_text(df: DataFrame, name: str) -> bool:
    return dict(df.dtypes)[name] == "string"


def parse_finite_double(df: DataFrame, name: str) -> Column:
    """Convert a string or numeric column to double. Unparseable and non-finite values become null."""
    return (
        parse_decimal(F.col(name))
        if _is_text(df, name)
        else finite(F.col(name).cast("double"))
    )


def churn_label(df: DataFrame) -> Column:
    """Encode the label as 1 or 0. Only the exact string 'Yes' counts as churn; numeric labels are unchanged."""
    return indicator(F.col(LABEL) == "Yes") if _is_text(df, LABEL) else F.col(LABEL)


def with_label(raw_df: DataFrame, label_col: str) -> DataFrame:
    """Replace the churn label with ``label_col``, which may contain 'Yes'/'No', 1/0 or booleans."""
    if label_col == LABEL:
        return raw_df
    if label_col in (KEY, *INPUTS):
        raise ValueError(
            f"{label_col} is the id or an input of the models, so it cannot be their label"
        )
    require_columns(raw_df, [label_col])
    label = F.col(label_col)
    if not _is_text(raw_df, label_col):
        label = F.when(label.cast("int") == 1, "Yes").when(label.isNotNull(), "No")
    return raw_df.withColumn(LABEL, label).drop(label_col)


def clean(raw_df: DataFrame) -> DataFrame:
    """Convert the charge, integer and label columns to numeric types, skipping missing columns.

    An unparseable total, usually from a customer who has not been billed yet, falls back to the monthly charge.
    Cleaning is idempotent.
    """
    input_cols, conversions = set(raw_df.columns), {}
    for name in ("senior_citizen", "tenure"):
        if name in input_cols and _is_text(raw_df, name):
            conversions[name] = parse_integer(F.col(name))
    if "monthly_charges" in input_cols:
        conversions["monthly_charges"] = parse_finite_double(raw_df, "monthly_charges")
    if "total_charges" in input_cols:
        conversions["total_charges"] = F.coalesce(
            parse_finite_double(raw_df, "total_charges"),
            conversions.get("monthly_charges", F.lit(None)),
        )
    if LABEL in input_cols:
        conversions[LABEL] = churn_label(raw_df)
    return raw_df.withColumns(conversions)
