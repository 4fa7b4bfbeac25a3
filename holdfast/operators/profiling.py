"""Data quality checks and churn counts over the customer table."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import constant_table
from holdfast.operators.cleaning import (
    parse_finite_double,
    churn_label,
    clean,
    require_columns,
)
from holdfast.runtime import truncate_lineage
from holdfast.schema import KEY, LABEL, SPLIT, SUBSCRIBER_COLUMNS

_log = logging.getLogger(__name__)

MISSING_CATEGORY = "(missing)"
CHURN_DIMENSIONS = (
    "contract",
    "tech_support",
    "internet_service",
    "payment_method",
    "tenure_group",
)

# Splits are considered well stratified if the variance of their churn percentages is below this threshold.
_RATE_VARIANCE_LIMIT = 0.5


def diff_columns(columns: Iterable[str]) -> tuple[list[str], list[str]]:
    """Return sorted lists of the missing and extra columns, relative to the subscriber schema."""
    actual = set(columns)
    expected = set(SUBSCRIBER_COLUMNS)
    return sorted(expected - actual), sorted(actual - expected)


def select_required_columns(raw: DataFrame) -> DataFrame:
    """Select the 21 subscriber columns. Extra columns are logged and dropped; missing ones raise an error."""
    missing, extra = diff_columns(raw.columns)
    if missing or extra:
        _log.warning(
            "The customer table lacks the columns %s and has the extra columns %s",
            missing,
            extra,
        )
    require_columns(raw, SUBSCRIBER_COLUMNS)
    return raw.select(*SUBSCRIBER_COLUMNS) if extra else raw


def validate(raw: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Check a customer table's columns and row count, returning one row per check. Failed checks do not raise."""
    missing, extra = diff_columns(raw.columns)
    n_rows = F.col("n_rows")
    checks = {
        "row_count": (
            True if expected_rows is None else n_rows == expected_rows,
            n_rows.cast("string"),
        ),
        "no_missing_columns": (not missing, ",".join(missing)),
        "no_extra_columns": (not extra, ",".join(extra)),
        "has_label": (LABEL not in missing, LABEL),
        "has_id": (KEY not in missing, KEY),
    }
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.lit(passed).alias("passed"),
            F.lit(detail).alias("detail"),
        )
        for name, (passed, detail) in checks.items()
    ]
    return raw.agg(F.count("*").alias("n_rows")).select(F.inline(F.array(results)))


def _is_missing(name: str, dtype: str) -> str:
    return (
        f"(`{name}` IS NULL OR isnan(`{name}`))"
        if dtype in ("double", "float")
        else f"`{name}` IS NULL"
    )


def _missing_count_sql(df: DataFrame) -> str:
    return " + ".join(f"int({_is_missing(name, dtype)})" for name, dtype in df.dtypes)


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and count of null or NaN values, in a single scan."""
    missing_counts = ", ".join(
        f"count_if({_is_missing(name, dtype)})" for name, dtype in df.dtypes
    )
    counts = df.selectExpr("count(*) AS n_rows", f"array({missing_counts}) AS missing")
    position = F.col("position")
    return counts.selectExpr(
        "n_rows", "posexplode(missing) AS (position, n_missing)"
    ).select(
        F.lit(df.columns)[position].alias("column_name"),
        (position + 1).alias("ordinal"),
        F.lit([dtype for _, dtype in df.dtypes])[position].alias("type_name"),
        "n_rows",
        "n_missing",
    )


def label_distribution(raw: DataFrame) -> DataFrame:
    """Count customers per raw label value and add the churn rate over all rows, including unlabelled ones."""
    counts = truncate_lineage(raw.groupBy(LABEL).agg(F.count("*").alias("customers")))
    churn_rate = counts.agg(
        F.sum(F.zeroifnull(churn_label(raw)) * F.col("customers")) / F.sum("customers")
    )
    labels = counts.selectExpr(f"string({LABEL}) AS label_value", "customers").dropna()
    return labels.withColumn("churn_rate", churn_rate.scalar())


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Return a one-row comparison of the table before and after cleaning, in a single scan."""
    raw_quality_cols = {
        "_missing": F.expr(_missing_count_sql(raw)),
        "_blank": F.col("total_charges").cast("string") == " ",
        "_unreadable": parse_finite_double(raw, "total_charges").isNull(),
    }
    return clean(raw.withColumns(raw_quality_cols)).selectExpr(
        "count(*) AS rows_before",
        "count(*) AS rows_after",
        "coalesce(sum(_missing), 0) AS missing_before",
        f"coalesce(sum({_missing_count_sql(clean(raw))}), 0) AS missing_after",
        "count_if(_blank) AS blank_totals",
        "count_if(_unreadable) AS filled_totals",
        f"count_if({LABEL} = 1) AS churners",
        f"count(*) - count_if({LABEL} = 1) AS stayers",
        f"try_divide(count_if({LABEL} = 1), count(*)) AS churn_rate",
    )


def schema_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each column's data type before and after a step, and whether it was added, removed, retyped or kept."""
    old, new = dict(before.dtypes), dict(after.dtypes)
    columns = [
        {"column_name": name, "type_before": old.get(name), "type_after": new.get(name)}
        for name in old | new
    ]
    types = constant_table(
        before.sparkSession,
        columns,
        "column_name string, type_before string, type_after string",
    )
    return types.selectExpr(
        "*",
        """CASE WHEN type_before IS NULL THEN 'added' WHEN type_after IS NULL THEN 'removed'
                WHEN type_before != type_after THEN 'retyped' ELSE 'kept' END AS change""",
    )


def stack_dimensions(dimensions: Sequence[str]) -> str:
    """Return a SQL ``stack`` expression that unpivots the given columns into ``(dimension, category)`` rows."""
    stack_args = ", ".join(
        f"'{name}', coalesce(string(`{name}`), '{MISSING_CATEGORY}')"
        for name in dimensions
    )
    return f"stack({len(dimensions)}, {stack_args}) AS (dimension, category)"


def churn_by_dimension(
    cleaned: DataFrame, dimensions: Sequence[str] = CHURN_DIMENSIONS
) -> DataFrame:
    """Compute the customer count and churn rate for each category of each dimension, in a single scan."""
    return (
        cleaned.selectExpr(LABEL, stack_dimensions(dimensions))
        .groupBy("dimension", "category")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr(f"count_if({LABEL} = 1) AS churners"),
        )
        .selectExpr("*", "100D * churners / customers AS churn_rate_pct")
    )


def split_report(df: DataFrame) -> DataFrame:
    """Report each split's size and churn rate, and whether the splits are well stratified."""
    counts = df.groupBy(SPLIT).agg(
        F.expr("count(*) AS n_rows"), F.expr(f"count_if({LABEL} = 1) AS churners")
    )
    return counts.selectExpr(
        SPLIT,
        "n_rows",
        "100D * n_rows / sum(n_rows) OVER () AS share_pct",
        "churners",
        "n_rows - churners AS stayers",
        "100D * churners / n_rows AS churn_rate_pct",
        "var_pop(100D * churners / n_rows) OVER () AS rate_variance",
    ).selectExpr(
        "*",
        f"if(rate_variance < {_RATE_VARIANCE_LIMIT}, 'Good', 'Check stratification') AS quality",
    )
