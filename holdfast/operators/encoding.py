"""Fitted preprocessing that transforms raw customer records into the 32 numeric model features."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.literals import sql_double
from holdfast.functions.numbers import is_finite
from holdfast.operators.cleaning import clean, require_columns
from holdfast.operators.features import (
    derive_features,
    median_monthly_charge,
    tenure_group,
)
from holdfast.operators.projection import compute_here
from holdfast.operators.vocabulary import Vocabulary, fit_vocabulary, load_vocabulary
from holdfast.runtime import truncate_lineage, run_concurrently
from holdfast.schema import (
    FEATURES,
    INPUTS,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)
from holdfast.sources.folders import read_json, write_json

# Any finite double scaled by this can be squared without overflow. A power of two preserves the significand.
_OVERFLOW_SCALE_FACTOR = 2.0**-600


def _fit_scales(features_df: DataFrame) -> dict[str, tuple[float, float]]:
    """Compute the mean and population stddev of each numeric feature with finite values. Constants get a scale of 1."""
    features_sql = ", ".join(f"double({name})" for name in NUMERIC_FEATURES)
    value = F.col("value")
    unpivoted_df = features_df.selectExpr(
        f"posexplode(array({features_sql})) AS (position, value)"
    ).filter(is_finite(value))
    moments = [
        F.struct(F.avg(value * factor) / factor, F.stddev_pop(value * factor) / factor)
        for factor in (1.0, _OVERFLOW_SCALE_FACTOR)
    ]
    scales = {}
    feature_stats = (
        unpivoted_df.groupBy("position")
        .agg(F.min(value), F.max(value), *moments)
        .collect()
    )
    for (
        position,
        min_value,
        max_value,
        raw_moments,
        overflow_safe_moments,
    ) in feature_stats:
        mean, stddev = (
            raw_moments if math.isfinite(sum(raw_moments)) else overflow_safe_moments
        )
        scales[NUMERIC_FEATURES[position]] = (
            (min_value, 1.0) if min_value == max_value else (mean, stddev or 1.0)
        )
    return scales


@dataclass(frozen=True)
class Preprocessing:
    """Preprocessing state fitted on training data, used to transform new records consistently."""

    median_charge: float | None
    vocabulary: Vocabulary
    scales: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, customers_df: DataFrame, scale_on: Column | None = None) -> Self:
        """Fit the median and vocabulary on all rows, and the scaling on rows matching ``scale_on``, if given."""
        require_columns(customers_df, INPUTS)
        cleaned_df = clean(customers_df).withColumn("tenure_group", tenure_group())
        median, vocabulary = run_concurrently(
            customers_df.sparkSession,
            lambda fit_fn: fit_fn(cleaned_df),
            [median_monthly_charge, fit_vocabulary],
        )
        scaling_df = cleaned_df if scale_on is None else cleaned_df.filter(scale_on)
        return cls(median, vocabulary, _fit_scales(derive_features(scaling_df, median)))

    def encode(self, customers_df: DataFrame) -> DataFrame:
        """Replace the 19 inputs with the 32 features, placed after all other columns. Numeric nulls are preserved."""
        require_columns(customers_df, INPUTS)
        # Keep feature derivation and encoding separate: their combined code is too large for the JVM to compile.
        encoded_df = self.vocabulary.encode(
            compute_here(derive_features(clean(customers_df), self.median_charge))
        )
        passthrough_cols = [
            f"`{name}`" for name in customers_df.columns if name not in FEATURES
        ]
        return encoded_df.selectExpr(
            *passthrough_cols, *(f"{self._scaled(name)} AS {name}" for name in FEATURES)
        )

    def points(self, customers_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Encode and materialize customers as ``row_id``, the label, a ``features`` array and any ``extra_cols``."""
        row_id = F.col(KEY).alias("row_id")
        features = feature_array().alias("features")
        return truncate_lineage(
            self.encode(customers_df).select(row_id, LABEL, features, *extra_cols)
        )

    def _scaled(self, name: str) -> str:
        if name in TEXT_FEATURES:
            return name
        if name not in self.scales:
            return "double(NULL)"
        mean, stddev = self.scales[name]
        return f"({name} - {sql_double(mean)}) * {sql_double(1 / stddev)}"

    def save(self, spark: SparkSession, path: str) -> None:
        state = {
            "features": FEATURES,
            "median_charge": self.median_charge,
            "scales": self.scales,
        }
        write_json(spark, f"{path}/state.json", state)
        self.vocabulary.as_table(spark).write.parquet(f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        state = read_json(spark, f"{path}/state.json")
        if tuple(state["features"]) != FEATURES:
            raise ValueError(
                f"The preprocessing in {path} was fitted for other features"
            )
        scales = {name: tuple(scale) for name, scale in state["scales"].items()}
        return cls(
            state["median_charge"], load_vocabulary(spark, f"{path}/vocabulary"), scales
        )


def feature_array() -> Column:
    """Assemble the 32 encoded features into an array. Numeric nulls are imputed with 0, the scaled training mean."""
    values = (
        f"double({name})" if name in TEXT_FEATURES else f"coalesce({name}, 0D)"
        for name in FEATURES
    )
    return F.expr(f"array({', '.join(values)})")


def with_feature_columns(df: DataFrame) -> DataFrame:
    """Append one named column per element of the ``features`` array."""
    return df.selectExpr(
        "*",
        *(f"features[{position}] AS {name}" for position, name in enumerate(FEATURES)),
    )
