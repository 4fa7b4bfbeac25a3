"""Embed small config tables and fitted parameters in a query plan as literals."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def constant(value: object, data_type: str) -> Column:
    """Convert a nested Python value of any size to a single literal of the SQL type ``data_type``.

    A value that does not match the type raises an error instead of becoming null.
    """
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def explode_literals(records: Iterable[Mapping], schema: str) -> Column:
    """Return a generator column that emits one row per record. ``schema`` is DDL, e.g. ``"name string, size int"``."""
    return F.inline(constant(list(records), f"array<struct<{schema}>>"))


def constant_table(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal records that can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_literals(records, schema))


def sql_double(value: float) -> str:
    """Format a double as SQL without losing precision. A bare ``0.1`` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"
