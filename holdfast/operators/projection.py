"""Optimization barrier that controls where a wide projection is evaluated."""

from pyspark.sql import DataFrame


def compute_here(rows: DataFrame) -> DataFrame:
    """Return the same rows, preventing Spark from collapsing their projection into downstream ones.

    Collapsing adjacent projections can hurt performance. The generated code may be too long for the JVM to compile,
    or wide inputs may be buffered around a Python UDF that needs only the narrow results. Passing each row through
    a generator separates the projections without a shuffle. It also blocks column pruning, so select columns first.
    """
    return rows.selectExpr("inline(array(struct(*)))")
