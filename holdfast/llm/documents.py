"""Column expressions shared by all document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def row_key(*extra_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows even when IDs are null or duplicated.

    Rows share a key only if they have the same ID, text and values in ``extra_cols``.
    """
    row_hash = F.xxhash64(
        *(
            expr
            for name in ("doc_id", "text", *extra_cols)
            for expr in (F.col(name), F.isnull(name))
        )
    )
    return F.struct(
        F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("id"),
        row_hash.alias("check"),
    ).alias("key")


def keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each row as a join ``key`` and a ``row`` struct, so input columns cannot collide with an operator's."""
    return docs.select(row_key(*extra_cols), F.struct("*").alias("row"))
