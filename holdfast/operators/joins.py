"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.runtime import truncate_lineage, get_shuffle_partitions

BROADCAST_ROWS = 200_000
_MAX_SALTS = 1_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets ``n`` per hot key. A key is hot if it has more than ``1 / n`` of the rows."""
    return max(2, min(get_shuffle_partitions(spark), _MAX_SALTS))


def find_hot_key_hashes(df: DataFrame, key: str, n_buckets: int) -> list[int]:
    """Return the ``xxhash64`` of each key with over ``1 / n_buckets`` of the rows. May include false positives."""
    return (
        df.select(F.xxhash64(key).alias("key"))
        .freqItems(["key"], 1 / min(n_buckets, _MAX_SALTS))
        .first()[0]
    )


def salted_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
    hot_key_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``many`` to a table with one row per ``key``; ``how`` is inner, left, semi or anti.

    Rows with hot keys are salted by a hash of ``salt_by``, and only their matching rows in ``one`` are replicated.
    If key counts are known, pass the ``xxhash64`` values as ``hot_key_hashes`` to avoid triggering a job. Otherwise a
    bounded sketch finds the hot keys in an extra scan, so ``many`` should be materialized.
    """
    n_salts = get_salt_count(many.sparkSession)
    key_hash = F.xxhash64(key)
    if hot_key_hashes is None:
        hot_key_hashes = find_hot_key_hashes(many, key, n_salts)
    is_hot = key_hash.isin(list(hot_key_hashes))
    salted = many.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.hash(salt_by), F.lit(n_salts))).otherwise(0)
    )
    replicated = one.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def lookup_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join to a narrow table with one row per ``key``, using a broadcast join if it is small, else a salted join.

    ``size`` is the number of rows, or of array elements, in ``one``. If it is not given, the rows are counted.
    """
    if size is None:
        one = truncate_lineage(one)
        size = one.count()
    if size <= BROADCAST_ROWS:
        return many.join(F.broadcast(one), key, how)
    return salted_join(many, one, key, salt_by, how)


def join_group_values(
    df: DataFrame, values: DataFrame, by: Sequence[str], size: int | None = None
) -> DataFrame:
    """Join each row to its group's single row in ``values``. The join is null-safe on the ``by`` columns."""
    if not by:
        global_values = values.select(F.struct("*")).scalar().alias("_values")
        return (
            df.select("*", global_values)
            .filter("_values IS NOT NULL")
            .select(*df.columns, "_values.*")
        )
    group_key = F.struct(*by)
    lookup = values.withColumn("_group", group_key).drop(*by)
    joined = lookup_join(
        df.withColumn("_group", group_key),
        lookup,
        "_group",
        F.struct(*df.columns),
        size=size,
    )
    return joined.drop("_group")
