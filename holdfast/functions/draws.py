"""Deterministic pseudorandom values hashed from a row's key, stable across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(key: Column | str, salt: str, seed: int) -> Column:
    """Return a uniform 64-bit hash of the key. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def seeded_choice(
    key: Column | str, salt: str, seed: int, n_buckets: Column | int
) -> Column:
    """Return a uniform integer in [0, n_buckets)."""
    return F.pmod(seeded_hash(key, salt, seed), F.lit(n_buckets))


def seeded_fraction(key: Column | str, salt: str, seed: int) -> Column:
    """Return a uniform double in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(key, salt, seed), 11) / float(2**53)
