"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "row_no",
    "id",
    "check",
    "size",
    "score",
    "start",
    "label",
    "n_words",
    "a.b",
    "with space",
)


def documents(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, string ``extra_columns`` and conflicting columns in up to three partitions."""
    dtypes = {
        "doc_id": pa.int64(),
        **dict.fromkeys(("text", *extra_columns), pa.string()),
    }
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(dtypes.items())
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = make_random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_edge_case_rows(
    rng: random.Random, long_text_words: int = 60_000
) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, non-ASCII and very long text, null and duplicate IDs, and a duplicate row."""
    duplicate_row = (9_006, make_random_text(rng, 60))
    return [
        (9_000, None),
        (9_001, ""),
        (9_002, " \t\r\n"),
        (9_003, "ÉCOLE İstanbul 漢字 😀 x\x00y \u212a"),
        (9_004, make_random_text(rng, long_text_words)),
        (9_005, make_random_text(rng, 50)),
        (9_005, make_random_text(rng, 50)),
        duplicate_row,
        duplicate_row,
        (None, make_random_text(rng, 50)),
        (None, None),
    ]


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Count rows for an order-insensitive comparison that preserves duplicates."""
    return Counter(tuple(row) for row in rows)
