"""Column expressions for churn probabilities: validity, predicted class, contact flag, score bin and risk segment."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import constant, sql_double
from holdfast.functions.numbers import bucket_index, indicator

type Scorer = Callable[[DataFrame], DataFrame]
"""A callable that appends a ``score`` column and keeps the others, such as a rule-based scorecard or a fitted model."""

DEFAULT_THRESHOLD = 0.5


class Band(NamedTuple):
    """A score range that defines a risk segment. Priority 1 is the most urgent."""

    band_id: int
    segment: str
    score_from: float
    score_to: float
    priority: int
    advice: str | None = None


# The standard risk segments: score bounds, outreach priority and recommended action.
SAFE = Band(
    1, "Safe", 0.0, 0.2, 4, "Spend nothing extra and rescore when the account changes"
)
MONITOR = Band(
    2, "Monitor", 0.2, 0.5, 3, "Ask how the service is going before a problem grows"
)
AT_RISK = Band(
    3,
    "At Risk",
    0.5,
    0.8,
    2,
    "Include in the next campaign with the offer that suits best",
)
CRITICAL = Band(
    4, "Critical", 0.8, 1.0, 1, "Have an agent call now, with room to negotiate"
)
STANDARD_BANDS = (SAFE, MONITOR, AT_RISK, CRITICAL)


def is_probability(score_col: str = "score") -> Column:
    """Check that the score is in [0, 1]. The result is false or null for null, NaN and infinite scores."""
    return F.col(score_col).between(0.0, 1.0)


def logistic(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def predicted(score_col: str = "score") -> Column:
    """Return the predicted class: 1 (churn) only if the score is strictly above the default threshold."""
    return indicator(F.col(score_col) > DEFAULT_THRESHOLD)


def flagged(score_col: str = "score", threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if the score is at or above the campaign's contact threshold, otherwise 0."""
    return indicator(F.col(score_col) >= threshold)


def score_bin(score_col: str = "score", bins: int = 10) -> Column:
    """Return the zero-based equal-width bin of a probability. A score on an edge falls in the lower bin."""
    return bucket_index(
        score_col, (step / bins for step in range(1, bins)), inclusive=False
    )


def band_index(
    score_col: str = "score",
    bands: Sequence[Band] = STANDARD_BANDS,
    closed: str = "left",
) -> Column:
    """Return the index of the last band in ``bands`` that contains the score, or null if none does.

    ``closed`` selects which bound is inclusive. The endpoints 0 and 1 are always inclusive.
    """
    if closed not in ("left", "right"):
        raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")
    cases = []
    for index, band in enumerate(bands):
        lower_op = ">=" if closed == "left" or band.score_from == 0 else ">"
        upper_op = "<=" if closed == "right" or band.score_to == 1 else "<"
        in_band = f"{score_col} {lower_op} {sql_double(band.score_from)} AND {score_col} {upper_op} {sql_double(band.score_to)}"
        cases.append(f"WHEN {in_band} THEN {index}")
    return F.expr(f"CASE {' '.join(reversed(cases))} END")


def segment(
    score_col: str = "score",
    bands: Sequence[Band] = STANDARD_BANDS,
    closed: str = "left",
) -> Column:
    """Return the name of the score's risk segment."""
    return constant([band.segment for band in bands], "array<string>")[
        band_index(score_col, bands, closed)
    ]


def priority(
    score_col: str = "score", bands: Sequence[Band] = STANDARD_BANDS
) -> Column:
    """Return the outreach priority of the score's risk segment."""
    return constant([band.priority for band in bands], "array<int>")[
        band_index(score_col, bands)
    ]
