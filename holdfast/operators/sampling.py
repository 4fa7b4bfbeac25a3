"""Exact-size random splits and samples that are deterministic given the keys and the seed.

Rows are ordered by a seeded hash of their key. Selecting the first ``k`` rows of a class only requires the ``k``-th
smallest hash, which is found from histograms of the hashes without sorting or shuffling the table.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED, seeded_fraction, seeded_hash
from holdfast.operators.ordering import top_n_rows
from holdfast.runtime import collect_bounded
from holdfast.schema import KEY, LABEL, SPLIT

type ClassSizes = Mapping[int, int]

CLASSES = (0, 1)
_HISTOGRAM_BITS = 10
_SORTABLE_BUCKET = 20_000


@dataclass(frozen=True)
class SplitShares:
    train: float = 0.70
    val: float = 0.15
    test: float = 0.15

    def __post_init__(self) -> None:
        shares = (self.train, self.val, self.test)
        if min(shares) < 0 or not math.isclose(sum(shares), 1.0, abs_tol=1e-9):
            raise ValueError(
                f"Split shares must be non-negative and sum to 1, got {shares}"
            )


class _RankCutoff(NamedTuple):
    """The ``rank``-th smallest of the ``size`` hashes in a class that have the bit prefix ``bucket``."""

    label: int
    rank: int
    bucket: int = 0
    size: int = 0


class StratifiedSampler:
    """Samples the rows of each class in a seeded random order. Keys must be unique and labels must be 0 or 1."""

    def __init__(self, df: DataFrame, purpose: str, seed: int, key: str = KEY) -> None:
        self._key = key
        self._draw = F.shiftrightunsigned(seeded_hash(key, purpose, seed), 4)
        self._tickets = df.select(LABEL, self._draw.alias("draw"), key)
        self._first_shift = 60 - _HISTOGRAM_BITS
        self._first_histogram = self._histogram(
            self._tickets, self._first_shift, len(CLASSES)
        )
        if not {label for label, _ in self._first_histogram} <= set(CLASSES):
            raise ValueError(f"{LABEL} must be 0 or 1")
        self.sizes = {
            label: sum(self._first_histogram[label, 0].values()) for label in CLASSES
        }

    def winners(self, *quotas: ClassSizes) -> list[Column]:
        """Return one predicate per quota that selects exactly the first ``quota[label]`` rows of each class."""
        target_ranks = sorted(
            {
                (label, quota[label])
                for quota in quotas
                for label in CLASSES
                if quota[label]
            }
        )
        cutoff_values = dict(
            zip(
                target_ranks,
                self._find([_RankCutoff(*target) for target in target_ranks]),
            )
        )
        predicates = []
        for quota in quotas:
            predicate = F.lit(False)
            for label in filter(quota.get, CLASSES):
                cutoff_hash, key = cutoff_values[label, quota[label]]
                within_cutoff = (self._draw < cutoff_hash) | (
                    (self._draw == cutoff_hash) & (F.col(self._key) <= key)
                )
                predicate |= (F.col(LABEL) == label) & within_cutoff
            predicates.append(predicate)
        return predicates

    def _find(self, cutoffs: list[_RankCutoff]) -> list[tuple]:
        """Return the (hash, key) at each cutoff, narrowing its bucket 1024x per pass until small enough to sort."""
        if not cutoffs:
            return []
        shift = self._first_shift
        cutoffs = [self._narrow(cutoff, self._first_histogram) for cutoff in cutoffs]
        while shift and max(cutoff.size for cutoff in cutoffs) > _SORTABLE_BUCKET:
            histogram = self._histogram(
                self._around(cutoffs, shift), shift - _HISTOGRAM_BITS, len(cutoffs)
            )
            cutoffs = [self._narrow(cutoff, histogram) for cutoff in cutoffs]
            shift -= _HISTOGRAM_BITS
        candidates = collect_bounded(
            self._around(cutoffs, shift),
            len(cutoffs) * _SORTABLE_BUCKET,
            "rows that share a key",
        )
        buckets = defaultdict(list)
        for label, key_hash, key in sorted(candidates):
            buckets[label, key_hash >> shift].append((key_hash, key))
        return [
            buckets[cutoff.label, cutoff.bucket][cutoff.rank - 1] for cutoff in cutoffs
        ]

    def _around(self, cutoffs: list[_RankCutoff], shift: int) -> DataFrame:
        predicates = (
            f"({LABEL} = {cutoff.label} AND shiftright(draw, {shift}) = {cutoff.bucket})"
            for cutoff in cutoffs
        )
        return self._tickets.filter(" OR ".join(predicates))

    @staticmethod
    def _histogram(hashed_df: DataFrame, shift: int, parents: int) -> dict:
        """Return row counts per hash bucket, grouped by class and parent bucket."""
        counts = hashed_df.groupBy(LABEL, F.shiftright("draw", shift)).count()
        histogram = defaultdict(dict)
        for label, bucket, size in collect_bounded(
            counts, parents << _HISTOGRAM_BITS, "buckets for a 0/1 label"
        ):
            histogram[label, bucket >> _HISTOGRAM_BITS][bucket] = size
        return histogram

    @staticmethod
    def _narrow(cutoff: _RankCutoff, histogram: dict) -> _RankCutoff:
        rank = cutoff.rank
        for bucket, size in sorted(histogram[cutoff.label, cutoff.bucket].items()):
            if rank <= size:
                return _RankCutoff(cutoff.label, rank, bucket, size)
            rank -= size
        raise ValueError(f"Class {cutoff.label} has fewer rows than its quota")


def _proportional_quota(sizes: ClassSizes, share: float) -> dict[int, int]:
    """Return proportional per-class sample sizes, rounding the total down and the positive count half up."""
    total = sum(sizes.values())
    sample_size = math.floor(share * total)
    n_positive = (2 * sizes[1] * sample_size + total) // (2 * total) if total else 0
    return {0: sample_size - n_positive, 1: n_positive}


def stratified_split(
    df: DataFrame,
    shares: SplitShares = SplitShares(),
    seed: int = DEFAULT_SEED,
    key: str = KEY,
) -> DataFrame:
    """Add ``split_name``, assigning rows to exact-size train, val and test sets with the same churn rate."""
    sampler = StratifiedSampler(df, "split", seed, key)
    train_sizes = _proportional_quota(sampler.sizes, shares.train)
    holdout_sizes = {
        label: sampler.sizes[label] - train_sizes[label] for label in CLASSES
    }
    val_sizes = _proportional_quota(
        holdout_sizes, shares.val / (shares.val + shares.test) if shares.val else 0.0
    )
    in_train, in_train_or_val = sampler.winners(
        train_sizes, {label: train_sizes[label] + val_sizes[label] for label in CLASSES}
    )
    return df.withColumn(
        SPLIT, F.when(in_train, "train").when(in_train_or_val, "val").otherwise("test")
    )


def stratified_folds(
    df: DataFrame, n_folds: int, seed: int = DEFAULT_SEED, key: str = KEY
) -> DataFrame:
    """Add a zero-based ``fold`` column. Each class's row count differs by at most one across folds."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    sampler = StratifiedSampler(df, "fold", seed, key)
    quotas = [
        {label: size * k // n_folds for label, size in sampler.sizes.items()}
        for k in range(1, n_folds)
    ]
    fold_exprs = [
        F.when(predicate, fold)
        for fold, predicate in enumerate(sampler.winners(*quotas))
    ]
    return df.withColumn("fold", F.coalesce(*fold_exprs, F.lit(n_folds - 1)))


def sample_rows(
    df: DataFrame, size: int = 500, seed: int = DEFAULT_SEED, key: str = KEY
) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer, numbered by ``draw_no``.

    Selects the rows with the smallest seeded random values. Each task pre-filters its rows with a threshold ten
    standard deviations above the expected cutoff, which leaves too few rows with probability below 10 ** -20.
    """
    random_value = seeded_fraction(key, "sample", seed)
    threshold = (size + 10 * math.sqrt(size) + 100) / max(df.count(), 1)
    return top_n_rows(
        df.filter(random_value < threshold), [random_value, key], size, "draw_no"
    )
