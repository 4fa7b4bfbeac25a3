"""Index-level and answer-level skipping for an exact Jaccard join (Wang, Qin, Lin, Zhang and Chang, 2017).

Posting lists are grouped into blocks by set size and sorted by position, so a block scan stops at the first entry
that fails the positional filter. A set similar to a *leader* (a representative set) is not compared from scratch:
its overlaps are derived from the leader's, adjusted for the few elements in their symmetric difference.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import run_start_mask, segment_ids

# A core is a group of sets whose pairwise matches are already known. Core ids count up from this sentinel.
NO_CORE = 0

_COLUMN_BATCH_SIZE = 2_048


def overlap_lower_bound(size, threshold: Fraction):
    """Return the minimum overlap between a set of this size and any set that meets the Jaccard threshold."""
    return -(-size * threshold.numerator // threshold.denominator)


def required_pair_overlap(size, other_size, threshold: Fraction):
    """Return the overlap that two sets of these sizes need to meet the Jaccard threshold."""
    return -(
        -(size + other_size)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def probe_posting_list(
    postings: Iterable[tuple[int, int, int, int]], threshold: Fraction
) -> set[tuple[int, int]]:
    """Return the pairs of set ids in one element's posting list that pass the length and positional filters.

    Postings are (set size, core, position, set id). Each core has its own blocks, so pairs within a core are skipped.
    """
    blocks, pairs = defaultdict(list), set()
    for size, core, position, set_id in sorted(postings):
        blocks[size, core].append((position, set_id))
    keys = list(blocks)
    for block_idx, ((size, core), block) in enumerate(blocks.items()):
        for other_size, other_core in keys[
            bisect_left(keys, (overlap_lower_bound(size, threshold),)) : block_idx + 1
        ]:
            if core == other_core != NO_CORE:
                continue
            min_overlap = required_pair_overlap(size, other_size, threshold)
            other_block = blocks[other_size, other_core]
            candidates = block[: bisect_left(block, (size - min_overlap + 1,))]
            if not candidates:
                break
            other_candidates = other_block[
                : bisect_left(other_block, (other_size - min_overlap + 1,))
            ]
            pairs.update(
                (min(a, b), max(a, b))
                for _, a in candidates
                for _, b in other_candidates
                if a != b
            )
    return pairs


def _isin_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )


def choose_medoid(sets: list[np.ndarray]) -> np.ndarray:
    """Return the set with the smallest total symmetric difference from the others."""
    if len(sets) <= 2:
        return sets[0]
    _, element_idx, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    return sets[
        np.bincount(
            segment_ids([len(elements) for elements in sets]),
            2 * counts[element_idx] - len(sets),
        ).argmax()
    ]


class RelatedSets:
    """Sets delta-encoded against a sorted, non-empty ``leader``; ``changes`` holds their concatenated deltas."""

    def __init__(self, leader: np.ndarray, changes: np.ndarray, n_changes: np.ndarray):
        order = np.argsort(changes)
        self.leader = leader
        self.changes = changes[order]
        self.members = segment_ids(n_changes)[order]
        self.signs = np.where(_isin_sorted(leader, self.changes), -1, 1)
        self.sizes = len(leader) + np.bincount(
            self.members, self.signs, len(n_changes)
        ).astype(np.int64)

    @classmethod
    def of(cls, leader: pa.Array, changes: pa.ListArray) -> Self:
        """Build from the stored Arrow representation, which has one list of changes per set."""
        return cls(
            leader.to_numpy(),
            changes.flatten().to_numpy(),
            changes.value_lengths().to_numpy(),
        )

    def consensus(self) -> np.ndarray:
        """Return the leader after applying the changes shared by a majority of the sets."""
        elements, counts = np.unique(self.changes, return_counts=True)
        return np.setxor1d(
            self.leader, elements[2 * counts > len(self.sizes)], assume_unique=True
        )

    def margins(self, centre: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return a margin per set; two sets are guaranteed to meet the threshold if their margins sum to at least 0.

        Sets containing ``a`` and ``b`` elements of the sorted ``centre`` overlap by at least ``a + b - len(centre)``.
        """
        overlaps = _isin_sorted(centre, self.leader).sum() + self._gains(centre).astype(
            np.int64
        )
        numerator, denominator = threshold.as_integer_ratio()
        return (2 * overlaps - len(centre)) * (
            numerator + denominator
        ) - 2 * numerator * self.sizes

    def _gains(self, other: np.ndarray) -> np.ndarray:
        """Return each set's overlap with ``other`` minus the leader's overlap with it."""
        return np.bincount(
            self.members,
            self.signs * _isin_sorted(other, self.changes),
            len(self.sizes),
        )

    def _sign_matrix(self, elements: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.sizes), len(elements)), np.float32)
        mask = _isin_sorted(elements, self.changes)
        matrix[self.members[mask], np.searchsorted(elements, self.changes[mask])] = (
            self.signs[mask]
        )
        return matrix

    def links(self, other: "RelatedSets", threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of the (``self``, ``other``) pairs that meet the threshold, excluding self-pairs."""
        leader_overlaps = _isin_sorted(self.leader, other.leader).sum() + other._gains(
            self.leader
        )
        overlaps = leader_overlaps + self._gains(other.leader)[:, None].astype(float)
        # Correct for elements that appear in the deltas of both sets in a pair.
        shared_changes = np.intersect1d(
            self.changes,
            (
                self.changes[~run_start_mask(self.changes)]
                if other is self
                else other.changes
            ),
        )
        for offset in range(0, len(shared_changes), _COLUMN_BATCH_SIZE):
            elements = shared_changes[offset : offset + _COLUMN_BATCH_SIZE]
            overlaps += self._sign_matrix(elements) @ other._sign_matrix(elements).T
        adjacency = overlaps >= required_pair_overlap(
            self.sizes[:, None], other.sizes, threshold
        )
        if other is self:
            np.fill_diagonal(adjacency, False)
        return adjacency


def bipartite_component_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with the smallest id in its connected component."""
    while True:
        new_column_ids = (
            np.where(adjacency, row_ids[:, None], column_ids)
            .min(axis=0)
            .clip(max=column_ids)
        )
        new_row_ids = (
            np.where(adjacency, new_column_ids, row_ids[:, None])
            .min(axis=1)
            .clip(max=row_ids)
        )
        if (new_row_ids == row_ids).all():
            return new_row_ids, new_column_ids
        row_ids, column_ids = new_row_ids, new_column_ids
