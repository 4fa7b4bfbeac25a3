"""Re-Pair compression of a sequence of token ids (Larsson and Moffat, 2000), with random access.

Each pass replaces the most frequent pairs of adjacent symbols with new symbols. All pairs whose count reaches a
fraction of the highest count are handled in the same pass; when two overlap, the more frequent one takes precedence.
"""

from dataclasses import dataclass

import numpy as np

from holdfast.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets, index_within_run

# Storing a rule takes two symbols and a length, so replacing a less frequent pair saves no space.
_MIN_COUNT = 5
_COUNT_STEP = 8
_MIN_GAIN = 0.02
_CACHED_SYMBOLS = 2**15


@dataclass(frozen=True)
class Grammar:
    """Re-Pair grammar. Symbol ``s`` indexes ``alphabet`` followed by ``rules``, and expands to ``lengths[s]`` ids."""

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap the range."""
        offsets = lengths_to_offsets(self.lengths.take(self.sequence))
        first = np.searchsorted(offsets, start, "right") - 1
        end = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:end]
        positions = offsets[first:end] - offsets[first]
        expanded = np.empty(offsets[end] - offsets[first], symbols.dtype)
        while len(symbols):
            expanded[positions] = symbols
            pairs = np.flatnonzero(symbols >= len(self.alphabet))
            (left, right), positions = (
                self.rules.take(symbols[pairs] - len(self.alphabet), axis=0).T,
                positions[pairs],
            )
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self.lengths.take(left)])
        return self.alphabet.take(
            expanded[start - offsets[first] : stop - offsets[first]]
        )

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize to little-endian arrays: 32-bit ids and lengths, and symbols in the narrowest dtype that fits."""
        symbol_dtype = _symbol_type(len(self.lengths))
        dtypes = {
            "alphabet": "<u4",
            "rules": symbol_dtype,
            "lengths": "<u4",
            "sequence": symbol_dtype,
        }
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in dtypes.items()
        }

    @classmethod
    def from_bytes(
        cls, alphabet: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> "Grammar":
        symbol_dtype = _symbol_type(len(lengths) // 4)
        pairs = np.frombuffer(rules, symbol_dtype).reshape(-1, 2)
        return cls(
            np.frombuffer(alphabet, "<u4"),
            pairs,
            np.frombuffer(lengths, "<u4"),
            np.frombuffer(sequence, symbol_dtype),
        )


def _symbol_type(n_symbols: int) -> np.dtype:
    return np.min_scalar_type(n_symbols).newbyteorder("<")


def _frequent_pairs(pairs: np.ndarray, count_cap: int) -> tuple[np.ndarray, int]:
    """Return the most frequent pairs in descending order of count, and the count threshold used."""
    sorted_pairs, lag = np.sort(pairs), _MIN_COUNT - 1
    # Most pairs are too rare for a rule, so count only those that repeat ``lag`` positions later in sorted order.
    is_frequent = np.concatenate(
        [[False], sorted_pairs[lag:] == sorted_pairs[:-lag], [False]]
    )
    starts, ends = np.flatnonzero(is_frequent[1:] != is_frequent[:-1]).reshape(-1, 2).T
    counts = ends - starts + lag
    threshold = max(_MIN_COUNT, min(count_cap, counts.max(initial=0)) // _COUNT_STEP)
    selected = np.flatnonzero(counts >= threshold)
    return (
        sorted_pairs[starts[selected[np.argsort(-counts[selected], kind="stable")]]],
        threshold,
    )


def _lookup_pair_ranks(pairs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``candidates``, or ``len(candidates)`` if it is not found.

    On a hash collision, the less frequent pair is deferred to a later pass.
    """
    pair_bits = 8 * pairs.itemsize
    hash_bits = len(candidates).bit_length() + 3
    multiplier = (HASH_MULTIPLIER >> 64 - pair_bits).astype(pairs.dtype)
    hash_table = np.zeros(2**hash_bits, np.min_scalar_type(len(candidates)))
    hash_table[candidates[::-1] * multiplier >> pair_bits - hash_bits] = np.arange(
        len(candidates)
    )[::-1]
    ranks = np.empty(len(pairs), hash_table.dtype)
    sentinel = hash_table.dtype.type(len(candidates))
    for start in range(0, len(pairs), _CACHED_SYMBOLS):
        chunk = pairs[start : start + _CACHED_SYMBOLS]
        indices = hash_table.take(chunk * multiplier >> pair_bits - hash_bits)
        np.maximum(
            indices,
            (candidates.take(indices) != chunk) * sentinel,
            out=ranks[start : start + _CACHED_SYMBOLS],
        )
    return ranks


def _select_non_overlapping_pairs(ranks: np.ndarray, n_candidates: int) -> np.ndarray:
    """Return the positions of candidate pairs that do not overlap a more frequent candidate."""
    is_selected = ranks < n_candidates
    is_selected[1:] &= ranks[1:] <= ranks[:-1]
    is_selected[:-1] &= ranks[:-1] <= ranks[1:]
    # Selected pairs can only overlap within a run of the same symbol; keep every other pair in such runs.
    overlapping = np.flatnonzero(is_selected[:-1] & is_selected[1:]) + 1
    is_selected[overlapping] = (
        index_within_run(np.diff(overlapping, prepend=-1) != 1) & 1
    )
    return np.flatnonzero(is_selected)


def _delete_positions(sequence: np.ndarray, positions: np.ndarray) -> np.ndarray:
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions] = False
    chunks = (
        slice(start, start + _CACHED_SYMBOLS)
        for start in range(0, len(sequence), _CACHED_SYMBOLS)
    )
    return np.concatenate(
        [sequence[chunk].compress(keep_mask[chunk]) for chunk in chunks]
    )


def compress(token_ids: np.ndarray) -> Grammar:
    """Replace frequent pairs until the compression gain is negligible or new symbols would overflow their dtype."""
    is_used = np.bincount(token_ids) > 0
    symbol_dtype = np.uint16 if is_used.sum() < 2**15 else np.uint32
    sequence = lengths_to_offsets(is_used).astype(symbol_dtype).take(token_ids)
    threshold = len(token_ids)
    rules = [np.zeros((0, 2), symbol_dtype)]
    lengths = np.ones(is_used.sum(), np.uint32)
    while len(sequence) > _MIN_COUNT and (
        n_free_symbols := np.iinfo(symbol_dtype).max - len(lengths)
    ):
        # Read each pair of adjacent symbols as a single integer of twice the width.
        pairs = np.ndarray(
            len(sequence) - 1,
            f"u{2 * sequence.itemsize}",
            sequence,
            strides=sequence.strides,
        ).copy()
        candidates, threshold = _frequent_pairs(pairs, threshold)
        if not len(candidates := candidates[:n_free_symbols]):
            break
        ranks = _lookup_pair_ranks(pairs, candidates)
        positions = _select_non_overlapping_pairs(ranks, len(candidates))
        selected_ranks = ranks.take(positions).astype(np.intp)
        is_repeated = np.bincount(selected_ranks, minlength=len(candidates)) > 1
        replace_mask = is_repeated.take(selected_ranks)
        positions = positions[replace_mask]
        selected_ranks = selected_ranks[replace_mask]
        rules.append(candidates[is_repeated].view(symbol_dtype).reshape(-1, 2))
        sequence[positions] = (
            (len(lengths) + lengths_to_offsets(is_repeated))
            .astype(symbol_dtype)
            .take(selected_ranks)
        )
        sequence = _delete_positions(sequence, positions + 1)
        lengths = np.append(lengths, lengths[rules[-1]].sum(axis=1, dtype=np.uint32))
        if threshold == _MIN_COUNT and len(positions) < _MIN_GAIN * len(sequence):
            break
    return Grammar(np.flatnonzero(is_used), np.concatenate(rules), lengths, sequence)
