"""External-memory suffix array and longest common prefix (LCP) construction by induced sorting.

A suffix is *L-type* if it is greater than the next suffix and *S-type* otherwise. A *leftmost S-type (LMS)* suffix is
an S-type suffix that directly follows an L-type one. Given the sorted LMS suffixes, an ascending scan induces the
order of the L-type suffixes and a descending scan that of the S-type suffixes (Nong, Zhang and Chan, 2009). The LMS
suffixes are sorted by recursing on a reduced text. Both scans pass (position, LCP) entries through a disk-backed
:class:`RankQueue` (Bingmann, Fischer and Osipov, 2013). LCPs of the LMS suffixes are computed directly from the text
(Fischer, 2011).

Texts and counters larger than ``memory`` words are memory-mapped. Everything else is streamed in batches.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.arrays import run_start_mask, ragged_range
from holdfast.llm.spill import GrowableArray, RankQueue, allocate_spillable_array

# Batches of suffix positions, paired with each suffix's LCP with the previous suffix in the stream.
Suffixes = Iterable[tuple[np.ndarray, np.ndarray | int]]

MAX_PREFIX = 2**15 - 2

_BATCH_BITS = 13
_BATCH = 2**_BATCH_BITS
_RUN_STEPS = 32
# A queue entry is packed into one integer: the position, a 15-bit LCP, and a 1-bit flag for the seeds of a scan.
_POSITION_SHIFT = 16


class _PrefixTracker:
    """Computes LCP values, capped at ``limit``, during one induction scan of a byte string.

    The LCP of two suffixes induced consecutively into the same bucket is one plus the minimum LCP scanned between
    the two suffixes that induced them.
    """

    def __init__(self, padded: np.ndarray, limit: int, step: int):
        self._windows = sliding_window_view(padded, limit)
        self._size = len(padded) - limit
        self._limit = limit
        self._last = 1
        self._least_since = np.full(256, -1, np.int16)
        if step > 0:
            # The last suffix is induced by the implicit end-of-text sentinel.
            self._least_since[padded[self._size - 1]] = 0

    def _measure(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mismatches = self._windows[left] != self._windows[right]
        first_mismatch = mismatches.argmax(axis=1)
        lcp = np.where(
            mismatches[np.arange(len(first_mismatch)), first_mismatch],
            first_mismatch,
            self._limit,
        )
        return np.minimum(lcp, self._size - np.maximum(left, right))

    def measured(self, suffixes: Suffixes) -> Suffixes:
        prev_position = self._size
        for positions, _ in suffixes:
            yield positions, self._measure(
                positions, np.append(prev_position, positions[:-1])
            )
            prev_position = positions[-1]

    def of_popped(self, entries: np.ndarray) -> np.ndarray:
        previous, self._last = np.append(self._last, entries[:-1]), entries[-1]
        # Seeds were enqueued in reverse order, so each stores its LCP with the next seed in this scan.
        lcp = (np.where(entries & 1, previous, entries) >> 1 & 0x7FFF).astype(np.int16)
        boundaries = np.flatnonzero(entries & ~previous & 1)
        lcp[boundaries] = self._measure(
            entries[boundaries] >> _POSITION_SHIFT,
            previous[boundaries] >> _POSITION_SHIFT,
        )
        return lcp

    def of_induced(
        self, lcp: np.ndarray, sources: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the LCPs of induced suffixes. ``sources`` are indices into ``lcp``, grouped by induced ``symbols``."""
        padded_lcp = np.append(lcp, np.int16(self._limit))
        is_first = run_start_mask(symbols)
        min_lcp = np.roll(np.minimum.reduceat(padded_lcp, sources + 1), 1)
        min_lcp[is_first] = np.minimum(
            self._least_since[symbols[is_first]],
            np.minimum.accumulate(lcp)[sources[is_first]],
        )
        is_last = np.roll(is_first, -1)
        np.minimum(self._least_since, lcp.min(), out=self._least_since)
        self._least_since[symbols[is_last]] = np.minimum.accumulate(padded_lcp[::-1])[
            ::-1
        ][sources[is_last] + 1]
        return np.minimum(min_lcp + 1, self._limit)


def _pack_entries(
    positions: np.ndarray, lcp: np.ndarray | int, seed_flag: int
) -> np.ndarray:
    return positions << _POSITION_SHIFT | (np.int64(lcp) << 1 | seed_flag)


def _sort_by_symbol(
    symbols: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort batch indices by symbol and return the sorted symbols and indices."""
    if symbols.itemsize == 1:
        order = symbols.argsort(kind="stable")
        return symbols.take(order), indices.take(order)
    keys = symbols << _BATCH_BITS | indices
    keys.sort()
    return keys >> _BATCH_BITS, keys & _BATCH - 1


def _assign_ranks(counters: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Assign consecutive ranks to the grouped ``symbols``, advancing each symbol's counter in place."""
    bounds = np.append(run_start_mask(symbols).nonzero()[0], len(symbols))
    unique_symbols = symbols.take(bounds[:-1])
    sizes = bounds[1:] - bounds[:-1]
    start_ranks = counters.take(unique_symbols)
    counters.put(unique_symbols, start_ranks + sizes)
    return (start_ranks - bounds[:-1]).repeat(sizes) + np.arange(len(symbols))


def _coalesce_batches(
    batches: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Merge consecutive small batches, which arise because a scan often has to wait for a suffix it just induced."""
    buffered, size = [], 0
    for batch in batches:
        if size + len(batch[0]) > _BATCH:
            yield tuple(map(np.concatenate, zip(*buffered)))
            buffered, size = [], 0
        buffered.append(batch)
        size += len(batch[0])
    yield tuple(map(np.concatenate, zip(*buffered)))


def _suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank the suffixes of a short text by prefix doubling. This is the base case of the recursion."""
    ranks = text.copy()
    prefix_len = 1
    bits = len(text).bit_length()
    while ranks.max() + 1 < len(ranks):
        keys = ranks << bits
        keys[:-prefix_len] += ranks[prefix_len:] + 1
        # Packing the indices into the keys and sorting those is several times faster than argsort.
        order = (
            np.sort(keys << bits | np.arange(len(keys))) & 2**bits - 1
            if 3 * bits < 64
            else keys.argsort()
        )
        ranks[order], prefix_len = (
            run_start_mask(keys.take(order)).cumsum() - 1,
            2 * prefix_len,
        )
    return ranks


def _induce_along_runs(text: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Build queue entries for ``positions`` and the suffixes they would induce along runs of their first symbol.

    ``positions`` must be the only pending suffixes in their bucket. A scan that does not track LCPs reuses the LCP
    field to flag suffixes whose predecessor has already been enqueued this way.
    """
    candidates = positions - np.arange(_RUN_STEPS)[:, None]
    in_run = np.logical_and.accumulate(
        (text.take(candidates, mode="clip") == text[positions[0]]) & (candidates >= 0)
    )
    predecessor_queued = np.zeros_like(in_run)
    predecessor_queued[:-1] = in_run[1:]
    return _pack_entries(candidates[in_run], predecessor_queued[in_run], 0)


def _induction_scan(
    text: np.ndarray,
    counts: np.ndarray,
    seeds: Suffixes,
    step: int,
    memory: int,
    tracker: _PrefixTracker | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pop suffixes in ascending (``step`` 1) or descending (-1) order, enqueuing predecessors that come later.

    ``counts`` is the number of suffixes the scan visits in each bucket. ``seeds`` must be in reverse scan order.
    Yields positions, LCPs, and a mask that is true for induced suffixes and false for seeds.
    """
    tails = allocate_spillable_array(len(counts), memory)
    heads = allocate_spillable_array(len(counts), memory)
    np.cumsum(counts[::step], out=tails[::step])
    np.subtract(tails, counts, out=heads)
    # Seeds fill each bucket backwards from its tail, so the tail counters are stored negated.
    np.subtract(1, tails, out=tails)
    queue = RankQueue(int(counts.sum()), memory)
    for positions, lcp in seeds:
        symbols, order = _sort_by_symbol(
            text.take(positions), np.arange(len(positions))
        )
        queue.push(
            -_assign_ranks(tails, symbols),
            _pack_entries(positions, lcp if tracker else 0, 1).take(order),
        )
    if step > 0:
        queue.push(heads[text[-1:]], _pack_entries(np.array([len(text) - 1]), 0, 0))
        heads[text[-1]] += 1

    zero_lcp, n_popped = np.zeros(_BATCH, np.int16), 0
    while len(entries := queue.pop(_BATCH)):
        positions = entries >> _POSITION_SHIFT
        is_seed = entries & 1
        n_popped = n_popped + len(entries)
        preceding = text.take(positions - 1)
        current = text.take(positions)
        deltas = np.subtract(*(preceding, current)[::step], dtype=np.int64)
        # A predecessor with an equal symbol is also induced, unless the suffix is a seed or its run is already queued.
        sources = (
            (deltas >= (is_seed if tracker else entries & 3)) & (positions > 0)
        ).nonzero()[0]
        symbols, sources = _sort_by_symbol(preceding.take(sources), sources)
        lcp = zero_lcp[: len(entries)]
        induced = positions.take(sources) - 1 << _POSITION_SHIFT
        if tracker:
            lcp = tracker.of_popped(entries)
            induced |= _pack_entries(0, tracker.of_induced(lcp, sources, symbols), 0)
        elif (
            heads[current[-1]] == n_popped
            and 0 < (at_head := symbols == current[-1]).sum() <= _BATCH // _RUN_STEPS
        ):
            run_entries = _induce_along_runs(text, induced[at_head] >> _POSITION_SHIFT)
            symbols = np.append(
                symbols[~at_head], np.full(len(run_entries), current[-1])
            )
            induced = np.append(induced[~at_head], run_entries)
        queue.push(_assign_ranks(heads, symbols), induced)
        yield positions, lcp, is_seed == 0


class _RecursionLevel:
    """The text at one recursion level, with its LMS positions (``valleys``) and per-symbol bucket sizes."""

    def __init__(self, text: np.ndarray, alphabet: int, memory: int):
        self.text, self.memory = text, memory
        self.all_counts = allocate_spillable_array(alphabet, memory)
        self.ascent_counts = allocate_spillable_array(alphabet, memory)
        lms_positions = GrowableArray(memory, capacity=min(len(text) // 2, memory))
        run_start = 0
        prev_is_l_type = False
        for offset in range(0, len(text), _BATCH):
            block = text[offset : offset + _BATCH + 1].astype(np.int64)
            deltas = (
                np.diff(block) if len(block) > _BATCH else np.diff(block, append=-1)
            )
            if len(run_ends := np.flatnonzero(deltas)):
                is_l_type = deltas[run_ends] < 0
                starts = np.append(run_start, offset + run_ends + 1)
                is_lms = ~is_l_type & np.append(prev_is_l_type, is_l_type[:-1])
                np.add.at(self.all_counts, block[run_ends], np.diff(starts))
                np.add.at(
                    self.ascent_counts,
                    block[run_ends],
                    np.where(is_l_type, np.diff(starts), is_lms),
                )
                lms_positions.extend(starts[:-1][is_lms])
                run_start = starts[-1]
                prev_is_l_type = is_l_type[-1]
        self.valleys = lms_positions.values

    def induce(
        self,
        lms_suffixes: Suffixes,
        l_tracker: _PrefixTracker | None = None,
        s_tracker: _PrefixTracker | None = None,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Induce all suffixes in descending order from the LMS suffixes in descending order."""
        ascending = _coalesce_batches(
            _induction_scan(
                self.text, self.ascent_counts, lms_suffixes, 1, self.memory, l_tracker
            )
        )
        l_suffixes = (
            (positions.compress(induced), lcp.compress(induced))
            for positions, lcp, induced in ascending
        )
        return _coalesce_batches(
            _induction_scan(
                self.text, self.all_counts, l_suffixes, -1, self.memory, s_tracker
            )
        )

    def _names(self) -> tuple[np.ndarray, int]:
        """Return the lexicographic name (rank) of each LMS substring and the number of distinct names."""
        text, lms_positions = self.text, self.valleys
        sorted_lms = GrowableArray(self.memory, capacity=len(lms_positions))
        lms_lookup = allocate_spillable_array(
            len(text) // 2 + 1, self.memory, np.min_scalar_type(len(lms_positions))
        )
        batches = [
            slice(i, min(i + _BATCH, len(lms_positions)))
            for i in range(0, len(lms_positions), _BATCH)
        ]
        for batch in batches:
            lms_lookup[lms_positions[batch] >> 1] = np.arange(batch.start, batch.stop)
        for positions, _, is_s_type in self.induce(
            (lms_positions[batch], 0) for batch in batches
        ):
            s_starts = positions.compress(is_s_type)
            sorted_lms.extend(
                s_starts.compress(
                    (text.take(s_starts - 1) > text.take(s_starts)) & (s_starts > 0)
                )
            )

        names = allocate_spillable_array(len(lms_positions), self.memory)
        n_names = 0
        for batch in batches:
            starts = sorted_lms.values[::-1][max(0, batch.start - 1) : batch.stop]
            lms_indices = lms_lookup.take(starts >> 1)
            # The last LMS substring reaches the end of the text and is unique. It is the only one given length 1.
            lengths = (
                lms_positions[np.minimum(lms_indices + 1, len(lms_positions) - 1)]
                - starts
                + 1
            )
            is_new = run_start_mask(lengths)
            ties = np.flatnonzero(~is_new)
            current = ragged_range(starts[ties], lengths[ties])
            substring_ids = ties.repeat(lengths[ties])
            previous = current - np.diff(starts, prepend=0).take(substring_ids)
            is_new[
                substring_ids.compress(text.take(current) != text.take(previous))
            ] = True
            is_new[0] = not batch.start
            names[lms_indices] = n_names - 1 + np.cumsum(is_new)
            n_names += int(is_new.sum())
        return names, n_names

    def sorted_valleys(self) -> Suffixes:
        """Return the LMS suffixes in descending order."""
        names, n_names = self._names()
        if n_names < len(names) and 2 * len(names) > self.memory:
            reduced = _RecursionLevel(names, n_names, self.memory)
            return (
                (self.valleys[indices], 0)
                for indices, _, _ in reduced.induce(reduced.sorted_valleys())
            )
        ascending = allocate_spillable_array(len(names), self.memory)
        ascending[_suffix_ranks(names) if n_names < len(names) else names] = (
            self.valleys
        )
        return (
            (ascending[::-1][i : i + _BATCH], 0) for i in range(0, len(names), _BATCH)
        )


def sorted_suffixes(padded: np.ndarray, limit: int, memory: int) -> Suffixes:
    """Stream the suffix array of a byte string in descending order, with LCP values capped at ``limit``.

    ``padded`` must hold at least one byte of text, followed by ``limit`` padding bytes whose values are ignored.
    """
    level = _RecursionLevel(padded[:-limit], 256, memory)
    l_tracker = _PrefixTracker(padded, limit, 1)
    s_tracker = _PrefixTracker(padded, limit, -1)
    return (
        (positions, lcp)
        for positions, lcp, _ in level.induce(
            l_tracker.measured(level.sorted_valleys()), l_tracker, s_tracker
        )
    )
