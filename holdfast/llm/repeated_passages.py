"""Exact substring deduplication: remove all repeated passages from a corpus using one suffix array per shard.

A *window* is a substring of the minimum duplicate length. A suffix array only finds duplicates within its shard,
so the corpus is sharded by content. Each window has an *anchor* (a minimizer, i.e. a substring selected by content
alone), and consecutive windows sharing an anchor form an *excerpt*. Identical windows always have identical anchors.

Duplicate excerpts are counted without shuffling their text, and excerpts with a unique anchor skip comparison.
The rest are sharded by anchor and suffix-sorted with external-memory induced sorting; adjacent suffixes whose common
prefix spans a full window are duplicates. Skewed anchors, such as those at the boundary of a widely quoted passage,
are split using progressively longer anchors, up to the full window.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from holdfast.llm.arrays import (
    HASH_MULTIPLIER,
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    run_start_mask,
    ragged_range,
    struct_array,
    find_true_runs,
)
from holdfast.llm.batches import slice_batches, make_text_udf
from holdfast.llm.documents import row_key
from holdfast.llm.induced_sorting import MAX_PREFIX, sorted_suffixes
from holdfast.llm.spill import GrowableArray, allocate_spillable_array
from holdfast.runtime import (
    truncate_lineage,
    materialize_durable,
    get_shuffle_partitions,
    get_task_count,
    temporary_results,
)

# A piece is a whole document or an excerpt, keyed by the document key and its start offset in that document.
_PIECE_COLUMNS = ["id", "check", "piece"]
_WINDOW_COLUMNS = ["id", "check", "copies", "start", "stop"]
_ANCHOR_BLOCK = 2**15
_EXCERPTS_PER_BATCH = 4_096
_NO_WINDOW, _WINDOW, _REPEAT = range(3)


def _anchor_positions(data: np.ndarray, length: int, anchor_length: int) -> np.ndarray:
    """Return each window's anchor position: the leftmost candidate with the minimum prefix hash."""
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    prefixes = as_strided(padded[:8].view("<u8"), (len(padded) - 7,), (1,))
    n_candidates = length - anchor_length + 1
    anchors = np.empty(len(data), np.int32)
    for offset in range(0, len(data), _ANCHOR_BLOCK):
        block = anchors[offset : offset + _ANCHOR_BLOCK]
        hashes = prefixes[offset : offset + len(block) + n_candidates - 1] * (
            HASH_MULTIPLIER << 8 * max(0, 8 - anchor_length)
        )
        # Pack the hash into the high 16 bits and the position into the low 16, so the minimum also gives the argmin.
        minima = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
            len(hashes), dtype=np.uint32
        )
        span = 1
        while step := min(span, n_candidates - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        block[:] = (minima & 0xFFFF) + offset
    return anchors


def _hash_ranges(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    substrings = map(data.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, substrings), np.uint64, len(starts)).view(
        np.int64
    )


def _deduplicate_excerpts(
    pieces: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return each distinct excerpt's ``anchor``, count (``copies``) and the window range of one occurrence."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = flat_bytes(batch["text"])
            anchors = _anchor_positions(data, length, anchor_length)
            window_ends = offsets[1:] - length + 1
            is_boundary = np.append(run_start_mask(anchors), True)
            is_boundary[offsets] = is_boundary[window_ends] = True
            bounds = np.flatnonzero(is_boundary)
            rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
            has_full_window = bounds[:-1] < window_ends[rows]
            rows, starts, stops, raw = (
                rows[has_full_window],
                bounds[:-1][has_full_window],
                bounds[1:][has_full_window],
                data.tobytes(),
            )
            shift = (batch["piece"].to_numpy() - offsets[:-1])[rows]
            excerpt_columns = {
                "anchor": _hash_ranges(
                    raw, anchors[starts], anchors[starts] + anchor_length
                ),
                "digest": _hash_ranges(raw, starts, stops + length - 1),
                "start": (starts + shift).astype(np.int32),
                "stop": (stops + shift).astype(np.int32),
            }
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in (*_PIECE_COLUMNS, "copies")}
                | excerpt_columns
            )

    excerpts = pieces.mapInArrow(
        extract_excerpts,
        "id bigint, check bigint, piece int, copies bigint, anchor bigint, digest bigint, start int, stop int",
    )
    first_occurrence = (
        F.first(name).alias(name) for name in (*_PIECE_COLUMNS, "start", "stop")
    )
    return (
        excerpts.groupBy("anchor", "digest")
        .agg(F.sum("copies").alias("copies"), *first_occurrence)
        .drop("digest")
    )


def _find_candidate_excerpts(
    excerpts: DataFrame, pieces: DataFrame, length: int
) -> DataFrame:
    """Return the excerpts that need comparison, with their ``text`` and their anchor's excerpt count (``rivals``)."""
    shared_anchors = excerpts.groupBy("anchor").agg(
        F.count("*").alias("rivals"), F.min("copies").alias("fewest")
    )
    shared_anchors = truncate_lineage(
        shared_anchors.filter("rivals > 1 AND fewest = 1").drop("fewest")
    )
    candidates = excerpts.join(shared_anchors.hint("shuffle_hash"), "anchor")
    text = F.expr(f"substring(text, start - piece + 1, stop - start + {length - 1})")
    return candidates.join(pieces.drop("copies"), _PIECE_COLUMNS).withColumn(
        "text", text
    )


def _covered_ranges(
    starts: np.ndarray, stops: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges where the summed weight of the input ranges is positive."""
    points, point_idx = np.unique(np.concatenate([starts, stops]), return_inverse=True)
    is_covered = (
        np.bincount(point_idx, np.concatenate([weights, -weights])).cumsum() > 0
    )
    bounds = points[np.diff(is_covered, prepend=False)]
    return bounds[::2], bounds[1::2]


def _remove_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return ``data`` without the given byte ranges, which must be in ascending order."""
    lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    return data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]


class _Shard:
    """Excerpts concatenated into one text. Contiguous excerpts, as in a long run, share their overlapping bytes."""

    def __init__(self, excerpts: Iterable[pa.RecordBatch], length: int, memory: int):
        text = GrowableArray(memory, np.uint8)
        locations = GrowableArray(memory)
        for batch in excerpts:
            ids, checks, copies, starts, stops = (
                batch[name].to_numpy() for name in _WINDOW_COLUMNS
            )
            is_contiguous = np.append(
                False,
                (np.diff(ids) == 0)
                & (np.diff(checks) == 0)
                & (starts[1:] == stops[:-1]),
            )
            data, offsets = flat_bytes(batch["text"])
            overlaps = is_contiguous * (length - 1)
            shard_starts = text.size + offsets[:-1] - np.cumsum(overlaps)
            locations.extend(
                np.column_stack(
                    [
                        ids,
                        checks,
                        copies,
                        starts,
                        shard_starts,
                        shard_starts + stops - starts,
                    ]
                ).ravel()
            )
            text.extend(_remove_ranges(data, offsets[:-1], offsets[:-1] + overlaps))
        text.extend(np.zeros(length, np.uint8))
        self.text = text.values
        self.length = length
        self.memory = memory
        rows = locations.values.reshape(-1, 6)
        self.places = [
            rows[i : i + _EXCERPTS_PER_BATCH].T
            for i in range(0, len(rows), _EXCERPTS_PER_BATCH)
        ]

    def _marks(self) -> np.ndarray:
        """Label each position as the start of a unique window, a repeated window, or no window."""
        labels = allocate_spillable_array(len(self.text), self.memory, np.uint8)
        for *_, shard_starts, shard_stops in self.places:
            labels[ragged_range(shard_starts, shard_stops - shard_starts)] = _WINDOW
        group, last_group, last_position = 0, -1, 0
        for positions, lcp in sorted_suffixes(self.text, self.length, self.memory):
            groups = group + np.cumsum(lcp < self.length)
            windows = np.flatnonzero(labels[positions] != _NO_WINDOW)
            group = groups[-1]
            positions = np.append(last_position, positions[windows])
            groups = np.append(last_group, groups[windows])
            duplicate_idx = np.flatnonzero(groups[1:] == groups[:-1])
            labels[positions[duplicate_idx]] = labels[positions[duplicate_idx + 1]] = (
                _REPEAT
            )
            last_position = positions[-1]
            last_group = groups[-1]
        return labels

    def repeats(self) -> Iterator[pa.RecordBatch]:
        """Yield the ranges of repeated windows in each excerpt, as document offsets."""
        labels = self._marks()
        for *passthrough, doc_starts, shard_starts, shard_stops in self.places:
            starts, stops = find_true_runs(
                labels[shard_starts[0] : shard_stops[-1]] == _REPEAT,
                shard_starts - shard_starts[0],
            )
            rows = np.searchsorted(shard_starts - shard_starts[0], starts, "right") - 1
            shift = (doc_starts + shard_starts[0] - shard_starts)[rows]
            yield pa.record_batch(
                [
                    *(column[rows] for column in passthrough),
                    starts + shift,
                    stops + shift,
                ],
                _WINDOW_COLUMNS,
            )


def _find_repeated_windows(
    candidates: DataFrame, length: int, shard_bytes: int, memory: int
) -> DataFrame:
    """Find repeated windows by partitioning on anchor and suffix-sorting each partition one shard at a time."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start:stop]
            for batch in batches
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(batch["shard"].to_numpy())), len(batch)]
            )
        )
        for _, excerpts in groupby(chunks, lambda chunk: chunk["shard"][0]):
            yield from _Shard(excerpts, length, memory).repeats()

    spark = candidates.sparkSession
    n_bytes = (
        candidates.select(F.sum(F.col("stop") - F.col("start") + length)).first()[0]
        or 1
    )
    n_tasks = min(
        get_shuffle_partitions(spark), get_task_count(spark, n_bytes, shard_bytes)
    )
    shard = F.pmod("anchor", F.lit(math.ceil(n_bytes / n_tasks / shard_bytes))).alias(
        "shard"
    )
    sharded = candidates.repartition(n_tasks, "anchor").select(
        shard, *_WINDOW_COLUMNS, "text"
    )
    sharded = sharded.sortWithinPartitions("shard", "id", "check", "start")
    return sharded.mapInArrow(
        search_shards, ", ".join(f"{name} bigint" for name in _WINDOW_COLUMNS)
    )


def _to_weighted_ranges(windows: DataFrame, weight: int) -> DataFrame:
    return windows.filter("copies = 1").selectExpr(
        "id",
        "check",
        f"struct(int(start) AS start, int(stop) AS stop, {weight} AS weight) AS windows",
    )


def _unique_windows(
    documents: DataFrame, length: int, shard_bytes: int, max_rivals: int, memory: int
) -> DataFrame:
    """Return each document's weighted ``windows`` ranges, which sum to 1 for unique windows and 0 elsewhere.

    Windows of an excerpt that occurs once are assumed unique until a suffix array or a longer anchor finds a duplicate.
    This avoids joining results back to every occurrence of a frequent excerpt.
    """
    pieces = documents.filter(F.length("text") >= length).selectExpr(
        "id", "check", "0 AS piece", "1L AS copies", "text"
    )
    ranges = None
    for anchor_length in sorted({max(1, length // 3), max(1, 3 * length // 4), length}):
        excerpts = truncate_lineage(
            _deduplicate_excerpts(pieces, length, anchor_length)
        )
        ranges = (
            _to_weighted_ranges(excerpts, 1)
            if ranges is None
            else ranges.union(_to_weighted_ranges(excerpts, 1))
        )
        if anchor_length == length:
            break
        candidates = truncate_lineage(
            _find_candidate_excerpts(excerpts, pieces, length)
        )
        skewed = candidates.filter(F.col("rivals") > max_rivals)
        repeats = _find_repeated_windows(
            candidates.filter(F.col("rivals") <= max_rivals),
            length,
            shard_bytes,
            memory,
        )
        ranges = ranges.union(truncate_lineage(_to_weighted_ranges(repeats, -1))).union(
            _to_weighted_ranges(skewed, -1)
        )
        if skewed.isEmpty():
            break
        pieces = skewed.selectExpr("id", "check", "start AS piece", "copies", "text")
    # A document's ranges are spread across all tasks, so map-side aggregation would not reduce the shuffle.
    return (
        ranges.repartition("id", "check")
        .groupBy("id", "check")
        .agg(F.collect_list("windows").alias("windows"))
    )


def _remove_repeats(texts: pa.Array, unique_windows: pa.Array, length: int) -> pa.Array:
    data, offsets = flat_bytes(texts)
    starts, stops, weights = (
        field.to_numpy() for field in unique_windows.flatten().flatten()
    )
    # Space the texts 2**32 apart so that ranges from different texts never merge.
    base_offsets = np.arange(len(texts)) << 32
    shift = np.repeat(base_offsets, unique_windows.value_lengths().fill_null(0))
    n_windows = np.diff(offsets) - length + 1
    starts, stops = _covered_ranges(
        np.concatenate([base_offsets, starts + shift]),
        np.concatenate([base_offsets + n_windows.clip(min=0), stops + shift]),
        np.concatenate([np.ones(len(texts)), -weights]),
    )
    starts, stops = _covered_ranges(starts, stops + length - 1, np.ones(len(starts)))
    text_idx = starts >> 32
    starts = starts - base_offsets[text_idx]
    stops = stops - base_offsets[text_idx]
    range_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    retained_bytes = _remove_ranges(
        data, offsets[text_idx] + starts, offsets[text_idx] + stops
    )
    return struct_array(
        removed=list_array(struct_array(start=starts, end=stops), range_offsets),
        kept=binary_array(
            retained_bytes, offsets - lengths_to_offsets(stops - starts)[range_offsets]
        ),
    )


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 200,
    *,
    shard_bytes: int = 3 * 2**20,
    max_rivals: int = 4_096,
    memory: int = 2**20,
) -> DataFrame:
    """Remove every occurrence, including the first, of each repeated substring of ``length`` bytes.

    Returns ``doc_id``, the UTF-8 size ``n_bytes``, the maximal ``removed`` byte ranges, and the ``kept`` bytes, which
    may end mid-character. Matches are computed on the original input; they may overlap or occur within one document,
    but never span documents. Nothing is removed from null or short texts. Duplicate rows match each other.

    Each shard holds about ``shard_bytes`` and at most ``max_rivals`` excerpts per anchor. Each of its queues and arrays
    spills to disk beyond ``memory`` 8-byte words. These three tuning parameters do not affect the result.
    """
    if not 1 <= length <= MAX_PREFIX:
        raise ValueError(f"length must be from 1 to {MAX_PREFIX}")
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    documents = docs.select(row_key(), "doc_id", text).select("key.*", "doc_id", "text")
    with temporary_results(docs.sparkSession):
        unique_windows = materialize_durable(
            _unique_windows(documents, length, shard_bytes, max_rivals, memory),
            "unique-windows",
        )
    remove_repeats_udf = make_text_udf(
        lambda texts, windows: _remove_repeats(texts, windows, length),
        "removed array<struct<start bigint, end bigint>>, kept binary",
    )
    return (
        documents.join(unique_windows, ["id", "check"], "left")
        .select(
            "doc_id",
            F.length("text").cast("bigint").alias("n_bytes"),
            remove_repeats_udf("text", "windows").alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.*")
    )
