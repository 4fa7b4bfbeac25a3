"""Run NumPy and Arrow code over texts in slices of bounded size, and cache expensive objects across tasks."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    HASH_MULTIPLIER,
    distinct,
    flat_bytes,
    lengths_to_offsets,
)

# Intermediate arrays can be tens of times larger than the input text.
SLICE_BYTES = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BUCKET_BITS = 22


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python to 4 MB, for operations that copy whole batches."""
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, "4m")
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


def _split_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Split rows into even slices of about ``slice_bytes``. Texts are never split, so a slice may be larger."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    split_points = np.linspace(0, offsets[-1], math.ceil(offsets[-1] / slice_bytes) + 1)
    return (
        slice(*bounds)
        for bounds in pairwise(
            distinct(np.searchsorted(offsets, split_points)).tolist()
        )
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches with about ``slice_bytes`` in the ``text`` column."""
    for batch in batches:
        yield from (batch[rows] for rows in _split_by_bytes(batch["text"], slice_bytes))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that calls it per slice. Its first argument is a text array without nulls."""

    def apply_in_slices(texts: pa.Array, *other_cols: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        sliced_args = (
            [col[rows] for col in (texts, *other_cols)]
            for rows in _split_by_bytes(texts, slice_bytes)
        )
        return pa.concat_arrays([func(*args) for args in sliced_args])

    return F.arrow_udf(apply_in_slices, return_type)


def broadcast_with_worker_cache[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast bounded-size ``args`` and return a getter that builds ``factory(*args)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_build() -> T:
        # Workers reuse a broadcast value across tasks, so the built object can be cached in it.
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_or_build


def _hash_buckets(pieces: pa.Array) -> np.ndarray:
    """Assign each piece a bucket by hashing its length and eight bytes each from its start, middle and end."""
    data, offsets = flat_bytes(pieces)
    words = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lengths = np.diff(offsets)
    tail_pos = np.maximum(lengths - 8, 0)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    hashes = lengths.astype(np.uint64)
    for pos in (0, tail_pos // 2, tail_pos):
        hashes = (
            hashes ^ hashes >> 32 ^ words[offsets[:-1] + pos] << excess_bits
        ) * HASH_MULTIPLIER
    return (hashes >> 64 - _BUCKET_BITS).astype(np.intp)


class PieceCache:
    """Cache for an expensive function of short byte strings, cleared once it exceeds ``max_bytes``.

    Each call reads only the entries it needs and appends its cache misses as a block. On a hash collision, the
    older entry is evicted.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._entry_in = np.full(2**_BUCKET_BITS, -1, np.int32)
        self._blocks = [self._block(pa.array([], pa.binary()))]

    def _block(self, pieces: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"piece": pieces, "value": self._compute(pieces)})

    def _read(self, entry_ids: np.ndarray) -> pa.RecordBatch:
        """Return the cache entries at ``entry_ids``, which must be in ascending order."""
        starts = lengths_to_offsets(np.array([len(block) for block in self._blocks]))
        parts = np.split(entry_ids, np.searchsorted(entry_ids, starts[1:-1]))
        return pa.concat_batches(
            [
                block.take(part - start)
                for block, part, start in zip(self._blocks, parts, starts)
            ]
        )

    def _add(self, block: pa.RecordBatch, buckets: np.ndarray) -> None:
        """Index and append a block, merging similarly sized blocks to keep the block count low."""
        self._entry_in[buckets] = sum(map(len, self._blocks)) + np.arange(len(block))
        while self._blocks and len(self._blocks[-1]) <= 2 * len(block):
            block = pa.concat_batches([self._blocks.pop(), block])
        self._blocks.append(block)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        if sum(block.nbytes for block in self._blocks) > self._max_bytes:
            self._forget()
        encoded = pieces.dictionary_encode()
        buckets = _hash_buckets(encoded.dictionary)
        entry_ids = self._entry_in[buckets]
        candidates = np.flatnonzero(entry_ids >= 0)
        candidates = candidates[np.argsort(entry_ids[candidates])]
        cached = self._read(entry_ids[candidates])
        hits = np.flatnonzero(
            pc.equal(cached["piece"], encoded.dictionary.take(candidates))
        )
        value_idx = np.full(len(buckets), -1)
        value_idx[candidates[hits]] = hits
        misses = np.flatnonzero(value_idx < 0)
        value_idx[misses] = len(cached) + np.arange(len(misses))
        new_block = self._block(encoded.dictionary.take(misses))
        self._add(new_block, buckets[misses])
        return (
            pa.concat_arrays([cached["value"], new_block["value"]])
            .take(value_idx)
            .take(encoded.indices)
        )
