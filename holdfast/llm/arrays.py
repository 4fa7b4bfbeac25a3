"""Helpers for ragged arrays stored as a flat NumPy array with offsets, including conversion to and from Arrow."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Fibonacci hashing: the odd integer nearest to 2**64 / golden ratio. Multiplying mixes every bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_run_start = np.empty(len(values), bool)
    is_run_start[:1] = True
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def index_within_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given a mask of run starts."""
    index = np.arange(len(is_run_start))
    return index - np.maximum.accumulate(index * is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on large integer arrays."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs of true values, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def character_classes(utf8: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the character class for each UTF-8 byte. ``classify`` is called once per distinct character."""
    ascii_classes = bytes(classify(chr(code)) for code in range(128)).ljust(256)
    classes = np.frombuffer(bytearray(utf8).translate(ascii_classes), np.uint8)
    multibyte_idx = np.flatnonzero(utf8 >= 128)
    codes = code_points(utf8[multibyte_idx])
    distinct_codes = distinct(codes)
    multibyte_classes = np.array(
        [classify(chr(code)) for code in distinct_codes], np.uint8
    )
    byte_widths = 2 + (codes >= 0x800) + (codes >= 0x10000)
    classes[multibyte_idx] = np.repeat(
        multibyte_classes[np.searchsorted(distinct_codes, codes)], byte_widths
    )
    return classes


def code_points(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
