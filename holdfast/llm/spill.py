"""Task-local arrays and a priority queue that spill to disk when they exceed a memory budget.

Spill files are anonymous temporary files in the executor's local directory, alongside Spark's own spills. They are
released with the task and are never used to persist results.
"""

import os
import tempfile
from itertools import pairwise

import numpy as np

from holdfast.llm.arrays import run_start_mask

_ABSENT = -1


def allocate_spillable_array(
    size: int, memory: int, kind: type = np.int64
) -> np.ndarray:
    """Allocate a zero-filled array, backed by a memory-mapped file if it exceeds ``memory`` 8-byte words."""
    if size * np.dtype(kind).itemsize <= 8 * memory:
        return np.zeros(size, kind)
    with tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    ) as file:
        return np.asarray(np.memmap(file, kind, "w+", shape=size))


class GrowableArray:
    """An append-only array backed by :func:`allocate_spillable_array` that doubles its capacity when full."""

    def __init__(self, memory: int, kind: type = np.int64, capacity: int = 0):
        self._memory = memory
        self._store = allocate_spillable_array(capacity, memory, kind)
        self.size = 0

    def extend(self, values: np.ndarray) -> None:
        if self.size + len(values) > len(self._store):
            resized = allocate_spillable_array(
                2 * (self.size + len(values)), self._memory, self._store.dtype
            )
            resized[: self.size] = self.values
            self._store = resized
        self._store[self.size : self.size + len(values)] = values
        self.size += len(values)

    @property
    def values(self) -> np.ndarray:
        return self._store[: self.size]


class RankQueue:
    """A priority queue of non-negative values, keyed by unique ranks from 0 to ``size - 1``.

    Only the current page of ranks is held in memory. Entries for later pages are appended to that page's region of a
    spill file and loaded in bulk when the head reaches it. Pushes are fastest when their ranks are nearly sorted.
    """

    def __init__(self, size: int, memory: int):
        self._memory = memory
        self._page = np.full(min(size, memory), _ABSENT)
        self._page_no = 0
        self._head = 0
        self._slots, self._values = (
            allocate_spillable_array(max(0, size - memory), 0, dtype)
            for dtype in (np.int32, np.int64)
        )
        self._file_ends = list(range(-memory, size - memory, memory))

    def push(self, ranks: np.ndarray, values: np.ndarray) -> None:
        if len(self._file_ends) == 1:
            self._page[ranks] = values
            return
        pages = ranks // self._memory
        for start, stop in pairwise(
            [*run_start_mask(pages).nonzero()[0].tolist(), len(pages)]
        ):
            page = int(pages[start])
            slots = ranks[start:stop] - page * self._memory
            if page == self._page_no:
                self._page[slots] = values[start:stop]
            else:
                file_slice = slice(
                    self._file_ends[page], self._file_ends[page] + stop - start
                )
                self._slots[file_slice], self._values[file_slice] = (
                    slots,
                    values[start:stop],
                )
                self._file_ends[page] = file_slice.stop

    def pop(self, max_items: int) -> np.ndarray:
        """Pop the values of up to ``max_items`` consecutive ranks, stopping at the first rank not yet pushed."""
        if self._head == self._memory and self._page_no + 1 < len(self._file_ends):
            self._turn_page()
        values = self._page[self._head : self._head + max_items]
        if len(values) and values[gap_idx := values.argmin()] == _ABSENT:
            values = values[:gap_idx]
        self._head += len(values)
        return values.copy()

    def _turn_page(self) -> None:
        file_slice = slice(
            self._page_no * self._memory, self._file_ends[self._page_no + 1]
        )
        self._page_no, self._head = self._page_no + 1, 0
        self._page.fill(_ABSENT)
        self._page[self._slots[file_slice]] = self._values[file_slice]
