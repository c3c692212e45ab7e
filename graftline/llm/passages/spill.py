"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from graftline.llm.arrays import iter_runs


def index_dtype(length: int) -> type:
    """Return the integer dtype for the positions, substring names and LCP lengths of a text of this length."""
    return np.int32 if length < 2**27 else np.int64


@dataclass(frozen=True)
class SpillManager:
    """Spills arrays longer than ``memory`` items to files in ``folder``. Spilling is disabled if ``folder`` is None.

    Spill files are anonymous temporary files, private to one task attempt and removed whether it succeeds or fails.
    """

    folder: str | None
    memory: int

    def array(self, length: int, dtype: np.dtype | type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it needs to spill."""
        if self.folder is None or length <= self.memory:
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def chunks(self, length: int, backwards: bool = False) -> Iterator[tuple[int, int]]:
        """Return the ``(start, end)`` bounds that split an array into chunks of at most ``memory`` items."""
        starts = range(0, length, self.memory)
        return (
            (start, min(start + self.memory, length))
            for start in (reversed(starts) if backwards else starts)
        )


class AppendOnlyArray:
    """An append-only array backed by a spooled temporary file."""

    def __init__(self, spill: SpillManager, dtype: np.dtype | type | str):
        self._spill = spill
        self._dtype = np.dtype(dtype)
        self.length = 0
        max_memory_bytes = spill.memory * self._dtype.itemsize if spill.folder else 0
        self._file = tempfile.SpooledTemporaryFile(max_memory_bytes, dir=spill.folder)

    def __del__(self) -> None:
        self._file.close()

    def append(self, items: np.ndarray) -> None:
        self._file.seek(self.length * self._dtype.itemsize)
        self._file.write(items.astype(self._dtype, copy=False).tobytes())
        self.length += len(items)

    def read(self, start: int, end: int) -> np.ndarray:
        self._file.seek(start * self._dtype.itemsize)
        return np.frombuffer(
            self._file.read((end - start) * self._dtype.itemsize), self._dtype
        )

    def array(self) -> np.ndarray:
        """Return all items, memory-mapped if they have spilled to disk."""
        if self._spill.folder is None or self.length <= self._spill.memory:
            return self.read(0, self.length)
        self._file.flush()
        return np.asarray(np.memmap(self._file, self._dtype, "r", shape=self.length))


class DiskQueue:
    """A priority queue of ``(position, LCP length)`` suffix tuples, FIFO within each priority.

    Tuples are pushed and popped in batches. Each push is written as one run sorted by priority, and the queue itself
    holds only an index of run offsets in memory.
    """

    def __init__(self, spill: SpillManager, index: type):
        self._tape = AppendOnlyArray(spill, index)
        self._runs: dict[int, deque[tuple[int, int]]] = defaultdict(deque)

    def push(
        self, priorities: np.ndarray, positions: np.ndarray, lcp: np.ndarray
    ) -> None:
        order = np.argsort(priorities, kind="stable")
        priorities = priorities[order]
        base_offset = self._tape.length
        self._tape.append(np.column_stack([positions[order], lcp[order]]).ravel())
        for start, end in iter_runs(priorities):
            self._runs[int(priorities[start])].append(
                (base_offset + 2 * start, base_offset + 2 * end)
            )

    def has(self, priority: int) -> bool:
        return bool(self._runs[priority])

    def pop(
        self, priority: int, min_count: float = np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pop the oldest runs of a priority until at least ``min_count`` tuples are read or none remain."""
        popped_runs, count = [np.zeros(0, np.int64)], 0
        while self.has(priority) and count < min_count:
            popped_runs.append(self._tape.read(*self._runs[priority].popleft()))
            count += len(popped_runs[-1]) // 2
        tuples = np.concatenate(popped_runs)
        return tuples[::2], tuples[1::2]
