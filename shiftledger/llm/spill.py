"""Arrays and a priority queue that spill to disk when too large for a task's memory.

Like Spark's own spill files, these files are private to one task attempt. They are anonymous
temporary files in the executor's local directory and are deleted with the task, so a retry starts
from scratch.
"""

from __future__ import annotations

import heapq
import os
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

BATCH_ITEMS = 1 << 18


@dataclass(frozen=True)
class Workspace:
    """Array allocator that spills arrays of more than ``batch`` items to disk."""

    batch: int = BATCH_ITEMS

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the batch size."""
        if size <= self.batch:
            return np.zeros(size, dtype)
        with _create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def slices(self, size: int) -> list[slice]:
        """Split ``size`` items into consecutive slices of at most one batch each."""
        return [
            slice(start, min(start + self.batch, size))
            for start in range(0, size, self.batch)
        ]


class DiskQueue:
    """A disk-backed min-priority queue of array rows, FIFO within each priority.

    Buffers up to one batch of rows in memory and spills the rest to a file.
    """

    def __init__(self, workspace: Workspace, row_type: DTypeLike):
        self._batch = workspace.batch
        self._row_type = np.dtype(row_type)
        self._priorities: list[int] = []
        # Each run is (length, rows) if in memory, or (length, file offset) if spilled.
        self._runs: dict[int, deque[tuple[int, np.ndarray | int]]] = {}
        self._file: BinaryIO | None = None
        self._in_memory = 0
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def __contains__(self, priority: int) -> bool:
        return priority in self._runs

    def push(self, priorities: np.ndarray, rows: np.ndarray) -> None:
        """Enqueue each row with its corresponding priority."""
        order = np.argsort(priorities, kind="stable")
        priorities = priorities[order]
        rows = rows.take(order, axis=0)
        boundaries = (np.flatnonzero(priorities[1:] != priorities[:-1]) + 1).tolist()
        for start, end in zip([0, *boundaries], [*boundaries, len(rows)]):
            if end > start:
                self._append(int(priorities[start]), rows[start:end])

    def pop(self, priority: int, whole: bool = False) -> np.ndarray:
        """Dequeue about one batch of the oldest rows with this priority, or all if ``whole`` is set."""
        runs = self._runs.get(priority, ())
        chunks, size = [np.empty(0, self._row_type)], 0
        while runs and (whole or size < self._batch):
            length, run = runs.popleft()
            if isinstance(run, int):
                self._file.seek(run)
                content = self._file.read(length * self._row_type.itemsize)
                run = np.frombuffer(content, self._row_type)
            else:
                self._in_memory -= length
            chunks.append(run)
            size += length
        if not runs:
            self._runs.pop(priority, None)
        self._size -= size
        return np.concatenate(chunks)

    def lowest(self) -> Iterator[int]:
        """Repeatedly yield the lowest priority that has rows until the queue is empty."""
        while self._priorities:
            if self._priorities[0] in self._runs:
                yield self._priorities[0]
            else:
                heapq.heappop(self._priorities)
        if self._file:
            self._file.close()
            self._file = None

    def _append(self, priority: int, rows: np.ndarray) -> None:
        if priority not in self._runs:
            self._runs[priority] = deque()
            heapq.heappush(self._priorities, priority)
        if self._in_memory + len(rows) <= self._batch:
            self._in_memory += len(rows)
            run = rows.copy()
        else:
            self._file = self._file or _create_spill_file()
            run = self._file.seek(0, os.SEEK_END)
            self._file.write(rows.tobytes())
        self._runs[priority].append((len(rows), run))
        self._size += len(rows)


def _create_spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)
