"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

ArrowData = pa.Table | pa.RecordBatch


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """A mask of the rows that differ from the row before them in any of the columns."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive ranges starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """All of ``start, start + 1, ..., start + size - 1`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """The values, cut at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_column(rows: ArrowData, name: str) -> np.ndarray:
    """The values of all lists in a column."""
    return np.asarray(pc.list_flatten(rows[name]))


def list_sizes(rows: ArrowData, name: str) -> np.ndarray:
    """The length of each list in a column."""
    return np.asarray(pc.list_value_length(rows[name]))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``SLICE_BYTES`` of text plus one whole document."""
    for batch in batches:
        starts = sizes_to_offsets(np.asarray(pc.binary_length(batch["text"])))[:-1]
        cuts = np.flatnonzero(run_starts(starts // SLICE_BYTES))
        for first, end in zip(cuts, [*cuts[1:], len(batch)]):
            yield batch.slice(first, end - first)
