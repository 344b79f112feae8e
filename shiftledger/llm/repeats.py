"""Exact substring deduplication: remove passages that already occur in an earlier document.

A *window* is any ``min_bytes`` consecutive bytes of a text. Identical windows are adjacent in a
suffix array, but a corpus needs many suffix arrays, so they must first be shuffled to the same
shard. A window's *anchor* (minimizer) is the minimum hash over its substrings of about half its
length. It depends only on the window's content, so it serves as the partition key. Consecutive
windows with the same anchor are shuffled together as a *piece*.

1. Count anchors. Windows whose anchor occurs in only one document cannot be duplicates and are
   not shuffled.
2. Shuffle the remaining pieces to their shards, deduplicating before and after the shuffle and
   keeping the earliest copy. Windows with a hot anchor are partitioned individually to limit skew.
3. In each shard, build a suffix array over the pieces that share an anchor, using external induced
   sorting, and find the earliest document containing each window.
4. Join the duplicate spans back to their documents and remove them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from shiftledger.llm import key_counts
from shiftledger.llm.arrays import (
    to_list_array,
    flatten_column,
    list_sizes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from shiftledger.llm.induced_sort import build_suffix_array
from shiftledger.llm.key_counts import BLOCK_BYTES, Blocks, pack_by_target
from shiftledger.llm.spill import DiskQueue, Workspace

MIN_BYTES = 50
HOT_ANCHOR_DOCUMENTS = 1 << 16

_PIECES_SCHEMA = (
    "origin long, target long, anchor array<int>, size array<int>, doc_id array<long>,"
    " start array<int>, content binary"
)
_SPANS_SCHEMA = "target long, start array<int>, size array<int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_MAX_DOC_ID = np.iinfo(np.int64).max
# Batch sizes for hashing windows (should fit in the CPU cache) and for copying pieces.
_HASH_BATCH, _PIECE_BATCH = 1 << 15, 1 << 17
# Number of anchor buckets in which a shard's pieces are processed.
_ANCHOR_GROUPS = 16


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same key. ``starts`` holds byte offsets in the block."""

    rows: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor_documents: int = HOT_ANCHOR_DOCUMENTS,
    workspace: Workspace = Workspace(),
) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, n_bytes, removed, kept)`` for every row.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs in a document with a
    smaller ID. ``removed`` lists the merged spans, end exclusive. ``kept`` is the remaining text as
    binary, since a span may end inside a multibyte character.

    Repeats within a document are preserved, and rows with the same ID are not deduplicated against
    each other. A null ID is treated as the largest, and null text as empty. The last three
    arguments affect only partitioning and memory use.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for spans in _search_shard(batches, min_bytes, workspace):
            yield from spans.to_batches()

    blocks = Blocks.of(docs, block_bytes)
    pieces_df = key_counts.map_with_key_counts(
        blocks,
        functools.partial(_find_anchor_runs, width=min_bytes),
        functools.partial(
            _route_pieces,
            width=min_bytes,
            shards=blocks.count,
            hot=hot_anchor_documents,
        ),
        _PIECES_SCHEMA,
    )
    spans_df = pieces_df.groupBy("target").applyInArrow(
        find_duplicate_spans, _SPANS_SCHEMA
    )
    return blocks.meet(spans_df, _remove_spans, _RESULT_SCHEMA)


def _anchor_width(width: int) -> int:
    return max(1, width // 2 - 1)


def _windows_per_piece(width: int) -> int:
    """Return the number of windows that can contain a single occurrence of an anchor."""
    return width - _anchor_width(width) + 1


def _piece_dtype(width: int) -> np.dtype:
    content = ("content", np.uint8, width + _windows_per_piece(width) - 1)
    fields = [
        ("anchor", "i4"),
        ("size", "i4"),
        ("doc_id", "i8"),
        ("block", "i4"),
        ("start", "i4"),
    ]
    return np.dtype([*fields, content])


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their boundary offsets."""
    offsets = sizes_to_offsets(np.asarray(pc.binary_length(texts)))
    return (
        np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8),
        offsets,
    )


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes, reading eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in range(0, width, 8):
        excess_bits = np.uint64(8 * max(0, offset + 8 - width))
        hashes = mix64(hashes + (words[offset : offset + len(hashes)] << excess_bits))
    return hashes


def _find_anchor_runs(texts: pa.Array, width: int) -> _AnchorRuns:
    """Group consecutive windows with the same anchor into runs."""
    data, offsets = _get_bytes_and_offsets(texts)
    n_candidates = _windows_per_piece(width)
    # Runs also end at text boundaries and where a window would extend into the next text.
    window_ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[window_ends] = True

    n_windows = max(0, len(data) - width + 1)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, n_windows, _HASH_BATCH):
        overlap = min(batch_start, 1)
        batch = data[batch_start - overlap : batch_start + _HASH_BATCH + width - 1]
        min_hashes = _substring_hashes(batch, _anchor_width(width))
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        is_new_anchor = run_starts(min_hashes)[overlap:]
        run_offsets = np.flatnonzero(
            is_new_anchor | is_boundary[batch_start : batch_start + len(is_new_anchor)]
        )
        starts.append(batch_start + run_offsets)
        anchors.append(min_hashes[overlap:][run_offsets])

    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < window_ends[rows]
    run_lengths = np.diff(starts, append=n_windows)
    return _AnchorRuns(
        rows[in_bounds],
        mix64(anchors[in_bounds]),
        starts[in_bounds],
        run_lengths[in_bounds],
    )


def _route_pieces(
    block: pa.Table,
    runs: _AnchorRuns,
    counts: np.ndarray,
    width: int,
    shards: int,
    hot: int,
) -> pa.Table:
    """Deduplicate a block's pieces and assign them to their target shards.

    Later copies are known duplicates, so they pass through one shard as spans without content.
    """
    origin = key_counts.get_block_number(block)
    compressor = zstandard.ZstdCompressor(level=1)

    def pack_pieces(targets, pieces, content):
        fields = {
            name: pieces[name].copy() for name in ("anchor", "size", "doc_id", "start")
        }
        table = pack_by_target(origin, targets, **fields)
        return table.append_column(
            "content", pa.array(content[: len(table)], pa.binary())
        )

    tables = []
    for pieces, keys in _iter_candidate_pieces(block, runs, counts, width, hot):
        earliest_idx, duplicate_idx = _deduplicate_pieces(pieces)
        tables.append(
            pack_pieces(
                np.full(len(duplicate_idx), origin), pieces[duplicate_idx], [None]
            )
        )

        earliest_idx = earliest_idx[np.argsort(keys[earliest_idx])]
        pieces, targets = pieces[earliest_idx], key_counts.range_partition_ids(
            keys[earliest_idx], shards
        )
        split_offsets = sizes_to_offsets(pieces["size"])[
            np.flatnonzero(run_starts(targets))[1:]
        ]
        content = [
            compressor.compress(chunk)
            for chunk in np.split(_concat_content(pieces), split_offsets)
        ]
        tables.append(pack_pieces(targets, pieces, content))
    return pa.concat_tables(tables)


def _iter_candidate_pieces(
    block: pa.Table, runs: _AnchorRuns, counts: np.ndarray, width: int, hot: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one or more batches of candidate duplicate pieces with their partition keys."""
    data, _ = _get_bytes_and_offsets(key_counts.get_block_texts(block))
    doc_ids = np.asarray(block["doc_id"].fill_null(_MAX_DOC_ID))
    piece_dtype = _piece_dtype(width)
    (max_size,) = piece_dtype["content"].shape
    substrings = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, max_size)), max_size
    )

    is_hot = counts > hot
    window_hashes = (
        _substring_hashes(data, width) if is_hot.any() else np.empty(0, np.uint64)
    )
    strides = np.where(is_hot, 1, _windows_per_piece(width))
    pieces_per_run = np.where(counts > 1, -(-runs.windows // strides), 0)
    batch_starts = np.flatnonzero(
        run_starts(sizes_to_offsets(pieces_per_run)[:-1] // _PIECE_BATCH)
    )
    for batch in np.split(np.arange(len(pieces_per_run)), batch_starts[1:]):
        run_idx = np.repeat(batch, pieces_per_run[batch])
        offsets = concat_ranges(0, pieces_per_run[batch]) * strides[run_idx]
        starts = runs.starts[run_idx] + offsets
        keys = runs.keys[run_idx]
        keys[is_hot[run_idx]] = window_hashes[starts[is_hot[run_idx]]]

        pieces = np.zeros(len(run_idx), piece_dtype)
        pieces["anchor"], pieces["doc_id"], pieces["start"] = (
            keys,
            doc_ids[runs.rows[run_idx]],
            starts,
        )
        pieces["size"] = (
            np.minimum(strides[run_idx], runs.windows[run_idx] - offsets) + width - 1
        )
        pieces["content"] = substrings[starts] * _content_mask(pieces)
        yield pieces, keys


def _content_mask(pieces: np.ndarray) -> np.ndarray:
    """Return a mask of the valid bytes in ``content``. The rest is zero padding."""
    return (
        np.arange(pieces["content"].shape[1], dtype=np.int32) < pieces["size"][:, None]
    )


def _concat_content(pieces: np.ndarray) -> np.ndarray:
    return pieces["content"][_content_mask(pieces)]


def _deduplicate_pieces(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pieces with the minimum ``doc_id`` for their content, and of the rest."""
    content = np.ascontiguousarray(pieces["content"])
    content = content.view(f"S{content.shape[1]}").ravel()
    order = np.lexsort((pieces["doc_id"], pieces["size"], content))
    is_group_start = run_starts(content[order], pieces["size"][order])
    doc_ids = pieces["doc_id"][order]
    is_duplicate = doc_ids > doc_ids[is_group_start][np.cumsum(is_group_start) - 1]
    return order[~is_duplicate], order[is_duplicate]


def _search_shard(
    batches: Iterable[pa.RecordBatch], width: int, workspace: Workspace
) -> Iterator[pa.Table]:
    """Yield the spans of a shard's pieces that also occur in an earlier document."""
    piece_dtype = _piece_dtype(width)
    anchor_queue = DiskQueue(workspace, piece_dtype)
    candidate_queue = DiskQueue(workspace, piece_dtype)
    for batch in batches:
        is_known_duplicate = batch["content"].is_null()
        duplicates = _unpack_pieces(batch.filter(is_known_duplicate), piece_dtype)
        yield _pack_spans(duplicates["block"], duplicates["start"], duplicates["size"])
        pieces = _unpack_pieces(
            batch.filter(pc.invert(is_known_duplicate)), piece_dtype
        )
        anchor_queue.push((pieces["anchor"] % _ANCHOR_GROUPS).astype(np.uint8), pieces)

    seen_buckets = set()
    for bucket in anchor_queue.lowest():
        pieces = anchor_queue.pop(bucket)
        earliest_idx, duplicate_idx = _deduplicate_pieces(pieces)
        yield _pack_spans(
            pieces["block"][duplicate_idx],
            pieces["start"][duplicate_idx],
            pieces["size"][duplicate_idx],
        )
        if bucket not in anchor_queue and bucket not in seen_buckets:
            # The whole bucket is in this batch, so a piece with a unique anchor cannot have a match.
            _, anchor_idx, anchor_counts = np.unique(
                pieces["anchor"][earliest_idx], return_inverse=True, return_counts=True
            )
            earliest_idx = earliest_idx[anchor_counts[anchor_idx] > 1]
        seen_buckets.add(bucket)
        candidate_queue.push(
            np.zeros(len(earliest_idx), np.uint8), pieces[earliest_idx]
        )

    pieces = workspace.zeros(len(candidate_queue), piece_dtype)
    count = 0
    for bucket in candidate_queue.lowest():
        batch = candidate_queue.pop(bucket)
        pieces[count : count + len(batch)], count = batch, count + len(batch)
    yield from _find_repeated_windows(pieces, width, workspace)


def _unpack_pieces(batch: pa.RecordBatch, piece_dtype: np.dtype) -> np.ndarray:
    counts = list_sizes(batch, "start")
    pieces = np.zeros(counts.sum(), piece_dtype)
    pieces["block"] = np.repeat(np.asarray(batch["origin"]), counts)
    for name in ("anchor", "size", "doc_id", "start"):
        pieces[name] = flatten_column(batch, name)
    if compressed := batch["content"].drop_null().to_pylist():
        content = b"".join(map(zstandard.ZstdDecompressor().decompress, compressed))
        pieces["content"][_content_mask(pieces)] = np.frombuffer(content, np.uint8)
    return pieces


def _find_repeated_windows(
    pieces: np.ndarray, width: int, workspace: Workspace
) -> Iterator[pa.Table]:
    """Use a suffix array of the concatenated pieces to find windows shared with a smaller ``doc_id``."""
    batch_size = max(1, workspace.batch // pieces.dtype["content"].itemsize)
    batches = [
        pieces[batch_slice] for batch_slice in Workspace(batch_size).slices(len(pieces))
    ]
    bounds = sizes_to_offsets(
        np.array([batch["size"].sum() for batch in batches], np.int64)
    )

    def locate_windows(batch, start):
        """Return each window's piece index, offset in the piece and position in the concatenated bytes."""
        counts = batch["size"] - width + 1
        piece_idx = np.repeat(np.arange(len(batch)), counts)
        offsets = concat_ranges(0, counts)
        return (
            piece_idx,
            offsets,
            start + sizes_to_offsets(batch["size"])[piece_idx] + offsets,
        )

    # Suffixes with less than a full window left in their piece get the sentinel ``_MAX_DOC_ID``.
    data = workspace.zeros(bounds[-1], np.uint8)
    doc_ids = workspace.zeros(bounds[-1], np.int64)
    for batch, start, end in zip(batches, bounds, bounds[1:]):
        piece_idx, _, positions = locate_windows(batch, start)
        data[start:end], doc_ids[start:end] = _concat_content(batch), _MAX_DOC_ID
        doc_ids[positions] = batch["doc_id"][piece_idx]
    _propagate_min_doc_id(
        doc_ids, *build_suffix_array(data, width, workspace), width, workspace
    )

    for batch, start in zip(batches, bounds):
        piece_idx, offsets, positions = locate_windows(batch, start)
        is_duplicate = doc_ids[positions] < batch["doc_id"][piece_idx]
        piece_idx, offsets = piece_idx[is_duplicate], offsets[is_duplicate]
        span_start_idx = np.flatnonzero(
            run_starts(piece_idx, offsets - np.arange(len(offsets)))
        )
        sizes = np.diff(span_start_idx, append=len(piece_idx)) + width - 1
        piece_idx, offsets = piece_idx[span_start_idx], offsets[span_start_idx]
        yield _pack_spans(
            batch["block"][piece_idx], batch["start"][piece_idx] + offsets, sizes
        )


def _propagate_min_doc_id(
    doc_ids: np.ndarray,
    suffix_array: np.ndarray,
    lcp: np.ndarray,
    width: int,
    workspace: Workspace,
) -> None:
    """Set each suffix's document ID to the minimum among suffixes sharing its first ``width`` bytes."""
    slices = workspace.slices(len(suffix_array))
    # Batches overlap by one suffix, so a forward and a backward pass propagate minima across them.
    for batch_slice in (*slices, *reversed(slices[:-1])):
        extended_slice = slice(batch_slice.start, batch_slice.stop + 1)
        positions = suffix_array[extended_slice]
        is_group_start = lcp[extended_slice] < width
        is_group_start[0] = True
        has_match = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[has_match]
        is_group_start = is_group_start[has_match]
        min_doc_ids = np.minimum.reduceat(
            doc_ids[positions], np.flatnonzero(is_group_start)
        )
        doc_ids[positions] = min_doc_ids[np.cumsum(is_group_start) - 1]


def _pack_spans(
    block_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    order = np.argsort(block_ids, kind="stable")
    starts = starts[order].astype(np.int32)
    sizes = sizes[order].astype(np.int32)
    return pack_by_target(0, block_ids[order], start=starts, size=sizes).drop_columns(
        "origin"
    )


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    """Merge a block's overlapping or adjacent duplicate spans and remove them from its texts."""
    block = key_counts.sort_block(block)
    data, offsets = _get_bytes_and_offsets(key_counts.get_block_texts(block))
    order = np.argsort(flatten_column(spans, "start"))
    starts = flatten_column(spans, "start")[order].astype(np.int64)
    max_ends = np.maximum.accumulate(starts + flatten_column(spans, "size")[order])
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = run_starts(rows)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]

    segment_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    first_span_idx = np.searchsorted(rows, np.arange(len(offsets)))
    retained_offsets = offsets - sizes_to_offsets(ends - starts)[first_span_idx]
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(first_span_idx, removed_spans),
            "kept": pa.array(
                [
                    chunk.tobytes()
                    for chunk in np.split(retained_bytes, retained_offsets[1:-1])
                ]
            ),
        }
    )
