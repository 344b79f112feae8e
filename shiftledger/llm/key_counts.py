"""Compute the corpus-wide document frequency of each document's keys, such as n-gram hashes.

One row per key and document would be many times larger than the corpus, and a hot key would skew
one task. Instead, documents are grouped into blocks, and each block emits its distinct keys with
pre-aggregated counts, as one array per key range. The totals are returned in the same order.
Each key is shuffled once per block regardless of its frequency, and without any document ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.arrays import (
    to_list_array,
    flatten_column,
    list_sizes,
    sizes_to_offsets,
    run_starts,
)
from shiftledger.llm.documents import keyed_texts

BLOCK_BYTES = 4 << 20

_BYTES_PER_KEY = 16


@dataclass(frozen=True)
class Blocks:
    """Rows of ``(doc_id, text_hash, text, block)``, hash-partitioned into ``count`` blocks."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
        """Partition documents into blocks of about ``block_bytes`` of text each.

        Above about a terabyte, block size grows with the square root of the corpus, to 40 MB at
        100 TB. There are then never more blocks than keys in a block, so a key that appears in
        every block at most doubles the work for its range.
        """
        n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_blocks = max(
            1,
            min(
                math.ceil(n_bytes / block_bytes), math.isqrt(n_bytes // _BYTES_PER_KEY)
            ),
        )
        block_id = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(n_blocks))
        return cls(keyed_texts(docs).withColumn("block", block_id), n_blocks)

    def meet(self, responses: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Cogroup blocks with ``responses`` on ``target`` and apply ``func(block, rows)``."""
        cogrouped = self.rows.groupBy("block").cogroup(responses.groupBy("target"))
        return cogrouped.applyInArrow(lambda block, rows: func(block, rows), schema)


def map_with_key_counts(
    blocks: Blocks, extract_keys: Callable, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func(block, row_hashes, counts)`` to each block and return the resulting rows.

    ``extract_keys(texts)`` returns ``row_hashes``, an object with the arrays ``keys`` (well-mixed
    64-bit hashes) and ``rows`` (ascending). ``counts`` is the document frequency of each key. It is
    the same for every occurrence of a key and never undercounts. Rare hash collisions can make it
    overcount, since keys within a range are compared on only 32 bits.
    """
    n_ranges = blocks.count

    def emit_partial_counts(block):
        keys, doc_counts, _ = _count_distinct_keys(extract_keys(get_block_texts(block)))
        return pack_by_target(
            get_block_number(block),
            range_partition_ids(keys, n_ranges),
            keys=keys.astype(np.int32),
            holders=doc_counts.astype(np.int32),
        )

    def apply_with_counts(block, totals):
        block = sort_block(block)
        row_hashes = extract_keys(get_block_texts(block))
        _, _, inverse = _count_distinct_keys(row_hashes)
        return func(
            block,
            row_hashes,
            flatten_column(totals.sort_by("origin"), "holders")[inverse],
        )

    partial_counts = blocks.rows.groupBy("block").applyInArrow(
        emit_partial_counts,
        "origin long, target long, keys array<int>, holders array<int>",
    )
    totals = partial_counts.groupBy("target").applyInArrow(
        _sum_key_counts, "origin long, target long, holders array<int>"
    )
    return blocks.meet(totals, apply_with_counts, schema)


def pack_by_target(origin: int, targets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack the columns into one row of lists for each run of consecutive equal targets."""
    starts = np.flatnonzero(run_starts(targets))
    offsets = np.append(starts, len(targets))
    lists = {name: to_list_array(offsets, values) for name, values in columns.items()}
    origins = np.full(len(starts), origin, np.int64)
    return pa.table(
        {"origin": origins, "target": targets[starts].astype(np.int64), **lists}
    )


def range_partition_ids(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Assign each 64-bit key to one of ``n_ranges`` equal-width range partitions."""
    return ((keys >> np.uint64(32)) * np.uint64(n_ranges)) >> np.uint64(32)


def sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's rows into a deterministic order, independent of the shuffle."""
    return block.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])


def get_block_number(block: pa.Table) -> int:
    """Return the block number shared by these rows."""
    return block["block"][0].as_py()


def get_block_texts(block: pa.Table) -> pa.Array:
    """Return a block's texts as one contiguous array."""
    return block["text"].combine_chunks()


def _count_distinct_keys(row_hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their document counts, and the inverse indices."""
    order = np.argsort(row_hashes.keys, kind="stable")
    keys = row_hashes.keys[order]
    is_first = run_starts(keys)
    key_ids = np.cumsum(is_first) - 1
    inverse = np.empty_like(order)
    inverse[order] = key_ids
    return (
        keys[is_first],
        np.bincount(key_ids[run_starts(keys, row_hashes.rows[order])]),
        inverse,
    )


def _sum_key_counts(questions):
    _, inverse = np.unique(flatten_column(questions, "keys"), return_inverse=True)
    totals = np.bincount(inverse, flatten_column(questions, "holders"))
    totals = np.minimum(totals, np.iinfo(np.int32).max).astype(np.int32)
    doc_counts = to_list_array(
        sizes_to_offsets(list_sizes(questions, "keys")), totals[inverse]
    )
    return pa.table(
        {
            "origin": questions["target"],
            "target": questions["origin"],
            "holders": doc_counts,
        }
    )
