"""Detect benchmark items in documents using size-partitioned MinHash containment search.

See Zhu et al., *LSH Ensemble* (2016). MinHash estimates Jaccard similarity, which is very low
between a short item and a long document that contains it. Items are therefore partitioned by size,
in powers of two, and for each partition documents are split into overlapping windows of twice that
size. Between an item and its enclosing window, a containment threshold becomes a Jaccard threshold
independent of document length. Candidates are verified by exact containment in the full document.

The index is broadcast in blocks of bounded size, and the corpus is scanned once per block.
No text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import null_to_zero
from shiftledger.llm.arrays import (
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    split_text_batches,
)
from shiftledger.llm.documents import (
    document_key,
    key_from_parts,
    keyed_texts,
    text_or_empty,
    exclude_documents,
)
from shiftledger.llm.sharing import broadcast_model, stored
from shiftledger.llm.shingles import RowHashes, hash_normalized_words, shingles
from shiftledger.operators.frames import union
from shiftledger.operators.joins import broadcast_if_small
from shiftledger.operators.ordering import with_running_totals

_MATCHES_SCHEMA = "doc_id long, text_hash long, item_id long, containment double"


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for benchmark contamination detection.

    A document matches an item if it contains at least a ``threshold`` fraction of the item's
    distinct ``width``-word shingles, ignoring case and punctuation. Items shorter than one shingle
    are too short to indicate contamination and never match. ``miss_rate`` is the false negative
    rate for a passage right at the threshold. Increasing ``rows_per_band`` costs more hashing but
    yields fewer false positive candidates, which helps when many items have similar wording.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-3
    rows_per_band: int = 1
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    @property
    def bands(self) -> int:
        """LSH bands needed to meet ``miss_rate`` for a partition's smallest item (1/4 window)."""
        jaccard = self.threshold / (4 + 1 - self.threshold)
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(jaccard**self.rows_per_band))
        )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``(key, item_id, containment)`` for each benchmark item found in each document row.

    ``benchmark`` has ``item_id`` and ``text``. Items are deduplicated, and null or empty text on
    either side never matches.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty()
    ).distinct()
    items_df = with_running_totals(
        items_df, ["item_id", "text"], end=F.octet_length("text")
    )
    items_df = items_df.withColumn("block", F.floor(F.col("end") / config.block_bytes))
    (last_block,) = items_df.agg(null_to_zero(F.max("block"))).first()
    block_matches = [
        _search_block(docs, items_df.filter(F.col("block") == block).toArrow(), config)
        for block in range(last_block + 1)
    ]
    return union(block_matches).select(key_from_parts(), "item_id", "containment")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, containment)`` for every input row.

    ``containment`` is the maximum across matched items, or 0 for a clean document.
    """
    matches_by_key = find_benchmark_items(docs, benchmark, config).groupBy("key")
    matches_by_key = matches_by_key.agg(
        F.collect_set("item_id").alias("ids"), F.max("containment").alias("highest")
    )
    flagged_df = docs.select(document_key()).join(
        broadcast_if_small(matches_by_key), "key", "left"
    )
    return flagged_df.select(
        "key.doc_id",
        F.isnotnull("highest").alias("contaminated"),
        F.coalesce(F.sort_array("ids"), F.array()).alias("item_ids"),
        null_to_zero("highest").alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents that contain any benchmark item."""
    return exclude_documents(docs, find_benchmark_items(docs, benchmark, config))


def _search_block(
    docs: DataFrame, items: pa.Table, config: ContaminationConfig
) -> DataFrame:
    load_index = broadcast_model(docs.sparkSession, _BenchmarkIndex(items, config))

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(load_index().matches, split_text_batches(batches))

    return stored(keyed_texts(docs).mapInArrow(find_matches, _MATCHES_SCHEMA))


class _BenchmarkIndex:
    """LSH index of a block of items, storing their shingle sets and band keys by size partition."""

    def __init__(self, items: pa.Table, config: ContaminationConfig):
        self.search = config
        self.item_ids = items["item_id"].combine_chunks()
        item_shingles = self._shingles(items["text"].combine_chunks())

        order = np.lexsort((item_shingles.keys, item_shingles.rows))
        distinct_indices = order[
            run_starts(item_shingles.rows[order], item_shingles.keys[order])
        ]
        self.shingles = item_shingles.keys[distinct_indices]
        self.sizes = np.bincount(
            item_shingles.rows[distinct_indices], minlength=len(items)
        )
        self.offsets = sizes_to_offsets(self.sizes)

        starts = np.flatnonzero(run_starts(item_shingles.rows))
        lengths = np.diff(starts, append=len(item_shingles.rows))
        size_bounds = 2 ** np.ceil(np.log2(lengths)).astype(np.int64)
        # Maps each upper size bound to one (sorted band keys, item indices) table per band.
        self.partitions = {int(bound): [] for bound in np.unique(size_bounds)}
        for band in range(config.bands):
            keys = _band_keys(
                self._minima(item_shingles.keys.astype(np.uint32), starts, band)
            )
            for bound, tables in self.partitions.items():
                members = np.flatnonzero(size_bounds == bound)
                members = members[np.argsort(keys[members])]
                tables.append((keys[members], item_shingles.rows[starts[members]]))

    def matches(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return candidate (document, item) pairs whose exact containment meets the threshold."""
        doc_shingles = self._shingles(batch["text"])
        offsets = sizes_to_offsets(np.bincount(doc_shingles.rows, minlength=len(batch)))
        rows, items = self._candidates(doc_shingles, offsets)
        overlap_counts = np.zeros(len(rows))
        for pair_indices in np.split(
            np.arange(len(rows)), np.flatnonzero(run_starts(rows))
        )[1:]:
            row = rows[pair_indices[0]]
            sizes = self.sizes[items[pair_indices]]
            item_hashes = self.shingles[
                concat_ranges(self.offsets[items[pair_indices]], sizes)
            ]
            is_present = np.isin(
                item_hashes, doc_shingles.keys[offsets[row] : offsets[row + 1]]
            )
            overlap_counts[pair_indices] = np.add.reduceat(
                is_present, sizes_to_offsets(sizes)[:-1]
            )
        containment = overlap_counts / self.sizes[items]
        is_match = containment >= self.search.threshold
        matched = batch.select(["doc_id", "text_hash"]).take(rows[is_match])
        matched = matched.append_column("item_id", self.item_ids.take(items[is_match]))
        return matched.append_column("containment", pa.array(containment[is_match]))

    def _candidates(
        self, doc_shingles: RowHashes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row, item) index pairs that collide in any band, sorted by row."""
        # A window is two adjacent chunks, each as long as the partition's size bound. MinHashes are
        # computed for the smallest chunks, then merged to get those of larger chunks.
        positions = np.arange(len(doc_shingles.rows)) - offsets[doc_shingles.rows]
        base_starts = np.flatnonzero(positions % min(self.partitions, default=1) == 0)
        window_layouts = {}
        for bound in self.partitions:
            chunk_starts = np.flatnonzero(positions[base_starts] % bound == 0)
            rows = doc_shingles.rows[base_starts[chunk_starts]]
            next_chunks = np.arange(len(chunk_starts)) + ~np.roll(run_starts(rows), -1)
            window_layouts[bound] = chunk_starts, next_chunks, rows

        n_items = max(1, len(self.sizes))
        pairs = np.empty(0, np.int64)
        hashes32 = doc_shingles.keys.astype(np.uint32)
        for band in range(self.search.bands):
            base_minhashes = self._minima(hashes32, base_starts, band)
            for bound, (chunk_starts, next_chunks, rows) in window_layouts.items():
                chunk_minhashes = [
                    np.minimum.reduceat(values, chunk_starts)
                    for values in base_minhashes
                ]
                window_keys = _band_keys(
                    [
                        np.minimum(values, values[next_chunks])
                        for values in chunk_minhashes
                    ]
                )
                item_keys, items = self.partitions[bound][band]
                starts = np.searchsorted(item_keys, window_keys)
                hits = np.flatnonzero(
                    item_keys.take(starts, mode="clip") == window_keys
                )
                counts = (
                    np.searchsorted(item_keys, window_keys[hits], "right")
                    - starts[hits]
                )
                new_pairs = (
                    np.repeat(rows[hits], counts) * n_items
                    + items[concat_ranges(starts[hits], counts)]
                )
                pairs = np.union1d(pairs, new_pairs)
        return np.divmod(pairs, n_items)

    def _shingles(self, texts: pa.Array) -> RowHashes:
        return shingles(
            hash_normalized_words(texts), self.search.width, keep_short=False
        )

    def _minima(
        self, keys: np.ndarray, starts: np.ndarray, band: int
    ) -> list[np.ndarray]:
        """Compute the MinHash of each segment in ``starts`` for each hash function in a band."""
        n_hashes = self.search.rows_per_band
        seeds = np.arange(
            band * n_hashes, (band + 1) * n_hashes, dtype=np.uint64
        ) + np.uint64(1)
        multipliers = mix64(seeds).astype(np.uint32) | np.uint32(1)
        return [
            np.minimum.reduceat(keys * multiplier, starts) for multiplier in multipliers
        ]


def _band_keys(minhashes: list[np.ndarray]) -> np.ndarray:
    keys = minhashes[0].astype(np.uint64)
    for values in minhashes[1:]:
        keys = mix64(keys) + values
    return keys
