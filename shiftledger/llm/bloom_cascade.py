"""Bloom filter cascade for exact membership tests over a known universe, in a few bits per key.

See Larisch et al., *CRLite* (2017). The first Bloom filter stores the member keys. The second
stores the first filter's false positives from the universe, the third stores the members that
match the second, and so on until a filter has no false positives. A key is a member if it matches
an odd number of filters before its first miss. Keys outside the universe may be false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.arrays import mix64
from shiftledger.llm.sharing import broadcast_model, stored

# Target number of false positives per inserted key, used to size each filter.
FALSE_POSITIVES_PER_KEY = 0.25


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter over strings. ``seed`` determines which keys are false positives."""

    words: np.ndarray
    n_probes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, error_rate: float, seed: int
    ) -> BloomFilter:
        """Build a filter from the ``key`` column, computing its bits on the executors."""
        n_probes = max(1, round(-math.log2(error_rate)))
        n_words = math.ceil(n_keys * n_probes / math.log(2) / 64)

        def compute_bit_masks(batches):
            for batch in batches:
                hashes = _hash_keys(batch["key"], seed)
                for probe in range(n_probes):
                    word_index, bit_mask = _probe_position(hashes, probe, n_words)
                    yield pa.record_batch({"word": word_index, "bits": bit_mask})

        bit_masks_df = keys.mapInArrow(compute_bit_masks, "word long, bits long")
        merged_masks = (
            bit_masks_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[np.asarray(merged_masks["word"])] = np.asarray(merged_masks["bits"])
        return cls(words, n_probes, seed)

    def passing(self, keys: pa.Array) -> np.ndarray:
        """Return the indices of the keys that match the filter, including false positives."""
        indices = np.arange(len(keys))
        hashes = _hash_keys(keys, self.seed)
        for probe in range(self.n_probes):
            word_index, bit_mask = _probe_position(
                hashes[indices], probe, len(self.words)
            )
            indices = indices[self.words[word_index] & bit_mask != 0]
        return indices


@dataclass(frozen=True)
class BloomCascade:
    """Sequence of Bloom filters that alternately store member keys and false positives.

    The total size is at most about ``1.44 * log2(universe / members) + 6`` bits per member key,
    which is under ten bytes for any universe of up to 2 ** 50 keys.
    """

    levels: tuple[BloomFilter, ...]

    def holds(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask indicating which keys are members."""
        is_member = np.zeros(len(keys), bool)
        indices = np.arange(len(keys))
        for level in self.levels:
            indices = indices[level.passing(keys.take(indices))]
            is_member[indices] ^= True
        return is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade from the ``key`` column of ``members``, exact for all keys in ``universe``.

    Member keys must be distinct. The universe is only scanned, so it may contain duplicates.
    """
    include_df = members.select("key")
    exclude_df = universe.select("key")
    n_include = include_df.count()
    n_exclude = exclude_df.agg(F.approx_count_distinct("key")).first()[0]
    levels: list[BloomFilter] = []
    while n_include:
        error_rate = FALSE_POSITIVES_PER_KEY * n_include / max(n_exclude, n_include)
        level = BloomFilter.of(include_df, n_include, error_rate, seed=len(levels))
        false_positives_df = _apply_bloom_filter(exclude_df, level).distinct()
        if not levels:
            false_positives_df = false_positives_df.subtract(include_df)
        levels.append(level)
        include_df, exclude_df = stored(false_positives_df), include_df
        n_include, n_exclude = include_df.count(), n_include
    return BloomCascade(tuple(levels))


def _apply_bloom_filter(keys: DataFrame, level: BloomFilter) -> DataFrame:
    load_filter = broadcast_model(keys.sparkSession, level)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_filter = load_filter()
        for batch in batches:
            yield batch.take(bloom_filter.passing(batch["key"]))

    return keys.mapInArrow(filter_batches, "key string")


def _hash_keys(keys: pa.Array, seed: int) -> np.ndarray:
    encoded = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(key, seed) for key in encoded), np.uint64
    )


def _probe_position(
    hashes: np.ndarray, probe: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of the given probe for each hash."""
    position = (mix64(hashes + np.uint64(probe)) % np.uint64(64 * n_words)).astype(
        np.int64
    )
    return position >> 6, 1 << (position & 63)
