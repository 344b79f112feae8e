"""Compute 64-bit hashes of word n-grams (shingles) for a batch of texts."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shiftledger.llm.arrays import mix64, sizes_to_offsets, concat_ranges


class RowHashes(NamedTuple):
    """Hashes in text order, each paired with its source row index."""

    rows: np.ndarray
    keys: np.ndarray


def hash_words(texts: pa.Array) -> RowHashes:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(words.flatten())
    return _hash_spellings(
        words, encoded, encoded.dictionary.cast(pa.large_binary()).to_pylist()
    )


def hash_normalized_words(texts: pa.Array) -> RowHashes:
    """Hash words after NFKC normalization, case folding and removal of punctuation and symbols."""
    words = pc.utf8_split_whitespace(texts)
    encoded = pc.dictionary_encode(words.flatten())
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return _hash_spellings(
        words, encoded, [_normalize_word(word).encode() for word in vocabulary]
    )


def shingles(word_hashes: RowHashes, width: int, keep_short: bool) -> RowHashes:
    """Hash every n-gram of ``width`` words in each text.

    With ``keep_short``, a text with at least one word but fewer than ``width`` produces one shingle.
    """
    lengths = np.bincount(word_hashes.rows)
    shingle_counts = np.maximum(lengths - width + 1, (lengths > 0) & keep_short)
    starts = concat_ranges(sizes_to_offsets(lengths)[:-1], shingle_counts)
    rows = word_hashes.rows[starts]
    word_counts = lengths[rows]
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        word_keys = word_hashes.keys.take(starts + offset, mode="clip")
        keys = np.where(offset < word_counts, mix64(keys + word_keys), keys)
    return RowHashes(rows, keys)


def _normalize_word(word: str) -> str:
    word = unicodedata.normalize("NFKC", word).casefold()
    return word if word.isalnum() else "".join(filter(str.isalnum, word))


def _hash_spellings(
    words: pa.ListArray, encoded: pa.DictionaryArray, vocabulary: list[bytes]
) -> RowHashes:
    """Return the hashes of all non-empty words, hashing each vocabulary entry only once."""
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    codes = np.asarray(encoded.indices)
    is_nonempty = np.fromiter(map(bool, vocabulary), bool, len(vocabulary))[codes]
    return RowHashes(
        np.asarray(pc.list_parent_indices(words))[is_nonempty],
        hashes[codes[is_nonempty]],
    )
