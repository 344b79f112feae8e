"""Tests for suffix array construction and repeated passage removal against brute force."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from shiftledger.llm.induced_sort import build_suffix_array
from shiftledger.llm.jobs import repeated_passage_report
from shiftledger.llm.repeats import remove_repeats
from shiftledger.llm.spill import DiskQueue, Workspace
from tests.llm.corpus import (
    to_multiset,
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    generate_text,
    sha256,
    windows,
)


def brute_force_remove_repeats(rows, width=50):
    encoded = [
        (math.inf if i is None else i, (text or "").encode()) for i, text in rows
    ]
    min_rank_by_window = {
        w: rank for rank, data in sorted(encoded)[::-1] for w in windows(data, width)
    }
    for (doc_id, _), (rank, data) in zip(rows, encoded):
        duplicate_mask = bytearray(len(data))
        for offset, window in enumerate(windows(data, width)):
            if min_rank_by_window[window] < rank:
                duplicate_mask[offset : offset + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def run_repeat_removal(spark, rows, *args, **options):
    result = remove_repeats(documents(spark, rows), *args, **options).collect()
    return Counter(
        (i, n, tuple(map(tuple, spans)), bytes(deduplicated))
        for i, n, spans, deduplicated in result
    )


def generate_overlapping_docs():
    rng = random.Random(2)
    source = generate_text(rng, 400) + "ab" * 150 + "x" * 200

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([20, 44, 50, 60, 300])]

    texts = [
        "".join(sample_substring() for _ in range(rng.randint(1, 5))) for _ in range(80)
    ]
    return list(zip(rng.sample(range(500), 100), texts + texts[:20]))


@pytest.mark.parametrize("seed", range(60))
def test_suffix_and_lcp_arrays_match_naive_sort(seed):
    rng = random.Random(seed)
    data = bytes(
        rng.choices(range(rng.choice([1, 2, 3, 256])), k=rng.choice([0, 1, 2, 30, 400]))
    )
    data = data[: rng.randint(1, 25)] * rng.choice([0, 12]) + data
    max_lcp = rng.choice([1, 7, 50, 300])
    workspace = Workspace(rng.choice([8, 64, 10_000]))
    suffix_array, lcp_array = build_suffix_array(
        np.frombuffer(data, np.uint8), max_lcp, workspace
    )
    suffixes = sorted(data[offset:] for offset in range(len(data)))
    assert [data[offset:] for offset in suffix_array] == suffixes
    common_prefixes = map(os.path.commonprefix, zip([b"", *suffixes], suffixes))
    assert lcp_array.tolist() == [
        min(len(prefix), max_lcp) for prefix in common_prefixes
    ]


def test_suffix_sort_peak_memory_is_below_output_size():
    data = np.tile(np.random.default_rng(1).integers(97, 101, 750_000, np.uint8), 2)
    tracemalloc.start()
    suffix_array, lcp_array = build_suffix_array(data, 50, Workspace(1 << 14))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < suffix_array.nbytes + lcp_array.nbytes
    assert np.count_nonzero(lcp_array == 50) == 750_000 - 49


def test_disk_queue_preserves_order_after_spilling():
    queue = DiskQueue(Workspace(10), np.int64)
    priorities = np.arange(500) * 7 % 11
    for batch_slice in Workspace(30).slices(500):
        queue.push(priorities[batch_slice], np.arange(500)[batch_slice])
    popped = np.concatenate([queue.pop(priority) for priority in queue.lowest()])
    assert popped.tolist() == np.argsort(priorities, kind="stable").tolist()


@pytest.mark.parametrize(
    "options",
    [
        {"block_bytes": 20_000},
        {"block_bytes": 50_000, "hot_anchor_documents": 3},
        {"workspace": Workspace(60)},
    ],
)
def test_removed_spans_are_independent_of_partitioning(spark, options):
    rows = generate_overlapping_docs() + make_edge_case_rows()
    assert run_repeat_removal(spark, rows, **options) == Counter(
        brute_force_remove_repeats(rows)
    )


@pytest.mark.parametrize("width", [1, 13])
def test_supports_custom_min_match_length(spark, width):
    assert run_repeat_removal(spark, generate_overlapping_docs(), width) == Counter(
        brute_force_remove_repeats(generate_overlapping_docs(), width)
    )


def test_match_requires_fifty_bytes_within_one_document(spark):
    text = "".join(map(chr, range(33, 127)))
    rows = [(1, text[:49]), (2, text[49:]), (3, text), (4, text[:50] + "é" + text[:49])]
    spans = {doc_id: spans for doc_id, _, spans, _ in run_repeat_removal(spark, rows)}
    assert spans == {1: (), 2: (), 3: (), 4: ((0, 50),)}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_and_null_input(spark, rows):
    assert run_repeat_removal(spark, rows) == Counter(brute_force_remove_repeats(rows))


def test_report_matches_reference_on_generated_corpus(spark, plant_dir):
    expected = Counter(
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(
            read_fixture_rows("documents", "doc_id", "text")
        )
    )
    assert to_multiset(repeated_passage_report(spark, plant_dir)) == expected
