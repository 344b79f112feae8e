"""Test source targets against iterative redistribution, and copy counts against sampling rates."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shiftledger.llm.jobs import source_mix_report
from shiftledger.llm.mixing import (
    allocate_copies,
    mix_sources,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    words,
)

SOURCE_WEIGHT_CYCLE = (1, 2, 3)


def compute_expected_allocations(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: SOURCE_WEIGHT_CYCLE[i % 3] for i, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped = [source for source in source_sizes if source not in capped]
        size_per_weight = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            s: 3 * source_sizes[s]
            for s in uncapped
            if size_per_weight * weights[s] > 3 * source_sizes[s]
        }
        if not newly_capped:
            return {
                **capped,
                **{source: size_per_weight * weights[source] for source in uncapped},
            }
        capped.update(newly_capped)


def make_skewed_source_rows():
    rng = random.Random(7)
    doc_counts = {
        "big": 3000,
        "Zeta": 2,
        "a": 150,
        "é": 40,
        "😀": 400,
        "\uffee": 1,
        "": 90,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "w " * rng.randint(0, 40), None, source) for n, source in enumerate(sources)
    ]
    return rows + [(9000, None, None, "silent")] + make_edge_case_rows(10_000)


def test_targets_are_capped_and_redistributed_and_copies_match_sampling_rate(
    spark, as_if_large
):
    docs_df = documents(spark, make_skewed_source_rows())
    rows = allocate_copies(docs_df, round_robin_weights(SOURCE_WEIGHT_CYCLE)).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += len(words(row.text))
        sampled_sizes[row.source] += row.size * row.copies
    targets = compute_expected_allocations(source_sizes)
    assert len(rows) == docs_df.count() and targets["Zeta"] == 3 * source_sizes["Zeta"]
    for row in rows:
        assert (row.size, row.source_size) == (
            len(words(row.text)),
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        sampling_rate = row.target / (row.source_size or 1)
        assert (
            row.copies in (math.floor(sampling_rate), math.ceil(sampling_rate))
            and row.copies <= 3
        )
    assert sampled_sizes["big"] == pytest.approx(targets["big"], rel=0.02)


def test_extra_copy_probability_matches_fractional_sampling_rate(spark):
    docs_df = documents(spark, [(n, "word") for n in range(20_000)])
    copy_counts = to_multiset(
        allocate_copies(docs_df, F.lit(1), total_share=1.3, draws=1), "copies"
    )
    assert set(copy_counts) == {(1,), (2,)} and copy_counts[2,] == pytest.approx(
        6_000, abs=260
    )


def test_mix_emits_allocated_copies_regardless_of_partitioning(spark):
    docs_df = documents(spark, make_skewed_source_rows())
    weight = weights_by_name({"a": 1, None: 2, "big": 1})
    allocations = allocate_copies(docs_df, weight).collect()
    mixed_df = mix_sources(docs_df.repartition(5), weight)
    assert mixed_df.columns == [*docs_df.columns, "copy"]
    assert set(to_multiset(mixed_df, "source", "size")) == {
        (name, "extra") for name in ("a", None, "big")
    }
    expected = Counter(
        (row.doc_id, n + 1) for row in allocations for n in range(row.copies)
    )
    assert to_multiset(mixed_df, "doc_id", "copy") == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_returns_no_rows(spark, rows):
    assert (
        mix_sources(
            documents(spark, rows), round_robin_weights(SOURCE_WEIGHT_CYCLE)
        ).collect()
        == []
    )


def test_report_sampled_sizes_approximate_targets(spark, plant_dir):
    source_by_doc_id = dict(read_fixture_rows("documents", "doc_id", "source"))
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in source_mix_report(spark, plant_dir).collect():
        source_sizes[source_by_doc_id[row.doc_id]] += row.size
        sampled_sizes[source_by_doc_id[row.doc_id]] += row.taken
    assert sampled_sizes == pytest.approx(
        compute_expected_allocations(source_sizes), rel=0.1
    )
