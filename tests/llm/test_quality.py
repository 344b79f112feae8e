"""Tests for text statistics against a Python reference and robust covariance on known distributions."""

import random
from collections import Counter

import numpy as np
import pytest

from shiftledger.llm.jobs import quality_report
from shiftledger.llm.quality import STATISTICS, drop_low_quality, evaluate_quality
from shiftledger.llm.robust_covariance import (
    chi_square_quantile,
    fit_groups,
    squared_distance,
)
from shiftledger.operators.frames import create_constant_df
from tests.llm.corpus import (
    to_multiset,
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    generate_text,
    windows,
    words,
)


def compute_expected_stats(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = windows(tuple(tokens), 5)
    ngram_counts = Counter(ngrams)
    repeated_count = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    statistics = (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
    )
    return (
        doc_id,
        *statistics,
        len(tokens) < 10 or 100 * repeated_count > 20 * len(tokens),
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(8)
    parts = [
        "a ",
        "a ",
        "b ",
        "a b a b a ",
        "\n",
        "\n",
        "\r\n",
        "#| ",
        "😀\x0b",
        "é\xa0",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    quality_df = evaluate_quality(documents(spark, rows))
    assert to_multiset(quality_df, "key.doc_id", *STATISTICS, "base_failed") == Counter(
        compute_expected_stats(*row) for row in rows
    )
    assert quality_df.filter("kept IS NULL OR (kept AND base_failed)").collect() == []


def test_fit_is_robust_to_one_third_outliers_per_group(spark, as_if_large):
    rng = np.random.default_rng(1)
    distributions = {
        "a": ([0, 0], [[400, 360], [360, 400]]),
        "b": ([500, 50], [[100, -40], [-40, 64]]),
    }
    rows = [("alone", [3.0, 4.0])]
    for group, (mean, covariance) in distributions.items():
        outliers = rng.normal(np.add(mean, [90, -90]), 3, (1500, 2))
        points = np.concatenate(
            (rng.multivariate_normal(mean, covariance, 3000), outliers)
        )
        rows += [(group, point) for point in points.tolist()]
    points = create_constant_df(spark, "group STRING, point ARRAY<DOUBLE>", rows)
    models_df = fit_groups(points, 2)
    models = {row.group: row for row in models_df.collect()}
    assert (models["alone"].center, models["alone"].precision) == (
        [3, 4],
        [[1, 0], [0, 1]],
    )
    for group, (mean, covariance) in distributions.items():
        np.testing.assert_allclose(models[group].center, mean, atol=1.5)
        np.testing.assert_allclose(
            np.linalg.inv(models[group].precision), covariance, rtol=0.2
        )
    for row in (
        points.join(models_df, "group").select("*", squared_distance(2)).take(20)
    ):
        deviation = np.subtract(row.point, row.center)
        assert row[-1] == pytest.approx(deviation @ np.array(row.precision) @ deviation)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_outliers_are_detected_per_source(spark):
    rng = random.Random(9)

    def generate_table_text():
        return generate_text(rng, 200).replace(" ", " | ")

    inliers = [
        (n, generate_text(rng, rng.randint(10, 400)), "en", "books") for n in range(40)
    ]
    inliers += [(100 + n, generate_table_text(), "en", "tables") for n in range(20)]
    outliers = [
        (200, generate_table_text(), "en", "books"),
        (201, generate_text(rng, 200).upper(), "en", "books"),
    ]
    filtered_df = drop_low_quality(
        documents(spark, [*inliers, *outliers, (202, None), (None, "too short")])
    )
    assert to_multiset(filtered_df) == to_multiset(documents(spark, inliers))


def test_empty_corpus_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_unsupervised_report_agrees_with_ground_truth_labels(spark, plant_dir):
    report = quality_report(spark, plant_dir).collect()
    expected = Counter(
        compute_expected_stats(*row)
        for row in read_fixture_rows("documents", "doc_id", "text")
    )
    assert Counter(row[:7] for row in report) == expected
    labels = dict(read_fixture_rows("labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in report if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 3 * confusion_matrix[0, True]
