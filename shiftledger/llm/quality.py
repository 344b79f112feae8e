"""Filter out documents that are too short, too repetitive, or outliers for their language and source.

Two fixed rules are applied first. Documents that pass are compared with a robust estimate of the
feature distribution for their language and source. This flags tables, symbol-heavy text and
excessive capitalization without a manual threshold per statistic. Uses only DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import alias_columns
from shiftledger.llm.documents import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    exclude_documents,
)
from shiftledger.llm.expressions import array_sum, let, let_all
from shiftledger.llm.robust_covariance import (
    chi_square_quantile,
    fit_groups,
    squared_distance,
)
from shiftledger.llm.sharing import stored
from shiftledger.operators.joins import lookup_join

GROUP_BY = ("lang", "source")
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Fraction of normally distributed points that would pass the outlier threshold.
CONFIDENCE = 0.99999
# Ratios are noisy in short texts. At this word count, the noise doubles their variance.
NOISY_WORDS = 30

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Features are rounded to multiples of this so that their sums do not depend on row order.
_FEATURE_GRID = 2**-6


def evaluate_quality(
    docs: DataFrame, group_by: Sequence[str] = GROUP_BY, confidence: float = CONFIDENCE
) -> DataFrame:
    """Return ``key``, ``STATISTICS``, ``base_failed``, Mahalanobis ``distance`` and ``kept`` per row.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words covered by any 5-gram that occurs more than once. Rows that fail
    the fixed rules, including null or empty texts, get a null distance and are excluded from
    fitting. A null language or source is treated as a regular grouping value. In a single-document
    group, that document is the center.
    """
    statistics = F.inline(F.array(_compute_text_statistics(text_or_empty())))
    stats_df = docs.select(
        document_key(), F.struct(*group_by).alias("group"), statistics
    )
    n_words = F.col("n_words")
    features = _feature_columns()
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    point = F.array(
        *(F.rint(feature / _FEATURE_GRID) * _FEATURE_GRID for feature in features)
    )
    derived_cols = alias_columns(
        {"base_failed": base_failed, "point": F.when(~base_failed, point)}
    )
    stats_df = stored(stats_df.select("*", "key.doc_id", *derived_cols))

    points_df = stats_df.filter(~F.col("base_failed")).select(
        "doc_id", "group", "point"
    )
    joined_df = lookup_join(stats_df, fit_groups(points_df, len(features)), ["group"])
    distance_sq = squared_distance(len(features)) * n_words / (n_words + NOISY_WORDS)
    is_accepted = ~F.col("base_failed") & (
        distance_sq <= chi_square_quantile(confidence, len(features))
    )
    result_cols = alias_columns(
        {"distance": F.sqrt(F.abs(distance_sq)), "kept": is_accepted}
    )
    return joined_df.select("key", *STATISTICS, "base_failed", *result_cols)


def drop_low_quality(
    docs: DataFrame, group_by: Sequence[str] = GROUP_BY, confidence: float = CONFIDENCE
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``."""
    return exclude_documents(
        docs, evaluate_quality(docs, group_by, confidence).filter(~F.col("kept"))
    )


def _feature_columns() -> list[Column]:
    """Return approximately normal features, scaled so that one unit is ordinary variation."""

    def arcsine_transform(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.try_divide(numerator, denominator)))

    return [
        F.log(F.try_divide("word_chars", "n_words")) / 0.15,
        arcsine_transform("n_symbols", "word_chars") / 0.03,
        arcsine_transform("n_capitals", "word_chars") / 0.08,
        arcsine_transform("n_non_letters", "word_chars") / 0.08,
        arcsine_transform("n_dup_lines", "n_lines") / 0.2,
        arcsine_transform("n_repeat_words", "n_words") / 0.2,
    ]


def _compute_text_statistics(text: Column) -> Column:
    def build_stats(words: Column, lines: Column, stripped: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(stripped, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(stripped, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(stripped, F.lit(r"[^\p{L}\s\p{M}]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Strip lowercase letters and whitespace so the character counts scan much less text.
    stripped_text = F.regexp_replace(text, r"[\p{Ll}\s]+", "")
    return let_all([all_words, all_lines, stripped_text], build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def count_covered_words(starts: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        lengths = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
        )
        return array_sum(lengths)

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            neighbors = (
                F.get(sorted_entries, i + offset)["window"] for offset in (-1, 1)
            )
            return entry["window"].isin(*neighbors)

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_duplicate_words(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        total = let(
            let(F.sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), total
        ).otherwise(0)

    ngram_starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    ngrams = F.transform(
        ngram_starts,
        lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(ngrams, count_duplicate_words)
    ).otherwise(0)
