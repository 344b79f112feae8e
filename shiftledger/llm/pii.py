"""Detect and redact personally identifiable information (PII) using native column expressions.

A regex finds candidate spans, a validator such as a checksum confirms them, and nearby context
words raise or lower their scores. All patterns run in time linear in the text length.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.documents import text_or_empty
from shiftledger.llm.expressions import array_sum, let, let_all, prefix_scan

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_GAIN, CONTEXT_LOSS = 0.35, 0.2
# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sku",
    "tracking",
    "version",
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. ``score`` is a validated match's score before context.

    ``clue`` is a cheap prefilter regex that every match must contain. Texts that match no
    recognizer's prefilter are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    validator: Callable[[Column], Column] | None = None
    clue: str = "[0-9@]"


def passes_luhn(digits: Column) -> Column:
    """Return whether a string of digits has a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    return (
        array_sum(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN has a valid length and mod-97 checksum."""

    def update_remainder(acc: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10)
        return F.concat(acc.cast("string"), value).cast("int") % 97

    rotated = F.regexp_replace(F.translate(iban, " ", ""), "^(.{4})(.*)", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _card_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda match: _digit_count_validator(min_digits, max_digits)(
        match
    ) & passes_luhn(_extract_digits(match))


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


_DIGIT_GROUPS_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_CARD_CONTEXT_WORDS = ("amex", "card", "credit", "debit", "mastercard", "visa")
_PHONE_CONTEXT_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")

# These base scores are high enough that negative context cannot push them below ``MIN_SCORE``.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "email", "mail"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        ("client", "host", "ip"),
        _is_ip,
    ),
    Recognizer(
        "card", _DIGIT_GROUPS_PATTERN, 0.8, _CARD_CONTEXT_WORDS, _card_validator(16, 19)
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.75,
        _PHONE_CONTEXT_WORDS,
        _digit_count_validator(8, 15),
    ),
)
# These are context-dependent: all except IBAN need a nearby context word to reach ``MIN_SCORE``.
HEURISTIC_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.65,
        ("account", "bank", "iban", "transfer"),
        passes_mod_97,
    ),
    Recognizer(
        "short_card",
        _DIGIT_GROUPS_PATTERN,
        0.3,
        _CARD_CONTEXT_WORDS,
        _card_validator(13, 15),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.3,
        ("social security", "ssn"),
        _is_issued_ssn,
    ),
    Recognizer(
        "local_phone",
        r"[+(]?[0-9][\x20()/.0-9-]+[0-9]",
        0.3,
        _PHONE_CONTEXT_WORDS,
        lambda match: ~match.startswith("+") & _digit_count_validator(9, 12)(match),
    ),
)
RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + HEURISTIC_RECOGNIZERS


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``pii`` column listing the detected spans as ``(kind, start, end, score)``.

    Offsets are in code points, end exclusive. Spans are ordered by recognizer, then by start.
    Each recognizer takes the leftmost non-overlapping matches and does not retry a rejected match.
    Spans of different kinds may overlap. Null or empty text produces no spans.
    """
    return docs.withColumn("pii", _find_spans(text_or_empty(), recognizers, min_score))


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """
    text = F.col("text")
    redacted = let(
        _find_spans(text_or_empty(), recognizers, min_score),
        lambda spans: F.when(F.size(spans) > 0, _replace(text, spans)).otherwise(text),
    )
    return docs.withColumn("text", redacted)


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    spans = F.flatten(
        F.array(*(_scored_matches(text, recognizer) for recognizer in recognizers))
    )
    accepted_spans = F.filter(spans, lambda span: span["score"] >= min_score)
    passes_prefilter = text.rlike(
        "|".join(sorted({recognizer.clue for recognizer in recognizers}))
    )
    return F.when(passes_prefilter, accepted_spans).otherwise(
        F.array().cast(_SPANS_TYPE)
    )


def _scored_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return one span per regex match, with a null score if validation fails."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                _score_match(recognizer, gaps[i], matches[i], gaps[i + 1]).alias(
                    "score"
                ),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches)


def _score_match(
    recognizer: Recognizer, before: Column, match: Column, after: Column
) -> Column:
    context_chars = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(before, context_chars), F.left(after, context_chars)
    )

    def context_contains(words: Sequence[str]) -> Column:
        pattern = r"(?iu)\b(?:" + "|".join(map(re.escape, words)) + r")\b"
        return context.rlike(pattern).cast("int") if words else F.lit(0)

    adjustment = CONTEXT_GAIN * context_contains(
        recognizer.context
    ) - CONTEXT_LOSS * context_contains(NEGATIVE_CONTEXT_WORDS)
    is_valid = recognizer.validator(match) if recognizer.validator else F.lit(True)
    return F.when(
        is_valid, F.least(F.round(recognizer.score + adjustment, 6), F.lit(1.0))
    )


def _replace(text: Column, spans: Column) -> Column:
    """Replace the given spans of the text with placeholders."""

    def extract_substring(chunks: Column, start: Column, end: Column) -> Column:
        # Indexing by code point needs a linear scan, so scan only the chunks covering the range.
        first, last = (
            F.floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
        )
        chunk_text = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
        return chunk_text.substr(start % _CHUNK_CHARS + 1, end - start)

    def build_redacted_text(
        chunks: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            prefix = extract_substring(chunks, prev_end, span["start"])
            placeholder = F.format_string("[%S]", span["kind"])
            return F.when(span["start"] >= prev_end, F.concat(prefix, placeholder))

        suffix = extract_substring(chunks, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def redact_spans(sorted_spans: Column) -> Column:
        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
        return let_all(
            [chunks, sorted_spans, prefix_scan(sorted_spans["end"], F.greatest)],
            build_redacted_text,
        )

    sortable_spans = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return let(F.sort_array(sortable_spans), redact_spans)
