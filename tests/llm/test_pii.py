"""Tests for PII detection and redaction against reference regexes. All PII here is synthetic."""

import random
import re
from collections import Counter

from shiftledger.llm.jobs import personal_data_report
from shiftledger.llm.pii import find_personal_data, redact_personal_data
from tests.llm.corpus import (
    to_multiset,
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    sha256,
)


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    weighted = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        16 <= len(extract_digits(match)) <= 19
        and sum(w // 10 + w % 10 for w in weighted) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def run_pii_detection(spark, texts):
    pii_df = find_personal_data(documents(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    return [row.pii for row in pii_df.collect()]


def test_high_confidence_spans_match_reference_on_random_text(spark):
    parts = [
        "4111 1111 1111 1111",
        "a@b.c",
        "10.0.255.1",
        "+1 (555) 010-9999",
        "0" * 25,
        "order",
    ]
    parts += ["256", "😀", "é", *"..@@  -+_(19x\n"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(1500)]
    for text, spans in zip(texts, run_pii_detection(spark, texts)):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_DETECTORS
        ] == find_reference_spans(text), text


def test_ambiguous_pii_types_are_validated_by_checksum_and_context(spark):
    expected = {
        "pay to GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "pay to GB83 WEST 1234 5698 7654 32 today": [],
        "serial GB82WEST12345698765432": [],
        "my SSN is 219-09-9999": ["ssn"],
        "my SSN is 666-09-9999": [],
        "row 219-09-9999 of the table": [],
        "Amex 3782 822463 10005": ["short_card"],
        "Amex 3782 822463 10006": [],
        "parcel 3782 822463 10005": [],
        "call (555) 010-9999": ["local_phone"],
        "call +1 555 010 9999": ["phone"],
    }
    assert [
        [span.kind for span in spans] for spans in run_pii_detection(spark, expected)
    ] == list(expected.values())


def test_context_adjusts_score_without_dropping_high_confidence_span(spark):
    texts = [f"{word} 4111111111111111" for word in ("invoice", "some", "visa")]
    assert [span.score for (span,) in run_pii_detection(spark, texts)] == [
        0.6,
        0.8,
        1.0,
    ]


def test_long_inputs_and_many_spans_do_not_overflow_stack(spark):
    texts = ["1" * 300_000, "a" * 300_000, "a@b" + ".c" * 100_000, "😀 a@b.c " * 20_000]
    assert list(map(len, run_pii_detection(spark, texts))) == [0, 0, 1, 20_000]
    redacted_df = redact_personal_data(documents(spark, [(1, texts[-1])]))
    assert redacted_df.first().text == "😀 [EMAIL] " * 20_000


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    docs_df = documents(
        spark, [(1, "é x@10.0.0.1 or +1 555 010 9999"), *make_edge_case_rows()]
    )
    expected_df = documents(
        spark, [(1, "é [EMAIL] or [PHONE]"), *make_edge_case_rows()]
    )
    assert to_multiset(redact_personal_data(docs_df)) == to_multiset(expected_df)
    assert redact_personal_data(documents(spark, [])).collect() == []


def test_report_matches_reference_on_generated_corpus(spark, plant_dir):
    def build_expected_row(doc_id, text):
        spans = find_reference_spans(text)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        return doc_id, *counts, sha256(",".join("%s:%d:%d" % span for span in spans))

    expected = Counter(
        build_expected_row(*doc)
        for doc in read_fixture_rows("documents", "doc_id", "text")
    )
    assert to_multiset(personal_data_report(spark, plant_dir).drop("spans")) == expected
