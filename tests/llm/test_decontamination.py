"""Test the containment search against a brute-force comparison of all item-document pairs."""

import random
import re

import pytest

from shiftledger.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from shiftledger.llm.jobs import contamination_report
from shiftledger.operators.frames import create_constant_df
from tests.llm.corpus import (
    to_multiset,
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    generate_text,
    windows,
)


def shingle_set(text):
    return set(
        windows(tuple(re.sub(r"[^\w\s]|_", "", (text or "").casefold()).split()), 5)
    )


def brute_force_matches(rows, items):
    item_shingles = [
        (item_id, shingle_set(text)) for item_id, text in items if shingle_set(text)
    ]
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    pairs = (
        (i, j, len(doc & item) / len(item))
        for i, doc in doc_shingles
        for j, item in item_shingles
    )
    return {pair for pair in pairs if pair[2] >= 0.8}


def make_items_df(spark, items):
    return create_constant_df(spark, "item_id BIGINT, text STRING", items).selectExpr(
        "*", "1 AS end"
    )


@pytest.mark.parametrize(
    "search",
    [
        ContaminationConfig(),
        ContaminationConfig(block_bytes=20_000),
        ContaminationConfig(rows_per_band=2),
    ],
)
def test_finds_matches_across_item_and_document_lengths(spark, search):
    rng = random.Random(11)
    items = [
        (n, generate_text(rng, rng.choice([5, 6, 9, 14, 21, 37, 60, 300])))
        for n in range(80)
    ]

    def make_contaminated_text(item_text):
        tokens = item_text.upper().split()
        for _ in range(rng.randint(0, 2)):
            tokens[rng.randrange(len(tokens))] = "edited"
        padding = [generate_text(rng, rng.choice([0, 30, 1500])) for _ in range(2)]
        return f"{padding[0]}\n{' | '.join(tokens)} {padding[1]}"

    rows = [
        (n, make_contaminated_text(rng.choice(items)[1])) for n in range(400)
    ] + make_edge_case_rows()
    matches = find_benchmark_items(
        documents(spark, rows), make_items_df(spark, items), search
    )
    matches = set(to_multiset(matches, "key.doc_id", "item_id", "containment"))
    expected = brute_force_matches(rows, items)
    assert len(expected) > 150
    assert matches <= expected and len(matches) >= 0.99 * len(expected)


def test_handles_edge_case_items_and_duplicate_rows(spark):
    question = "which of these five rivers is the longest"
    items_df = make_items_df(
        spark, [(1, question), (1, question), (2, None), (3, ""), (4, "one")]
    )
    contaminated_rows = [
        (7, f"Quiz: {question}?"),
        (7, f"Quiz: {question}?"),
        (None, question),
    ]
    clean_rows = [(7, "which of these five is best"), *make_edge_case_rows()]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    assert to_multiset(drop_contaminated(docs_df, items_df)) == to_multiset(
        documents(spark, clean_rows)
    )
    flags = to_multiset(
        flag_contaminated(docs_df, items_df),
        "contaminated",
        "string(item_ids)",
        "containment",
    )
    assert flags == {
        (True, "[1]", 1.0): len(contaminated_rows),
        (False, "[]", 0.0): len(clean_rows),
    }


def test_handles_empty_inputs_and_null_text(spark):
    docs_df = documents(spark, make_edge_case_rows())
    items_df = make_items_df(spark, [(None, "a b c d e f")])
    assert to_multiset(
        drop_contaminated(docs_df, make_items_df(spark, []))
    ) == to_multiset(docs_df)
    assert flag_contaminated(documents(spark, []), items_df).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [(1, None), (2, "a b c d e f")]), items_df
        ).count()
        == 1
    )


def test_report_matches_brute_force_on_generated_corpus(spark, plant_dir):
    rows = read_fixture_rows("documents", "doc_id", "text")
    contaminated_ids = {
        doc_id
        for doc_id, *_ in brute_force_matches(
            rows, read_fixture_rows("benchmark", "item_id", "text")
        )
    }
    report = to_multiset(
        contamination_report(spark, plant_dir), "doc_id", "contaminated"
    )
    assert contaminated_ids and report == {
        (doc_id, doc_id in contaminated_ids): 1 for doc_id, _ in rows
    }
