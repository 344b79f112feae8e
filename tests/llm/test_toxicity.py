"""Tests for text normalization, toxicity scoring and lexicon learning.

The insults and their obfuscated variants are synthetic.
"""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shiftledger.llm.folding import TextNormalizer
from shiftledger.llm.jobs import toxicity_report
from shiftledger.llm.toxicity import (
    PADDING_WORDS,
    Lexicon,
    learn_lexicon,
    score_toxicity,
)
from shiftledger.operators.frames import create_constant_df
from tests.llm.corpus import (
    to_multiset,
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_fixture_dir

TERMS = {"slob": 1.0, "dolt*": 0.5, "dolts": 2.0, "go away": 1.0, "pâte": 1.0}
LEXICON = Lexicon(TERMS, exceptions=["slob ice"], threshold=0.01)


def make_labels_df(spark, rows):
    return create_constant_df(spark, "doc_id BIGINT, toxic INT", rows)


@pytest.mark.parametrize(
    "written",
    [
        "SLOB!!",
        "5l0b",
        "$lob",
        "ѕlоb",
        "ｓｌｏｂ",
        "sl\u200bob",
        "slöb",
        "slo8$$$",
        "𝐬𝐥𝐨𝐛",
    ],
)
def test_normalizes_obfuscated_words(written):
    normalizer = TextNormalizer()
    normalized = " ".join(normalizer.words(f"a {written}, 5108 times"))
    assert normalizer.without_accents(normalized) == "a slob 5108 times"


def test_score_sums_term_weights_excluding_exceptions(spark):
    expected_weights = {
        "slob sl0b slöb": 3.0,
        "pâte pate pâté": 1.0,
        "slobber and unslob": 0.0,
        "doltish dolts": 2.5,
        "GO\n\naway!": 1.0,
        "slob ice, you slob": 1.0,
        "slob " + "word " * 1000: 1.0,
    }
    scored_df = score_toxicity(
        documents(spark, [*enumerate(expected_weights), *make_edge_case_rows()]),
        LEXICON,
    )
    assert scored_df.count() == len(expected_weights) + len(make_edge_case_rows())
    for row in scored_df.collect():
        density = expected_weights.get(row.text, 0) / (
            len((row.text or "").split()) + PADDING_WORDS
        )
        assert row.score == pytest.approx(density / (density + LEXICON.threshold))


def test_lexicon_learns_stems_without_overfitting_to_duplicates(spark):
    rng = random.Random(10)
    duplicate_text = generate_text(rng, 100) + " grubkin"
    texts = [generate_text(rng, 100) for _ in range(300)] + [duplicate_text] * 40
    texts += [
        f"{generate_text(rng, 50)} grubk{suffix} {generate_text(rng, 50)}"
        for suffix in "abcdefghijklmnopqrst"
    ]
    labels = [(n, int(n >= 300)) for n in range(len(texts))] + [
        (None, 1),
        (1003, None),
        (300, 0),
    ]
    docs_df = documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    lexicon = learn_lexicon(docs_df, make_labels_df(spark, labels))
    assert lexicon.terms and all(term.startswith("grub") for term in lexicon.terms)
    unseen_df = documents(
        spark, [(1, "you GRUBKOVS"), (2, duplicate_text.removesuffix("grubkin"))]
    )
    assert set(
        to_multiset(score_toxicity(unseen_df, lexicon), "doc_id", "score >= 0.5")
    ) == {(1, 1), (2, 0)}


def test_handles_empty_labels_or_documents(spark):
    docs_df = documents(spark, make_edge_case_rows())
    lexicon = learn_lexicon(docs_df, make_labels_df(spark, []))
    assert set(to_multiset(score_toxicity(docs_df, lexicon), "score")) == {(0.0,)}
    assert (
        learn_lexicon(documents(spark, []), make_labels_df(spark, [(1, 1)]), LEXICON)
        == LEXICON
    )
    assert score_toxicity(documents(spark, []), LEXICON).collect() == []


def test_held_out_recall_and_precision_meet_thresholds(spark):
    labels = dict(read_fixture_rows("labels", "doc_id", "toxic", size="sf0.1"))
    held_out = (
        toxicity_report(spark, get_fixture_dir("sf0.1")).filter("held_out").collect()
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in held_out
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 19 * confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, plant_dir, tmp_path):
    doc_ids, labels = zip(*read_fixture_rows("labels", "doc_id", "toxic"))
    flipped_labels = [
        label ^ (zlib.crc32(str(i).encode()) % 5 == 0)
        for i, label in zip(doc_ids, labels)
    ]
    pq.write_table(
        pa.table({"doc_id": doc_ids, "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{plant_dir}/documents.parquet")
    assert to_multiset(toxicity_report(spark, str(tmp_path))) == to_multiset(
        toxicity_report(spark, plant_dir)
    )
