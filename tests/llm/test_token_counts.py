"""Tests for token counts against full-text encoding with the reference tokenizers."""

import base64
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from shiftledger.llm.jobs import TOKENIZER, token_count_report
from shiftledger.llm.token_counts import count_tokens, tokenizer_path
from shiftledger.llm.vocabularies import PRE_TOKEN_PATTERN, create_vocabulary_loader
from tests.llm.corpus import (
    to_multiset,
    documents,
    read_fixture_rows,
    make_edge_case_rows,
)

OTHER_TOKENIZERS = [
    "word_bpe_49k.json",
    "byte_bpe_multi_50k.tiktoken",
    "piece_bpe_32k.model",
]


def load_encoder(name):
    path = tokenizer_path(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    if name.endswith(".tiktoken"):
        lines = map(str.split, Path(path).read_text().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            name, pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


def compute_expected_token_counts(rows, name=TOKENIZER):
    encode = load_encoder(name)
    return Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )


def make_tokenizer_edge_case_rows():
    rng = random.Random(3)
    parts = [
        "<|endoftext|>",
        "<|end",
        "it",
        "'s",
        "'LL",
        "'",
        "12",
        "漢字",
        "😀",
        "e\u0301",
    ]
    parts += [*"   \n\t\r!\x1c\x85\xa0\u2028\u180e\u2581"]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(300)]
    code_points = [code for code in range(0, 0x33500, 7) if not 0xD800 <= code < 0xE000]
    texts += [
        " a".join(map(chr, code_points[start : start + 20]))
        for start in range(0, len(code_points), 20)
    ]
    return [*enumerate(texts), *make_edge_case_rows(10_000)]


@pytest.mark.parametrize("broadcast_bytes", [0, 5_000, 1 << 24])
def test_counts_are_exact_for_any_broadcast_size(spark, broadcast_bytes):
    rows = make_tokenizer_edge_case_rows()
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_path(TOKENIZER), broadcast_bytes
    )
    assert to_multiset(counts_df) == compute_expected_token_counts(rows)


def test_empty_corpus_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), tokenizer_path(TOKENIZER)).collect() == []


@pytest.mark.parametrize("name", OTHER_TOKENIZERS)
def test_counts_are_exact_for_each_tokenizer_format(spark, name):
    rows = make_tokenizer_edge_case_rows()
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_path(name), broadcast_bytes=5_000
    )
    assert to_multiset(counts_df) == compute_expected_token_counts(rows, name)


@pytest.mark.parametrize("name", [TOKENIZER, *OTHER_TOKENIZERS])
def test_counts_per_pre_token_sum_to_full_text_count(name):
    vocabulary = create_vocabulary_loader(tokenizer_path(name))()
    encode = load_encoder(name)
    for (text,) in read_fixture_rows("documents", "text", size="sf0.001"):
        assert sum(map(vocabulary.pieces, vocabulary.split(text or ""))) == len(
            encode(text or "")
        )


@pytest.mark.parametrize(
    "cutter",
    [None, pre_tokenizers.ByteLevel(use_regex=False), pre_tokenizers.Metaspace()],
)
def test_rejects_unsupported_pre_tokenizer(tmp_path, cutter):
    tokenizer = Tokenizer(models.BPE())
    path = str(tmp_path / "other.json")
    tokenizer.pre_tokenizer = cutter
    tokenizer.save(path)
    with pytest.raises(ValueError, match="byte-level"):
        create_vocabulary_loader(path)


def test_rejects_unknown_file_extension():
    with pytest.raises(ValueError, match="ends in none of"):
        create_vocabulary_loader("vocabulary.txt")


def test_report_matches_reference_on_generated_corpus(spark, plant_dir):
    expected = compute_expected_token_counts(
        read_fixture_rows("documents", "doc_id", "text")
    )
    assert to_multiset(token_count_report(spark, plant_dir)) == Counter(
        (*row, row[2] > 512) for row in expected
    )
