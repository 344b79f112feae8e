"""Tokenizer adapters that split text into pre-tokens and count the tokens in each.

A pre-token is a span of text whose boundaries the tokenizer never merges across, so a text's token
count is the sum over its pre-tokens. Each file format requires only its own library.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable
from pathlib import Path
from typing import Protocol

import regex

# The pre-tokenization pattern used by byte-level tokenizers.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches word ends before a space, tab, CR or LF only. Normalizers strip some other whitespace
# characters, which joins the adjacent words.
_WORD_END_PATTERN = regex.compile(r"(?<=\P{White_Space})(?=[ \t\r\n])")
# SentencePiece encodes a space as this character, and treats the two as equivalent in its input.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_MARKED_WORD_PATTERN = regex.compile(f"[ {_SPACE_MARK}]++[^ {_SPACE_MARK}]*+")


class Vocabulary(Protocol):
    """The tokenizer interface required for token counting."""

    def split(self, text: str) -> list[str]:
        """Split the text into pre-tokens."""

    def pieces(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token, regardless of its position in the text."""


def create_vocabulary_loader(path: str) -> Callable[[], Vocabulary]:
    """Read a ``.json``, ``.tiktoken`` or ``.model`` file and return a loader to call on executors.

    Raises ``ValueError`` for other extensions, or if the tokenizer's counts are not additive across
    pre-tokens.
    """
    loaders = {
        ".json": _load_json_vocabulary,
        ".tiktoken": _TiktokenTokenizer,
        ".model": _SentencePieceTokenizer,
    }
    file = Path(path)
    if file.suffix not in loaders:
        raise ValueError(f"{path} ends in none of {', '.join(loaders)}")
    load_vocabulary = functools.partial(loaders[file.suffix], file.read_bytes())
    load_vocabulary()
    return load_vocabulary


def _load_json_vocabulary(content: bytes) -> Vocabulary:
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    depends_on_context = any(
        token.single_word or token.lstrip or token.rstrip for token in added_tokens
    )
    if (
        pre_tokenizer
        and not depends_on_context
        and not getattr(tokenizer.model, "dropout", None)
    ):
        if isinstance(pre_tokenizer, pre_tokenizers.ByteLevel):
            if (
                pre_tokenizer.use_regex
                and not pre_tokenizer.add_prefix_space
                and not tokenizer.normalizer
            ):
                return _ByteLevelTokenizer(tokenizer)
        elif _WhitespaceTokenizer.suits(tokenizer):
            return _WhitespaceTokenizer(tokenizer)
    raise ValueError(
        "the tokenizer is neither plain byte-level nor one that drops white space"
    )


class _WhitespaceTokenizer:
    """Adapter for a ``tokenizers`` model that splits on whitespace and discards it."""

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer

    @staticmethod
    def suits(tokenizer) -> bool:
        words = [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(" a  b\tc\nd ")
        ]
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return words == list("abcd") and not any(
            _WORD_END_PATTERN.search(t.content) for t in added_tokens
        )

    def split(self, text: str) -> list[str]:
        return _WORD_END_PATTERN.split(text)

    def pieces(self, pre_token: str) -> int:
        return len(self._tokenizer.encode(pre_token, add_special_tokens=False))


class _ByteLevelTokenizer(_WhitespaceTokenizer):
    """Adapter for a byte-level ``tokenizers`` model. Each special token is its own pre-token."""

    def __init__(self, tokenizer):
        super().__init__(tokenizer)
        self._pattern = regex.compile(PRE_TOKEN_PATTERN)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        special_pattern = "|".join(
            map(regex.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._special = regex.compile(f"({special_pattern or '(?!)'})")
        self._undisputed = functools.cache(self._classed_alike)

    def split(self, text: str) -> list[str]:
        # The regex is several times faster than the tokenizer, but they may use different Unicode
        # versions. Fall back to the tokenizer if they classify any character differently.
        use_regex = text.isascii() or all(map(self._undisputed, set(text)))
        pre_tokenize = self._pattern.findall if use_regex else self._cut_by_tokenizer
        parts = self._special.split(text)
        pre_tokens = parts[1::2]
        for plain_text in parts[::2]:
            pre_tokens += pre_tokenize(plain_text)
        return pre_tokens

    def _cut_by_tokenizer(self, text: str) -> list[str]:
        splits = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in splits]

    def _classed_alike(self, character: str) -> bool:
        probe = character.join("a1!\ta")
        return self._pattern.findall(probe) == self._cut_by_tokenizer(probe)


class _TiktokenTokenizer:
    """Adapter for a ``tiktoken`` rank file, using ``PRE_TOKEN_PATTERN`` and no special tokens.

    That pattern always splits where whitespace begins, regardless of the Unicode version.
    """

    def __init__(self, content: bytes):
        import tiktoken

        entries = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in entries}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def split(self, text: str) -> list[str]:
        return _WORD_END_PATTERN.split(text)

    def pieces(self, pre_token: str) -> int:
        return len(self._encoding.encode_ordinary(pre_token))


class _SentencePieceTokenizer:
    """Adapter for a SentencePiece model with a dummy prefix space and no pieces spanning words."""

    def __init__(self, content: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._lead_in = self._model.encode("a", out_type=str)
        vocab_pieces = map(self._model.id_to_piece, range(len(self._model)))
        spans_words = any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in vocab_pieces
        )
        if spans_words or not self._lead_in[0].startswith(_SPACE_MARK):
            raise ValueError("the model's pieces do not start anew at each word")

    def split(self, text: str) -> list[str]:
        return _MARKED_WORD_PATTERN.findall(" " + text) if text else []

    def pieces(self, pre_token: str) -> int:
        # Prepend a word so that the dummy prefix space is not added to the pre-token.
        return len(self._model.encode("a" + pre_token)) - len(self._lead_in)
