"""Normalize text to lowercase words, reversing obfuscation such as homoglyphs and leetspeak."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

# Cyrillic, Greek and phonetic homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвЬьΒβ",
    "c": "Сс",
    "d": "ԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НнһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "ӏŁł",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟοØø",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they represent.
SUBSTITUTES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "@": "a",
}

_LEET_SYMBOLS = "!$@"
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_TO_LETTERS = str.maketrans(SUBSTITUTES)
_SYMBOLS_TO_SPACES = str.maketrans(dict.fromkeys(_LEET_SYMBOLS, " "))
_LEET_PATTERN = re.compile(f"[0-9{_LEET_SYMBOLS}]+")


class TextNormalizer:
    """Normalizes text, caching the translation of each character."""

    def __init__(self):
        self._plain = _TranslationCache(_plain)
        self._bare = _TranslationCache(_bare)

    def words(self, text: str) -> list[str]:
        """Tokenize text into case-folded alphanumeric words, replacing homoglyphs and leetspeak.

        Invisible characters are dropped. Digits are decoded only next to a letter, and symbols only
        before one, so numbers and trailing punctuation are not misread as letters.
        """
        normalized = unicodedata.normalize("NFKC", text).translate(self._plain)
        return _LEET_PATTERN.sub(_decode_leetspeak, normalized).split()

    def without_accents(self, normalized: str) -> str:
        """Strip accents from normalized text, preserving character offsets."""
        return normalized if normalized.isascii() else normalized.translate(self._bare)


class _TranslationCache(dict):
    def __init__(self, replace: Callable[[str], str]):
        super().__init__()
        self._replace = replace

    def __missing__(self, code_point: int) -> str:
        self[code_point] = self._replace(chr(code_point))
        return self[code_point]


def _plain(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Mn", "Me", "Cf"):
        return ""
    if category[0] in "LMN" or character in _LEET_SYMBOLS:
        return _HOMOGLYPH_TO_LATIN.get(character) or character.casefold()
    return " "


def _bare(character: str) -> str:
    base, *marks = unicodedata.normalize("NFD", character)
    return (
        _HOMOGLYPH_TO_LATIN.get(base, base)
        if all(map(unicodedata.combining, marks))
        else character
    )


def _decode_leetspeak(match: re.Match) -> str:
    text, leet_chars, (start, end) = match.string, match[0], match.span()
    follows_letter = text[start - 1 : start].isalpha()
    if text[end : end + 1].isalpha():
        word_chars = (
            leet_chars
            if follows_letter and "!!" not in leet_chars
            else leet_chars.lstrip("!")
        )
        return word_chars.translate(_LEET_TO_LETTERS).rjust(len(leet_chars))
    if follows_letter:
        return (
            leet_chars.rstrip(_LEET_SYMBOLS)
            .translate(_LEET_TO_LETTERS)
            .ljust(len(leet_chars))
        )
    return leet_chars.translate(_SYMBOLS_TO_SPACES)
