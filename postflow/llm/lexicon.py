"""Weighted lexicon matching with Aho-Corasick, on text normalized to remove obfuscation."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

# Cyrillic and Greek letters, digits and symbols, keyed by the Latin letter they resemble. The digit
# 1 resembles both i and l, so all three normalize to i.
HOMOGLYPHS = {
    "a": "аα4@",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іιıl1",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}

# Not treated as homoglyphs: standalone numbers, trailing symbols and the @ of a mention.
_NUMBER = re.compile(r"[0-9](?<![\w@$][0-9])[0-9]*(?![\w@$])")
_SIGNS = re.compile(r"[@$](?<![@$]{2})(?:[@$]*(?![\w@$])|(?<=@)(?<!\w@))")

STEM_WILDCARD = "*"


class _NormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's mapping."""

    def __missing__(self, code_point: int) -> str:
        normalized = ""
        for char in unicodedata.normalize(
            "NFKD", _HOMOGLYPH_TO_LATIN.get(chr(code_point), chr(code_point))
        ).casefold():
            if char in _HOMOGLYPH_TO_LATIN or char.isalnum():
                normalized += _HOMOGLYPH_TO_LATIN.get(char, char)
            elif unicodedata.category(char) not in ("Mn", "Mc", "Cf"):
                normalized += " "
        self[code_point] = normalized
        return normalized


_NORMALIZATION_TABLE = _NormalizationTable()


def folded_words(text: str) -> list[str]:
    """Tokenize text, normalizing case and homoglyphs and dropping accents and invisible chars."""
    if "@" in text or "$" in text:
        text = _SIGNS.sub(" ", text)
    return _NUMBER.sub(" ", text).translate(_NORMALIZATION_TABLE).split()


def folded_term(term: str) -> str:
    """Normalize a term for matching, preserving any trailing wildcard."""
    return " ".join(folded_words(term)) + STEM_WILDCARD * term.endswith(STEM_WILDCARD)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and an allowlist of phrases within which matches are ignored.

    A term is a word or phrase. A trailing ``*`` matches any longer word with that prefix.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


class LexiconMatcher:
    """Finds all terms and exceptions of a lexicon in one pass over a text."""

    def __init__(self, lexicon: Lexicon):
        self.weights = lexicon.weights
        self.automaton = ahocorasick.Automaton()
        entries = {term: term for term in sorted(self.weights, key=self.weights.get)}
        for entry, term in (entries | dict.fromkeys(lexicon.exceptions)).items():
            if words := folded_words(entry):
                is_stem = entry.endswith(STEM_WILDCARD)
                pattern = " " + " ".join(words) + ("" if is_stem else " ")
                self.automaton.add_word(pattern, (term, len(pattern), is_stem))
        self.automaton.make_automaton()

    def find(self, words: list[str]) -> list[str]:
        """Find terms in normalized words, keeping the highest-weighted match per start position."""
        if not len(self.automaton):
            return []
        text = f" {' '.join(words)} "
        matches, exception_ends = [], {}
        for end, (term, length, is_stem) in self.automaton.iter(text):
            start = end - length + 1
            if term is None:
                exception_ends.update(dict.fromkeys(range(start, end), end))
            elif not is_stem or text[end + 1] != " ":
                matches.append((start, self.weights[term], end, term))
        best_by_start = {}
        for start, _, end, term in sorted(matches):
            if end > exception_ends.get(start, 0):
                best_by_start[start] = term
        return list(best_by_start.values())
