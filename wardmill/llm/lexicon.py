"""Aho-Corasick term matching for a weighted lexicon, robust to obfuscated spellings.

Normalized text has a single space between words and at both ends, so spaces in a pattern mark word boundaries:
``" idiot "`` matches a whole word, ``" idiot"`` a word prefix, and ``" trash can "`` a phrase. Accents distinguish
words in many languages, so a pattern's accents must appear in the text; extra accents are treated as obfuscation.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import ahocorasick

# Maps each Latin letter to the digits, symbols and Cyrillic or Greek letters that resemble it. "1" can replace
# either "i" or "l", so both letters normalize to "i".
_HOMOGLYPHS = {
    "a": "4@АаΑα",
    "b": "8ВвΒβ",
    "c": "Сс",
    "d": "ԁ",
    "e": "3€ЕеΕε",
    "g": "9ɡ",
    "h": "НнΗһ",
    "i": "1lLıІіΙιӏ",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "пΝη",
    "o": "0ОоΟο",
    "p": "РрΡρ",
    "r": "г",
    "s": "5$Ѕѕ",
    "t": "7ТтΤτ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LETTER = {
    homoglyph: letter
    for letter, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_INNER_BANG_OR_PIPE = re.compile(r"[!|](?<=\w.)(?=\w)")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __init__(self, rule: Callable[[str], str]):
        self._rule = rule

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._rule(chr(code_point)))


def _normalize_char(character: str) -> str:
    normalized = ""
    for part in unicodedata.normalize("NFKD", character):
        if part in _HOMOGLYPH_TO_LETTER or unicodedata.category(part)[0] in "LNM":
            normalized += _HOMOGLYPH_TO_LETTER.get(part) or "".join(
                _HOMOGLYPH_TO_LETTER.get(char, char) for char in part.casefold()
            )
        elif unicodedata.category(part) != "Cf":
            normalized += " "
    return "".join(
        part
        for part in unicodedata.normalize("NFC", normalized)
        if not unicodedata.combining(part)
    )


_NORMALIZATION_TABLE = _LazyTranslationTable(_normalize_char)
_STRIP_ACCENTS_TABLE = _LazyTranslationTable(
    lambda character: unicodedata.normalize("NFD", character)[0]
)


def tokenize_normalized(text: str) -> list[str]:
    """Split text into case-folded words, removing invisible characters and replacing homoglyphs."""
    return (
        _INNER_BANG_OR_PIPE.sub("i", unicodedata.normalize("NFC", text))
        .translate(_NORMALIZATION_TABLE)
        .split()
    )


def join_and_pad(words: Iterable[str]) -> str:
    return f" {' '.join(words)} "


def pattern_of(entry: str) -> str:
    """Convert a lexicon word or phrase to a match pattern. A trailing ``*`` matches any suffix."""
    if not (words := tokenize_normalized(entry)):
        raise ValueError(f"{entry!r} has no letters to match")
    return join_and_pad(words).rstrip() if entry.endswith("*") else join_and_pad(words)


class TermMatcher:
    """Finds terms and exception phrases in a single pass over normalized text."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        accent_variants = defaultdict(list)
        for is_term, patterns in ((True, terms), (False, exceptions)):
            for pattern in patterns:
                accent_variants[pattern.translate(_STRIP_ACCENTS_TABLE)].append(
                    (pattern, is_term)
                )
        self._automaton = ahocorasick.Automaton()
        for unaccented, patterns in accent_variants.items():
            self._automaton.add_word(unaccented, patterns)
        self._automaton.make_automaton()

    def hits(self, normalized_text: str) -> Iterator[tuple[int, str]]:
        """Yield the start offset and term of each match that is not contained in an exception phrase."""
        if not len(self._automaton):
            return
        unaccented = normalized_text.translate(_STRIP_ACCENTS_TABLE)
        matches = []
        for match_end, patterns in self._automaton.iter(unaccented):
            for pattern, is_term in patterns:
                start = match_end + 1 - len(pattern)
                if all(
                    char in (normalized_text[i], unaccented[i])
                    for i, char in enumerate(pattern, start)
                ):
                    matches.append((start, is_term, match_end, pattern))
        exception_end = -1
        for start, is_term, end, pattern in sorted(matches):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                yield start, pattern
