"""Match a weighted lexicon against texts that may contain obfuscated words."""

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc

from nimbostar.llm.batches import normalize_words

# Cyrillic and Greek letters whose upper- or lowercase form resembles a Latin letter. Both cases map to that letter.
_HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "h": "һнη",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "ν",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "w": "ԝ",
    "x": "хχ",
    "y": "уυ",
    "z": "ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter
    for letter, glyphs in _HOMOGLYPHS.items()
    for glyph in glyphs + glyphs.upper()
    if glyph != "I"
}
# Strip invisible characters, which can be inserted into a word. Normalize final sigma, which has no distinct uppercase.
_HOMOGLYPH_TO_LATIN |= dict.fromkeys(
    map(chr, (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)), ""
) | {"ς": "σ"}
# Lowercase nu and upsilon resemble different letters than their capitals do. This only matters next to Latin letters.
_MIXED_SCRIPT_HOMOGLYPHS = {"ν": "v", "υ": "u"}
_HOMOGLYPH_PATTERN = re.compile(f"[{''.join(_HOMOGLYPH_TO_LATIN)}]")

# Leetspeak substitutions. "1" can mean "i" or "l", so it maps to a placeholder that matches both.
_I_OR_L = "ı"
_LEET_TRANSLATION = str.maketrans("0134578@$!", f"o{_I_OR_L}eastbasi")
_LEET_PATTERN = re.compile("[0-9@$!]+")


def _replace_homoglyph(glyph: re.Match) -> str:
    if glyph[0] in _MIXED_SCRIPT_HOMOGLYPHS and re.search(
        "[A-Za-z]", glyph.string[max(glyph.start() - 1, 0) : glyph.end() + 1]
    ):
        return _MIXED_SCRIPT_HOMOGLYPHS[glyph[0]]
    return _HOMOGLYPH_TO_LATIN[glyph[0]]


def _decode_leet(signs: re.Match) -> str:
    """Decode leetspeak adjacent to a letter, stripping "!" at word boundaries. Standalone numbers are unchanged."""
    after_letter = signs.string[signs.start() - 1 : signs.start()].isalpha()
    before_letter = signs.string[signs.end() : signs.end() + 1].isalpha()
    if before_letter:
        return (signs[0] if after_letter else signs[0].lstrip("!")).translate(
            _LEET_TRANSLATION
        )
    return (
        signs[0].rstrip("!").translate(_LEET_TRANSLATION) if after_letter else signs[0]
    )


def fold(texts: pa.Array) -> pa.Array:
    """Normalize case, homoglyphs and leetspeak, leaving one space before and after each word. Accents are preserved."""
    normalized = (unicodedata.normalize("NFKC", text) for text in texts.to_pylist())
    normalized = [
        _LEET_PATTERN.sub(
            _decode_leet, _HOMOGLYPH_PATTERN.sub(_replace_homoglyph, text)
        )
        for text in normalized
    ]
    space_delimited = normalize_words(pa.array(normalized, pa.string()))
    return pc.binary_join(
        pc.ascii_split_whitespace(
            pc.binary_join_element_wise(" ", space_delimited, " ", "")
        ),
        " ",
    )


def _collapse_i_and_l(normalized_text: str) -> str:
    return normalized_text.replace("l", "i").replace(_I_OR_L, "i")


def _matches_spelling(candidate: str, pattern: str) -> bool:
    return candidate == pattern or all(
        actual == expected or _I_OR_L in (actual, expected)
        for actual, expected in zip(candidate, pattern)
    )


class Lexicon:
    """Matches weighted terms and exception phrases using a single Aho-Corasick automaton.

    A term is a word or phrase; a trailing ``*`` makes it a prefix match. One word can match several terms.
    Matches contained in an exception phrase are ignored. The automaton treats "i" and "l" as the same
    character, so its matches are verified against the actual spelling afterwards.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = ()):
        self.weights = dict(weights)
        self.exceptions = tuple(exceptions)
        self._automaton = ahocorasick.Automaton()
        entries = [
            *((term, term) for term in self.weights),
            *((phrase, None) for phrase in self.exceptions),
        ]
        patterns = fold(
            pa.array([raw_pattern for raw_pattern, _ in entries], pa.string())
        ).to_pylist()
        for (raw_pattern, term), pattern in zip(entries, patterns):
            if pattern.strip():
                pattern = pattern.rstrip() if raw_pattern.endswith("*") else pattern
                terms_by_pattern = self._automaton.get(_collapse_i_and_l(pattern), {})
                self._automaton.add_word(
                    _collapse_i_and_l(pattern), terms_by_pattern | {pattern: term}
                )
        self._automaton.make_automaton()

    def terms_in(self, normalized_text: str) -> list[str]:
        """Return the terms matched in a text normalized by ``fold``, once per occurrence outside exception phrases."""
        if not len(self._automaton):
            return []
        spans = [
            (end - len(pattern), end, term)
            for end, terms_by_pattern in self._automaton.iter(
                _collapse_i_and_l(normalized_text)
            )
            for pattern, term in terms_by_pattern.items()
            if _matches_spelling(
                normalized_text[end + 1 - len(pattern) : end + 1], pattern
            )
        ]
        terms, exception_end = [], -1
        for _, end, term in sorted(spans, key=lambda span: (span[0], -span[1])):
            if term is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                terms.append(term)
        return terms
