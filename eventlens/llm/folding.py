"""Normalize obfuscated spellings, such as homoglyphs and leetspeak, used to evade word filters."""

import itertools
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np

from eventlens.llm.text import build_translation_table, translate

# Cyrillic, Greek and phonetic homoglyphs, keyed by the Latin letter they resemble. An uppercase
# letter is listed only if it resembles a different letter than its lowercase form does.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһΗ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "ηΝ",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to their replacements. "1" stands for either i or l.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "1",
    "|": "1",
}

_LEET_TABLE = str.maketrans(LEET_SUBSTITUTIONS)
_LEET_RUN_PATTERN = re.compile(r"[0-9@$!|][0-9@$!|]*")
# Treated as punctuation at a word boundary, as in "@name" and "stop!".
_EDGE_SYMBOLS = "@!|"
_MAX_AMBIGUOUS_LETTERS = 6


@cache
def folding_table() -> np.ndarray:
    """Build the translation table for character folding.

    It lowercases letters, maps homoglyphs to Latin, removes invisible characters and combining
    diacritics, and replaces other non-word characters, except leetspeak symbols, with spaces.
    """
    glyph_to_latin = {
        glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
    }

    def fold_character(character: str) -> str:
        category = unicodedata.category(character)
        if category == "Cf" or "\u0300" <= character <= "\u036f":
            return ""
        if category[0] in "LMN" or character in LEET_SUBSTITUTIONS:
            lower = character.lower()[0]
            return glyph_to_latin.get(character) or glyph_to_latin.get(lower, lower)
        return " "

    return build_translation_table(fold_character)


def normalize_words(text: str | None, table: np.ndarray) -> list[str]:
    """Split text into normalized, deobfuscated words, preserving numbers and accented letters."""
    folded = translate(unicodedata.normalize("NFKC", text or ""), table)
    return _LEET_RUN_PATTERN.sub(_decode_leet_match, f" {folded} ").split()


def generate_spelling_variants(term: str) -> Iterator[str]:
    """Yield a normalized term and its variants with "1" replacing any of its first few i and l."""
    ambiguous = [index for index, letter in enumerate(term) if letter in "il"][
        :_MAX_AMBIGUOUS_LETTERS
    ]
    choices = [letter + "1" * (index in ambiguous) for index, letter in enumerate(term)]
    return map("".join, itertools.product(*choices))


def _decode_leet_match(match: re.Match) -> str:
    run = match[0]
    at_word_start = match.string[match.start() - 1] == " "
    at_word_end = match.string[match.end()] == " "
    if at_word_start:
        run = run.lstrip(_EDGE_SYMBOLS)
    if at_word_end:
        run = run.rstrip(_EDGE_SYMBOLS)
    return run if at_word_start and at_word_end else run.translate(_LEET_TABLE)
