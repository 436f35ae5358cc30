"""Normalize the homoglyphs and leetspeak digits and symbols used to evade word filters."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

from spyhop.llm.arrays import collapse_spaces

# Maps each Latin letter to the Cyrillic, Greek and phonetic letters and digits that resemble it.
_HOMOGLYPHS = {
    "a": "аАαΑɑᴀ4",
    "b": "вВΒʙ8",
    "c": "сСϲϹᴄ",
    "d": "ԁᴅ",
    "e": "еЕεΕᴇ3",
    "g": "ɡɢ9",
    "h": "һнНΗʜ",
    "i": "іІιΙıɪ1",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "l": "ӏʟ",
    "m": "мМΜᴍ",
    "n": "ηΝɴ",
    "o": "оОοΟᴏ0",
    "p": "рРρΡᴘ",
    "q": "ԛԚ",
    "r": "ʀ",
    "s": "ѕЅꜱ5",
    "t": "тТτΤᴛ7",
    "u": "υᴜ",
    "v": "νѵᴠ",
    "w": "ԝԜωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Symbols that are treated as a letter when followed by a letter.
_SYMBOL_TO_LATIN = {"@": "a", "$": "s"}

_BLANK, _INVISIBLE, _NOT_YET_SEEN = ord(" "), 1, 0


def fold(text: str) -> str:
    """Return the text's words normalized and lowercased, separated and padded by single spaces.

    Compatibility forms such as full-width or bold letters are NFKC-normalized, and invisible
    characters are dropped. Accents are preserved because they distinguish words.
    """
    encoded = unicodedata.normalize("NFKC", f" {text} ").encode("utf-32-le", "replace")
    code_points = np.frombuffer(encoded, "<u4")
    table = _get_fold_table()
    folded = table.take(code_points)
    if not folded.all():
        for code_point in np.unique(code_points[folded == _NOT_YET_SEEN]).tolist():
            table[code_point] = _fold_character(chr(code_point))
        folded = table.take(code_points)
    for symbol, letter in _SYMBOL_TO_LATIN.items():
        positions = np.flatnonzero(code_points == ord(symbol))
        folded[positions[folded[positions + 1] != _BLANK]] = ord(letter)
    return collapse_spaces(folded[folded != _INVISIBLE]).tobytes().decode("utf-32-le")


def _fold_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf":
        return _INVISIBLE
    if category[0] not in "LMN":
        return _BLANK
    lower = character.lower()[0]
    return ord(
        _HOMOGLYPH_TO_LATIN.get(character) or _HOMOGLYPH_TO_LATIN.get(lower, lower)
    )


@cache
def _get_fold_table() -> np.ndarray:
    """Return the lazily populated lookup table from each code point to its folded form."""
    return np.full(sys.maxunicode + 1, _NOT_YET_SEEN, "<u4")
