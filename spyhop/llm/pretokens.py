"""Split texts into the pre-tokens that byte-level BPE encodes independently."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from spyhop.llm.arrays import run_start_mask, prefix_sums
from spyhop.llm.texts import TextBlock

# The split pattern of the GPT-2 family of vocabularies.
STANDARD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def pretokenize(block: TextBlock, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of ``pattern`` and each text's offset into them.

    Texts must be valid UTF-8. The standard pattern uses a vectorized implementation that produces
    the same matches as the regular expression and is many times faster.
    """
    if pattern == STANDARD_PATTERN:
        boundaries = _find_standard_boundaries(block)
        return TextBlock(block.data, boundaries).to_arrow(), np.searchsorted(
            boundaries, block.offsets
        )
    splitter = regex.compile(pattern)
    matches = [
        [match[0] for match in splitter.finditer(text.decode())] for text in block
    ]
    pretokens = (
        pa.array(matches, pa.list_(pa.large_string())).flatten().cast(pa.large_binary())
    )
    return pretokens, prefix_sums(
        np.array([len(row_matches) for row_matches in matches], np.int64)
    )


def _find_standard_boundaries(block: TextBlock) -> np.ndarray:
    data = block.data
    char_classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[block.offsets] = True
    is_token_boundary = np.append(run_start_mask(char_classes), True) | is_text_boundary

    # Split off the last whitespace character before non-whitespace. A space joins the next token.
    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    )
    is_token_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
    for _ in range(3):
        last_spaces -= (data[last_spaces] & 0xC0) == 0x80
    is_token_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_token_boundary[:-1])
    for suffix in _CONTRACTIONS:
        match_starts = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            match_starts = match_starts[~is_text_boundary[match_starts + offset]]
            match_starts = match_starts[data[match_starts + offset] == letter]
        is_token_boundary[match_starts + 1] = False
        is_token_boundary[match_starts + 1 + len(suffix)] = True
    return np.flatnonzero(is_token_boundary)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    lookup_table = _classify_code_points()
    char_classes = np.frombuffer(
        bytearray(data).translate(lookup_table[:256].tobytes()), np.uint8
    )
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_idx]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    char_classes[non_ascii_idx] = lookup_table[code_points][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return char_classes


@cache
def _classify_code_points() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
