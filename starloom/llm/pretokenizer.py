r"""Pre-tokenization for byte-level BPE: split text into the words within which merges are applied.

This is a vectorized implementation of the standard GPT-2 pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import codecs
import re
import sys
from collections.abc import Collection, Iterator

import numpy as np

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, WHITE = range(4)

# Letters and numbers added in Unicode 16, which the tokenizers library supports but Python 3.13 does not.
NEW_LETTERS = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
    11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"""
NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
# ASCII information separators, which Python treats as whitespace but the tokenizers library does not.
NON_WHITESPACE = "1C-1F"


def _build_character_classes() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    predicates = (np.strings.isalpha, np.strings.isnumeric, np.strings.isspace)
    classes = np.select(
        [predicate(characters) for predicate in predicates],
        [LETTER, NUMBER, WHITE],
        OTHER,
    ).astype(np.uint8)
    for ranges, char_class in (
        (NEW_LETTERS, LETTER),
        (NEW_NUMBERS, NUMBER),
        (NON_WHITESPACE, OTHER),
    ):
        for first, _, last in (span.partition("-") for span in ranges.split()):
            classes[int(first, 16) : int(last or first, 16) + 1] = char_class
    return classes


_CHARACTER_CLASSES = _build_character_classes()


def find_word_boundaries(
    data: bytes, text_ends: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    """Return the byte offsets of word boundaries, from 0 to the end of the last complete character.

    Words never cross an offset in ``text_ends``, and each of the ``special_tokens`` is a separate word.
    """
    text, num_bytes = codecs.utf_8_decode(data, "strict", False)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    offsets = np.flatnonzero(
        np.append(np.frombuffer(data, np.uint8, num_bytes) & 0xC0 != 0x80, True)
    )
    is_hard_boundary = np.zeros(len(offsets), bool)
    is_hard_boundary[[0, -1]] = is_hard_boundary[
        np.searchsorted(offsets, text_ends)
    ] = True
    special_spans = list(
        _find_special_token_spans(text, is_hard_boundary, special_tokens)
    )
    for span in special_spans:
        is_hard_boundary[list(span)] = True

    classes = _CHARACTER_CLASSES.take(code_points)
    is_boundary = is_hard_boundary.copy()
    # Split off the last whitespace character before a word, and attach it to that word if it is an ASCII space.
    is_leading_whitespace = (
        (classes[:-1] == WHITE) & (classes[1:] != WHITE) & ~is_hard_boundary[1:-1]
    )
    is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & ~(
        is_leading_whitespace & (code_points[:-1] == ord(" "))
    )
    is_boundary[:-2] |= is_leading_whitespace

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        candidates = apostrophes
        for step, letter in enumerate(suffix, 1):
            candidates = candidates[~is_hard_boundary[candidates + step]]
            candidates = candidates[code_points[candidates + step] == ord(letter)]
        is_boundary[candidates + 1], is_boundary[candidates + 1 + len(suffix)] = (
            False,
            True,
        )
    for start, stop in special_spans:
        is_boundary[start + 1 : stop] = False
    return offsets[is_boundary]


def _find_special_token_spans(
    text: str, is_hard_boundary: np.ndarray, special_tokens: Collection[str]
) -> Iterator[tuple[int, int]]:
    pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    position = 0
    while special_tokens and (match := pattern.search(text, position)):
        crosses_boundary = is_hard_boundary[match.start() + 1 : match.end()].any()
        position = match.start() + 1 if crosses_boundary else match.end()
        if not crosses_boundary:
            yield match.span()
