"""Text batches stored as flat arrays of bytes, characters and words, for use on executors."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    HASH_BASE,
    bounded_slices,
    counts_to_offsets,
    mix64,
    extract_slices,
)

# Target bytes of text per chunk, small enough for the working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 17
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 256

# Character classes. DIGIT and above are word characters; each ideograph is a separate word.
SPACE, NEWLINE, SENTENCE_END, PUNCTUATION, SYMBOL, DIGIT, LOWER, UPPER, IDEOGRAPH = (
    KINDS
) = range(9)
BASIC_PLANE = 1 << 16


def _classify_character(character: str) -> int:
    if character.isspace():
        return NEWLINE if character == "\n" else SPACE
    if character in ".!?。":
        return SENTENCE_END
    if character in ",;:'\"()-‘’“”«»–—、，":
        return PUNCTUATION
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    return (
        UPPER
        if category == "Lu"
        else {"L": LOWER, "M": LOWER, "N": DIGIT}.get(category[0], SYMBOL)
    )


# One entry per BMP code point. The last entry covers all higher code points, mostly ideographs and emoji.
_CHARACTER_KINDS = np.array(
    [*map(_classify_character, map(chr, range(BASIC_PLANE))), IDEOGRAPH], np.uint8
)
_LOWER_SHIFT = np.array(
    [*(ord(chr(code).lower()[0]) - code for code in range(BASIC_PLANE)), 0], np.int32
)


class Texts(NamedTuple):
    """UTF-8 texts in a contiguous buffer: text *i* is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty text."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def strings(self) -> list[str]:
        encoded = extract_slices(
            self.data.tobytes(), self.offsets[:-1], self.offsets[1:]
        )
        return [text.decode(errors="replace") for text in encoded]

    def column(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


class Words(NamedTuple):
    """The words of a batch of texts, stored as flat arrays of hashes and lengths in characters."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def joined(cls, turns: list[Words]) -> Words:
        """Concatenate each text's words from successive parts of the same batch."""
        if len(turns) == 1:
            return turns[0]
        hashes, lengths, offsets = zip(*turns)
        order = np.argsort(np.concatenate(list(map(owners, offsets))), kind="stable")
        return cls(
            np.concatenate(hashes)[order], np.concatenate(lengths)[order], sum(offsets)
        )


class Characters(NamedTuple):
    """A batch of texts, stored as flat arrays of lower-cased code points and their original character classes."""

    codes: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: list[str]) -> Characters:
        codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.int32).astype(
            np.int64
        )
        lowered = codes + _LOWER_SHIFT.take(codes, mode="clip")
        return cls(
            lowered.view(np.uint64),
            _CHARACTER_KINDS.take(codes, mode="clip"),
            counts_to_offsets(list(map(len, strings))),
        )

    def words(self) -> Words:
        """Tokenise into runs of letters and digits, ignoring case and dropping punctuation and whitespace."""
        in_word = self.kinds >= DIGIT
        can_merge = in_word & (self.kinds != IDEOGRAPH)
        continues = np.zeros(len(can_merge) + 1, bool)
        continues[1:-1] = can_merge[1:] & can_merge[:-1]
        continues[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        stops = np.flatnonzero(in_word & ~continues[1:]) + 1

        # A word's polynomial hash is a difference of prefix sums, rescaled to be position-independent.
        powers = np.cumprod(np.full(len(can_merge) + 1, HASH_BASE, np.uint64))
        prefix_sums = np.zeros(len(can_merge) + 1, np.uint64)
        np.cumsum(self.codes * powers[:-1], out=prefix_sums[1:])
        mod_inverse = np.uint64(pow(HASH_BASE, -len(can_merge), 1 << 64))
        hashes = mix64(
            (prefix_sums[stops] - prefix_sums[starts])
            * powers[len(can_merge) - starts]
            * mod_inverse
        )
        return Words(hashes, stops - starts, np.searchsorted(starts, self.offsets))


def extract_words(column: pa.Array) -> Words:
    return Words.joined(
        [
            Characters.of(parts).words()
            for parts in iter_text_parts(Texts.of(column).strings())
        ]
    )


def iter_text_parts(strings: list[str]) -> Iterator[list[str]]:
    """Yield the next part of every text until all are exhausted, which bounds array sizes for long texts.

    Typical texts need one iteration. Parts are split at a space where possible.
    """
    starts = [0] * len(strings)
    while True:
        stops = [
            (
                len(text)
                if len(text) - start <= CHUNK_BYTES
                else _find_part_end(text, start)
            )
            for text, start in zip(strings, starts)
        ]
        yield [text[start:stop] for text, start, stop in zip(strings, starts, stops)]
        if (starts := stops) == list(map(len, strings)):
            return


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of the text that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str | int, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes (or list elements) in ``column``."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for rows in bounded_slices(
            lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES, size
        ):
            yield batch[rows]


def _find_part_end(text: str, start: int) -> int:
    return text.rfind(" ", start, start + CHUNK_BYTES) + 1 or start + CHUNK_BYTES
