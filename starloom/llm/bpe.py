"""A streaming byte-level BPE encoder and decoder whose output matches the tokenizers library.

The encoder emits each token once no further input can change it, and the decoder emits each character
once its bytes are complete. The state buffered between calls is bounded by the vocabulary, regardless of
text or word length. Each task streams its documents in blocks, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, make_valid_utf8

from starloom.llm.arrays import flatten_lists, list_column, counts_to_offsets
from starloom.llm.frames import annotate
from starloom.llm.pretokenizer import find_word_boundaries
from starloom.llm.texts import Texts
from starloom.llm.vocabulary import Vocabulary

# Encoder input block size. Words are deduplicated within a block, so each distinct word is merged once.
BLOCK_BYTES = 1 << 20
# Words longer than SHORT_WORD_BYTES are merged in sliding windows of WINDOW_LOOKAHEADS times the lookahead.
SHORT_WORD_BYTES, WINDOW_LOOKAHEADS = 64, 16
MAX_CHARACTER_BYTES = 4


class Encoder:
    """Encodes a stream of UTF-8 bytes as token ids. If ``specials`` is false, special tokens are plain text.

    Attributes:
        held: Buffered input whose tokens may still change.
    """

    def __init__(self, vocabulary: Vocabulary, specials: bool = True):
        self._vocabulary = vocabulary
        self._specials = vocabulary.specials if specials else {}
        # A word boundary depends on the following characters and on any special token that may start there.
        self._margin = 3 * MAX_CHARACTER_BYTES + max(
            (len(text.encode()) for text in self._specials), default=0
        )
        self._lookahead = max(vocabulary.lookahead, self._margin)
        self._window = WINDOW_LOOKAHEADS * self._lookahead + vocabulary.lengths.max()
        # A token may end mid-character. The whole character then stays buffered, including bytes already emitted.
        self.held, self._emitted = b"", 0

    def feed(self, data: bytes, end_offsets: Sequence[int] = ()) -> np.ndarray:
        """Consume ``data`` and return the tokens that are now final. ``end_offsets`` mark where texts end in it."""
        end_offsets = np.asarray(end_offsets, np.int64) + len(self.held)
        data = self.held + data
        stable_end = max(end_offsets.max(initial=0), len(data) - self._margin)
        boundaries = find_word_boundaries(data, end_offsets, self._specials)
        boundaries = np.maximum(boundaries[boundaries <= stable_end], self._emitted)
        whole_word_ids = self._whole_words(
            Texts(np.frombuffer(data, np.uint8), boundaries).column()
        )
        partial_word_ids = self._long_word(
            data[boundaries[-1] : stable_end], is_whole=False
        )

        buffer_start = emitted_end = (
            boundaries[-1] + self._vocabulary.lengths[partial_word_ids].sum()
        )
        while buffer_start < len(data) and _is_continuation_byte(data[buffer_start]):
            buffer_start -= 1
        self.held, self._emitted = data[buffer_start:], emitted_end - buffer_start
        return np.concatenate([whole_word_ids, partial_word_ids], dtype=np.int32)

    def finish(self) -> np.ndarray:
        """End the current text, and return its remaining tokens."""
        return self.feed(b"", [0])

    def _whole_words(self, words: pa.BinaryArray) -> np.ndarray:
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary
        specials = {text.encode(): [id_] for text, id_ in self._specials.items()}
        is_special = pc.is_in(unique_words, pa.array(specials.keys(), pa.binary()))
        needs_fallback = pc.or_(
            is_special, pc.greater(pc.binary_length(unique_words), SHORT_WORD_BYTES)
        )

        short_words = Texts.of(unique_words.filter(pc.invert(needs_fallback)))
        ids = self._vocabulary.merge_short(short_words).astype(np.int32)
        id_lists = list_column(
            ids, _tokens_per_text(ids, short_words, self._vocabulary)
        )
        fallback_ids = [
            specials.get(word) or self._long_word(word).tolist()
            for word in unique_words.filter(needs_fallback).to_pylist()
        ]
        inverse_order = np.argsort(
            np.argsort(needs_fallback.to_numpy(zero_copy_only=False), kind="stable"),
            kind="stable",
        )
        id_lists = pa.concat_arrays([id_lists, pa.array(fallback_ids, id_lists.type)])
        return (
            id_lists.take(inverse_order[encoded.indices.to_numpy()])
            .flatten()
            .to_numpy()
        )

    def _long_word(self, word: bytes, is_whole: bool = True) -> np.ndarray:
        """Encode a word with a sliding window, emitting tokens that end at least one lookahead before its end."""
        lengths = self._vocabulary.lengths
        id_chunks = []
        start = 0
        is_last = False
        while not is_last:
            window = word[start : start + self._window]
            is_last = start + self._window >= len(word)
            ids = self._vocabulary.merge_long(window)
            if not (is_whole and is_last):
                ids = ids[np.cumsum(lengths[ids]) <= len(window) - self._lookahead]
            id_chunks.append(ids)
            start += lengths[ids].sum()
        return np.concatenate(id_chunks)


class Decoder:
    """Decodes a stream of token ids into text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.

    Attributes:
        pending: The buffered bytes (at most three) of an incomplete character, if any.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.tokens
        self.pending = b""

    def feed(self, ids: Sequence[int]) -> str:
        """Consume token ids and return the characters that are now complete."""
        ids = np.asarray(ids, np.int64)
        token_bytes = self._tokens.take(ids[(ids >= 0) & (ids < len(self._tokens))])
        data = (
            self.pending
            + token_bytes.buffers()[2].to_pybytes()[: token_bytes.total_values_length]
        )
        complete_end = len(data) - _count_incomplete_bytes(data)
        self.pending = data[complete_end:]
        return data[:complete_end].decode(errors="replace")

    def finish(self) -> str:
        """End the current text and flush the buffer, decoding an incomplete character as U+FFFD."""
        remaining, self.pending = self.pending, b""
        return remaining.decode(errors="replace")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each row's full ``text``, adding ``token_ids`` and ``n_tokens``.

    Null text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently,
    so duplicate rows and ids do not affect the result.

    Args:
        docs: Rows with ``text``.
        vocabulary: The tokens and merges.
        packed: Return the ids as little-endian 32-bit integers in one binary value, instead of as a list.
        round_trip: Also add the text ``decoded`` from the ids, in the same pass.
        keep: The input columns to include in the output; defaults to all.
    """

    def encode_batch(text: pa.Array) -> list:
        ids, counts = encode_texts(Texts.of(text), vocabulary)
        packed_ids = Texts(
            ids.astype("<u4").view(np.uint8), 4 * counts_to_offsets(counts)
        )
        results = [packed_ids.column() if packed else list_column(ids, counts), counts]
        return (
            [*results, _decode_texts(ids, counts, vocabulary)]
            if round_trip
            else results
        )

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long{', decoded string' * round_trip}"
    return annotate(
        docs, [valid_text()], encode_batch, output_schema, keep, BLOCK_BYTES
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null lists are treated as empty, and null ids are skipped."""

    def decode_batch(ids: pa.Array) -> list:
        return [_decode_texts(*flatten_lists(ids), vocabulary)]

    return annotate(
        rows,
        [array_compact("token_ids")],
        decode_batch,
        "decoded string",
        keep,
        BLOCK_BYTES,
    )


def valid_text() -> Column:
    return make_valid_utf8(col("text").cast("string"))


def encode_texts(
    texts: Texts, vocabulary: Vocabulary, specials: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of ``texts`` and the token count of each text."""
    encoder = Encoder(vocabulary, specials)
    id_chunks = [np.empty(0, np.int32)]
    for start in range(0, len(texts.data), BLOCK_BYTES):
        block = texts.data[start : start + BLOCK_BYTES]
        end_offsets = texts.offsets - start
        id_chunks.append(
            encoder.feed(
                block.tobytes(),
                end_offsets[(end_offsets > 0) & (end_offsets <= len(block))],
            )
        )
    ids = np.concatenate(id_chunks)
    return ids, _tokens_per_text(ids, texts, vocabulary)


def _tokens_per_text(
    ids: np.ndarray, texts: Texts, vocabulary: Vocabulary
) -> np.ndarray:
    return np.diff(
        np.searchsorted(counts_to_offsets(vocabulary.lengths[ids]), texts.offsets)
    )


def _decode_texts(
    ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary
) -> list[str]:
    decoder = Decoder(vocabulary)
    return [
        decoder.feed(token_ids) + decoder.finish()
        for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ]


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def _count_incomplete_bytes(data: bytes) -> int:
    """Count the trailing bytes that belong to an incomplete UTF-8 sequence."""
    for actual_len, byte in enumerate(reversed(data[1 - MAX_CHARACTER_BYTES :]), 1):
        if not _is_continuation_byte(byte):
            expected_len = 8 - (byte ^ 0xFF).bit_length()
            return actual_len if expected_len > actual_len else 0
    return 0
