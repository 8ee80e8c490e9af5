from __future__ import annotations

import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import bpe
from starloom.llm.bpe import Decoder, Encoder, decode, encode
from starloom.llm.pretokenizer import find_word_boundaries
from starloom.llm.texts import Texts
from starloom.llm.vocabulary import Vocabulary
from tests.llm.support import (
    sorted_rows,
    make_documents,
    random_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "re",
    "l",
    "'ll",
    " ",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "a",
    "é",
    "7",
    "!",
    "語",
    "😀",
]
SPECIAL_TOKEN_FRAGMENTS = ["<|", "endoftext|>", "<|endoftext|>"]
edge_case_texts = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, *SPECIAL_TOKEN_FRAGMENTS]), max_size=40
).map("".join)


def encode_in_chunks(
    encoder: Encoder, data: bytes, chunk_size: int
) -> tuple[list[int], int]:
    """Encode ``data`` in chunks and return the token IDs and the encoder's peak buffer size in bytes."""
    ids, max_buffered = [], 0
    for start in range(0, len(data), chunk_size):
        ids += encoder.feed(data[start : start + chunk_size]).tolist()
        max_buffered = max(max_buffered, len(encoder.held))
    return ids + encoder.finish().tolist(), max_buffered


def toy_vocabulary(merges: list[tuple[bytes, bytes]]) -> Vocabulary:
    return Vocabulary(
        [*(bytes([byte]) for byte in range(256)), *map(b"".join, merges)], merges, {}
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(edge_case_texts | st.text(max_size=20), min_size=1, max_size=6))
def test_batch_encoding_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    ids, counts = bpe.encode_texts(Texts.of(pa.array(texts)), vocabulary)
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == [tokenizer.encode(t).ids for t in texts]


@settings(max_examples=100, deadline=None)
@given(edge_case_texts, st.integers(1, 9))
def test_encoding_is_independent_of_chunk_size(vocabulary, tokenizer, text, chunk_size):
    assert (
        encode_in_chunks(Encoder(vocabulary), text.encode(), chunk_size)[0]
        == tokenizer.encode(text).ids
    )


def test_character_classes_match_reference_tokenizer(tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, sys.maxunicode + 1),
    ]
    text = "".join(map(chr, code_points))
    expected = np.cumsum(
        [0, *(len(word) for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))]
    )
    assert (
        find_word_boundaries(text.encode(), np.empty(0, np.int64), ()).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize(
    "letters", ["etaoinshr", "a", "語言模型é", " \n", "-'=", "0123456789"]
)
def test_encodes_very_long_word_in_constant_memory(vocabulary, tokenizer, letters):
    text = "".join(random.Random(1).choices(letters, k=30_000)) + "s end"
    for chunk_size in (997, len(text)):
        ids, max_buffered = encode_in_chunks(
            Encoder(vocabulary), text.encode(), chunk_size
        )
        assert ids == tokenizer.encode(text).ids
        assert max_buffered <= vocabulary.lookahead + 2 * vocabulary.lengths.max()


def test_lookahead_covers_merge_chain_that_depends_on_last_byte():
    word = bytes(range(ord("a"), ord("z") + 1))
    chain_vocab = toy_vocabulary(
        [(word[i : i + 1], word[i + 1 : i + 2]) for i in reversed(range(25))]
    )
    assert chain_vocab.merge_long(word)[0] != chain_vocab.merge_long(word[:-1])[0]
    assert chain_vocab.lookahead == 25
    assert (
        encode_in_chunks(Encoder(chain_vocab), word * 9, 1)[0]
        == chain_vocab.merge_long(word * 9).tolist()
    )


@pytest.mark.parametrize("seed", range(10))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 12:
        if b"".join(pair := tuple(rng.choices(tokens, k=2))) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    toy_vocab = toy_vocabulary(merges)
    word = b"".join(rng.choices(tokens, k=80))
    expected_ids = toy_vocab.merge_long(word)
    assert (
        toy_vocab.merge_short(Texts.of(pa.array([word]))).tolist()
        == expected_ids.tolist()
    )
    for prefix_length in range(len(word)):
        ids = toy_vocab.merge_long(word[:prefix_length])
        stable_ids = ids[
            np.cumsum(toy_vocab.lengths[ids]) <= prefix_length - toy_vocab.lookahead
        ]
        assert stable_ids.tolist() == expected_ids[: len(stable_ids)].tolist()


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        toy_vocabulary([(b"ab", b"c"), (b"a", b"b")])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(94, 255) | st.integers(0, 50_300), max_size=12))
def test_incremental_decoding_matches_reference_tokenizer(vocabulary, tokenizer, ids):
    decoder, text = Decoder(vocabulary), ""
    for token_id in ids:
        text += decoder.feed([token_id])
        assert len(decoder.pending) <= 3
    assert text + decoder.finish() == tokenizer.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 5000)
    rows = [
        (1, None),
        (2, ""),
        *[(3, "a<|endoftext|> b")] * 2,
        (None, random_text(random.Random(2), 20_000)),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    actual_df = decode(encode(docs_df, vocabulary), vocabulary).select(
        "doc_id", "token_ids", "n_tokens", "decoded", "_0"
    )
    expected = [
        (doc_id, ids := tokenizer.encode(text or "").ids, len(ids), text or "", "mine")
        for doc_id, text in rows
    ]
    assert sorted_rows(actual_df.collect()) == sorted_rows(expected)


def test_handles_null_ids_invalid_utf8_and_empty_input(spark, vocabulary):
    token_ids_df = spark.createDataFrame(
        [(None,), ([64, None, 65],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode(token_ids_df, vocabulary).collect()] == [
        "",
        "ab",
    ]
    # The text is corrupted on purpose: 0xFF is never valid in UTF-8.
    invalid_utf8_df = spark.sql("SELECT string(x'61FF') AS text")
    assert (
        encode(invalid_utf8_df, vocabulary, round_trip=True, keep=[]).first().decoded
        == "a\ufffd"
    )
    assert encode(make_documents(spark, []), vocabulary).count() == 0
