"""Tests for the text processing that runs inside tasks. No Spark session is required."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import language, texts
from starloom.llm.bpe import encode_texts
from starloom.llm.prefix_free import parse
from starloom.llm.quality import extract_features
from starloom.llm.texts import Texts, extract_words
from tests.llm.support import random_text


def test_word_hashes_ignore_case_punctuation_and_position():
    words = extract_words(
        pa.array(["Été, 42 ÉTÉ!", None, "été42", "…42 été", "語言 é"])
    )
    assert words.offsets.tolist() == [0, 3, 3, 4, 6, 9]
    ids_by_hash = {}
    assert [
        ids_by_hash.setdefault(word_hash, len(ids_by_hash))
        for word_hash in words.hashes
    ] == [0, 1, 0, 2, 1, 0, 3, 4, 5]


def test_chunking_long_texts_does_not_change_results(monkeypatch):
    rng = random.Random(1)
    strings = [random_text(rng, 500), "", random_text(rng, 3), random_text(rng, 900)]

    def run_extractors() -> list:
        tags = pa.array([[]] * len(strings), pa.list_(pa.int64()))
        return [
            *extract_words(pa.array(strings)),
            *extract_features(pa.array(strings), tags),
            language.presence(strings),
        ]

    expected = run_extractors()
    monkeypatch.setattr(texts, "CHUNK_BYTES", 100)
    monkeypatch.setattr(language, "BLOCK_CHARACTERS", 77)
    assert all(map(np.array_equal, run_extractors(), expected))


@pytest.mark.parametrize("work", ["words", "presence", "parse", "encode"])
def test_peak_memory_is_small_multiple_of_long_text_size(vocabulary, work):
    text = random_text(random.Random(2), 20_000) * 80
    column = pa.array([text])
    operations = {
        "words": lambda: extract_words(column),
        "presence": lambda: language.presence([text]),
        "parse": lambda: sum(
            len(pieces.start)
            for pieces in parse(Texts.of(column), 100, np.empty(0, np.uint64))
        ),
        "encode": lambda: encode_texts(Texts.of(column), vocabulary),
    }
    tracemalloc.start()
    try:
        operations[work]()
        assert tracemalloc.get_traced_memory()[1] < 25 * len(text)
    finally:
        tracemalloc.stop()
