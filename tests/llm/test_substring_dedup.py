from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import prefix_free, substring_dedup
from starloom.llm.substring_dedup import remove_duplicate_substrings
from starloom.llm.texts import Texts
from tests.llm.support import (
    sorted_rows,
    make_documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)


def reference_substring_dedup(rows: list[tuple], depth: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - depth + 1):
            if data[start : start + depth] in seen:
                removed_mask[start : start + depth] = True
            seen.add(data[start : start + depth])
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (
                doc_id,
                len(data),
                int(removed_mask.sum()),
                list(zip(boundaries[::2], boundaries[1::2])),
                retained_bytes,
            )
        )
    return sorted_rows(results)


def run_substring_dedup(spark, rows: list[tuple], depth: int) -> list[tuple]:
    results = remove_duplicate_substrings(
        make_documents(spark, rows), depth, keep=["doc_id"]
    ).collect()
    return sorted_rows(
        (*row[:3], list(map(tuple, row.removed)), bytes(row.kept)) for row in results
    )


def generate_overlapping_documents(seed: int, num_docs: int) -> list[tuple]:
    """Generate documents that mix random text with variable-length excerpts of a few shared passages."""
    rng = random.Random(seed)
    passages = [random_text(rng, 70) for _ in range(4)] + [
        "a" * 400,
        "xyz" * 120,
        "\0" * 150,
        "é" * 130,
    ]

    def sample_excerpt() -> str:
        passage = rng.choice(passages)
        start = rng.randrange(len(passage) // 2)
        return passage[start : start + rng.randint(60, 260)] + random_text(
            rng, rng.randint(0, 6)
        )

    rows = [
        (doc_id * 7 - 90, "".join(sample_excerpt() for _ in range(rng.randint(0, 5))))
        for doc_id in range(num_docs)
    ]
    rng.shuffle(rows)
    return rows


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab\0é", max_size=90), min_size=1, max_size=5), st.integers(1, 40)
)
def test_prefix_free_suffix_order_matches_sorted_windows(strings, depth):
    encoded = [text.encode() for text in [*strings, strings[0][3:] + "b" * depth]]
    (pieces,) = prefix_free.parse(
        Texts.of(pa.array(encoded)), depth, np.empty(0, np.uint64)
    )
    contents = [
        encoded[o][s : s + w - 1 + depth]
        for o, s, w in zip(pieces.owner, pieces.start, pieces.width)
    ]
    piece_indices, offsets, differs_from_previous = prefix_free.suffix_order(
        Texts.of(pa.array(contents)), pieces.phrase, depth
    )

    windows = [contents[p][o : o + depth] for p, o in zip(piece_indices, offsets)]
    assert windows == sorted(
        text[i : i + depth] for text in encoded for i in range(len(text) - depth + 1)
    )
    assert differs_from_previous.tolist() == [True] + [
        a != b for a, b in zip(windows, windows[1:])
    ]


@pytest.mark.parametrize("depth", [100, 17])
def test_matches_brute_force(spark, depth):
    rows = [
        *generate_overlapping_documents(depth, 150),
        (5000, None),
        (5001, ""),
        (5002, "short"),
    ]
    assert run_substring_dedup(spark, rows, depth) == reference_substring_dedup(
        rows, depth
    )


def test_matches_brute_force_with_skewed_anchors_and_small_blocks(
    spark, spread_out, monkeypatch
):
    for name, value in {
        "SAMPLE_ONE_IN": 2,
        "CROWDED_IN_SAMPLE": 3,
        "COMBINED_PIECES": 200,
        "SORTED_PIECES": 9,
    }.items():
        monkeypatch.setattr(substring_dedup, name, value)
    monkeypatch.setattr(prefix_free, "BLOCK_WINDOWS", 333)
    rows = generate_overlapping_documents(3, 200)
    assert run_substring_dedup(spark, rows, 100) == reference_substring_dedup(rows, 100)


def test_duplicate_must_reach_min_length_within_one_document(spark):
    text = random_text(random.Random(1), 60, "abcdefghijklmnopqrstuvwxyz")
    rows = [
        (1, text[:60]),
        (2, text[60:120]),
        (3, text),
        (4, f"<{text[:99]}>"),
        (5, f"[{text[130:230]}]"),
    ]
    assert [row[2] for row in run_substring_dedup(spark, rows, 100)] == [
        0,
        0,
        0,
        0,
        100,
    ]


def test_very_long_texts(spark):
    text = random_text(random.Random(2), 60_000)
    rows = [(1, text + "|" + text[1000:200_000]), (2, "-" * 300_000)]
    assert run_substring_dedup(spark, rows, 100) == reference_substring_dedup(rows, 100)


def test_handles_null_and_duplicate_ids(spark):
    rng = random.Random(4)
    first = random_text(rng, 40, "abcdef")
    second = random_text(rng, 40, "uvwxyz")
    rows = [
        (None, first),
        (None, "no id"),
        (1, first),
        (1, first),
        (2, f"A{second}"),
        (2, f"B{second}"),
        (None, None),
    ]
    removed_counts = sorted_rows(
        row[:3:2] for row in run_substring_dedup(spark, rows, 100)
    )
    assert removed_counts == sorted_rows(
        [
            (None, len(first)),
            (None, 0),
            (1, 0),
            (1, 0),
            (2, 0),
            (2, len(second)),
            (None, 0),
        ]
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    # The shared byte range starts and ends in the middle of a two-byte UTF-8 character.
    shared = random_text(random.Random(5), 40, "abcdef")
    docs_df = make_documents(spark, [(1, f"é{shared}é"), (2, f"©{shared}è")])
    assert (
        remove_duplicate_substrings(docs_df, whole_characters=True)
        .filter("doc_id = 2")
        .first()
        .kept.decode()
        == "©è"
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).count() == 0
    (row,) = remove_duplicate_substrings(
        with_conflicting_columns(make_documents(spark, [(1, "a" * 101)]))
    ).collect()
    assert (row.text, row.kept, row.doc, row.rest, row["a.b"]) == (
        "a" * 101,
        b"a",
        "mine",
        "mine",
        "mine",
    )


def test_texts_are_shuffled_once(spark, spread_out, landings):
    result_df = remove_duplicate_substrings(
        spark.read.parquet(f"{landings['small']}/documents.parquet")
    )
    result_df.collect()
    assert "ReusedExchange" in get_executed_plan(result_df)
