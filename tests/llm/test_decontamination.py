from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import decontamination
from starloom.llm.decontamination import (
    COMMON_PAIRS,
    GAP,
    MATCH,
    MISMATCH,
    PASSAGE_WORDS,
    align,
    decontaminate,
    find_contamination,
)
from tests.llm.support import (
    sorted_rows,
    make_documents,
    random_text,
    with_conflicting_columns,
)

sequences = st.lists(st.integers(2, 5), min_size=1, max_size=14)


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if a == b else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id long, text string")
    )


@settings(max_examples=300, deadline=None)
@given(sequences, sequences)
def test_alignment_matches_reference_smith_waterman(item, passage):
    (score,), (start,), (stop,) = align(np.array([item]), np.array([passage]))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:stop])
    )


@pytest.mark.parametrize("max_seeds", [decontamination.MAX_BROADCAST_SEEDS, 0])
def test_detects_edited_copies_and_ignores_clean_documents(
    spark, spread_out, monkeypatch, max_seeds
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", max_seeds)
    rng = random.Random(1)
    items = [random_text(rng, size) for size in (40, 40, 40, 200, 5)] + [
        "".join(chr(0x4E00 + 7 * n) for n in range(30))
    ]
    words = items[2].split()
    edited = [*words[:9], "added", "words", *words[9:20], *words[23:]]
    edited[4::6] = ["other"] * len(edited[4::6])
    passages = [
        items[0],
        items[1].upper().replace(" ", ",\n"),
        " ".join(edited),
        " ".join(items[3].split()[70:90]),
        items[4],
        f"前{items[5]}后",
        " ".join(items[0].split()[:7]),
        " ".join(rng.sample(words, len(words))),
    ]
    rows = [
        (doc_id, f"{random_text(rng, 100)} {passage} {random_text(rng, 30)}")
        for doc_id, passage in enumerate(passages)
    ]
    rows.append((8, f"{random_text(rng, 90_000)} {items[0]}"))

    matches = sorted(
        find_contamination(
            make_documents(spark, rows), make_benchmark(spark, enumerate(items))
        ).collect()
    )
    assert [row[:2] for row in matches] == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (8, 0),
    ]
    assert matches[0][2:] == matches[1][2:] == (1, 100, 140)
    assert 0.5 < matches[2].similarity < 0.8
    assert matches[3][2:] == (0.1, 100, 120)
    assert matches[6][2:] == (1, 90_000, 90_040)


def test_removes_widely_leaked_item_but_keeps_its_common_phrase(spark):
    rng = random.Random(2)
    phrase = "which of the following"
    item = f"{phrase} {random_text(rng, 25)}"
    rows = [
        (doc_id, f"{random_text(rng, 20)} {phrase if doc_id % 3 else item}")
        for doc_id in range(600)
    ]
    clean_df = decontaminate(
        make_documents(spark, rows), make_benchmark(spark, [(1, item)])
    )
    assert sorted_rows(clean_df.collect()) == sorted_rows(
        row for row in rows if row[0] % 3
    )


def test_detects_short_excerpt_regardless_of_document_frequency(spark):
    rng = random.Random(4)
    words = random_text(rng, 300).split()
    edited = words[200:230]
    edited[9::10] = ["other"] * 3
    excerpts = [words[:PASSAGE_WORDS], edited, words[100 : 100 + PASSAGE_WORDS - 1]]
    rows = [
        (
            n,
            f"{random_text(rng, 10)} {' '.join(excerpts[n % 3])} {random_text(rng, 10)}",
        )
        for n in range(6 * COMMON_PAIRS)
    ]
    matches_df = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, [(1, " ".join(words))])
    )
    assert sorted(row.doc_id for row in matches_df.collect()) == [
        n for n, _ in rows if n % 3 < 2
    ]


@pytest.mark.parametrize("max_seeds", [decontamination.MAX_BROADCAST_SEEDS, 0])
@pytest.mark.parametrize("copies", [1, 101, 2000])
def test_edited_copy_alignment_is_independent_of_document_frequency(
    spark, monkeypatch, copies, max_seeds
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", max_seeds)
    rng = random.Random(6)
    items = [random_text(rng, 60) for _ in range(3)]
    # The edits are synthetic. The last variant preserves only one word trigram.
    passage = items[0].split()[20:35]
    every_fourth = items[1].split()
    every_third = items[2].split()
    passage[7], every_fourth[3::4], every_third[3::3] = (
        "other",
        ["other"] * 15,
        ["other"] * 19,
    )
    variants = [passage, every_fourth, every_third]
    alignments = [(13.5 / 60, 10, 25), (38 / 60, 10, 69), (31.5 / 60, 10, 70)]
    rows = [
        (
            n,
            f"{random_text(rng, 10)} {' '.join(variants[n % 3])} {random_text(rng, 10)}",
        )
        for n in range(3 * copies)
    ]
    matches_df = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, enumerate(items))
    )
    assert sorted_rows(matches_df.collect()) == sorted_rows(
        (n, n % 3, *alignments[n % 3]) for n, _ in rows
    )


@pytest.mark.parametrize("max_seeds", [decontamination.MAX_BROADCAST_SEEDS, 0])
def test_detects_large_overlap_when_all_seeds_are_boilerplate(
    spark, monkeypatch, max_seeds
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", max_seeds)
    rng = random.Random(7)
    instruction = random_text(rng, 15)
    items = [f"{instruction} {random_text(rng, size)}" for size in [25, *[80] * 101]]
    # The edits are synthetic and preserve no word trigram outside the instruction.
    edited = items[7].split()
    edited[15::3] = ["other"] * 27
    matches_df = find_contamination(
        make_documents(spark, [(1, " ".join(edited))]),
        make_benchmark(spark, enumerate(items)),
    )
    assert sorted_rows(matches_df.collect()) == [
        (1, 0, 15 / 40, 0, 15),
        (1, 7, 54.5 / 95, 0, 95),
    ]


def test_instruction_shared_by_all_items_is_not_contamination(spark):
    rng = random.Random(5)
    instruction = random_text(rng, PASSAGE_WORDS + 2)
    items = [
        (n, f"{instruction} {random_text(rng, 80)}") for n in range(COMMON_PAIRS + 1)
    ]
    rows = [(1, f"{instruction} {random_text(rng, 80)}"), (2, items[7][1])]
    matches_df = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert [row[:2] for row in matches_df.collect()] == [(2, 7)]


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    item = random_text(random.Random(3), 20)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "two words"),
        (3, "two words"),
        (4, "clean"),
        (None, "clean"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*clean_rows, (4, item), (4, item), (None, item)])
    )
    items_df = make_benchmark(
        spark, [(7, item), (7, item), (None, item), (8, None), (9, "two words")]
    )
    assert sorted_rows(
        row[:2] for row in find_contamination(docs_df, items_df).collect()
    ) == sorted_rows([(4, 7), (4, None), (None, 7), (None, None)])
    clean_df = decontaminate(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert sorted_rows(row[:2] for row in clean_df.collect()) == sorted_rows(clean_rows)
    assert (
        find_contamination(docs_df, items_df.limit(0)).count()
        == find_contamination(docs_df.limit(0), items_df).count()
        == 0
    )
