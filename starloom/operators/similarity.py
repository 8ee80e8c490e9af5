"""Exact similarity self-join on texts with an edit distance of at most two, within blocks of any size.

Texts in small blocks are compared directly. In large blocks, each text is split into six segments.
Two edits can affect at most two segments, so similar texts match on the other four, allowing for shifts
caused by insertions or deletions. Only texts that share such a signature are compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from starloom.operators.groups import split_large_groups
from starloom.operators.joins import tiled_join
from starloom.session import materialized, get_shuffle_partitions

MAX_EDIT_DISTANCE = 2
SMALL_BLOCK_SIZE = 64
NUM_SEGMENTS = 6

# Possible length changes from the shorter text to the longer: (first edited segment, both edited segments).
_LENGTH_DELTAS = [(-1, 0), (0, 0), (1, 0), (0, 1), (1, 1), (0, 2), (1, 2), (2, 2)]
_DISTANCE_EXPR = f"levenshtein(text_a, text_b, {MAX_EDIT_DISTANCE}) AS distance"


def find_similar_pairs(df: DataFrame) -> DataFrame:
    """Return the pairs ``id_a`` < ``id_b`` in each block that are at most two edits apart, with their ``distance``.

    ``df`` must have a unique ``id``, a ``block`` and a ``text``, all non-null.
    """
    small, large = split_large_groups(df, ["block"], SMALL_BLOCK_SIZE)
    candidates = (
        _with_side_suffix(small, "a")
        .join(_with_side_suffix(small, "b"), "block")
        .filter("id_a < id_b")
    )
    pairs = candidates.selectExpr("id_a", "id_b", _DISTANCE_EXPR).filter(
        "distance >= 0"
    )
    if large is None:
        return pairs

    text_pairs = materialized(
        _find_similar_texts(large.select("block", "text").distinct())
    )
    with_id_a = materialized(
        tiled_join(text_pairs, _with_side_suffix(large, "a"), ["block", "text_a"])
    )
    id_pairs = tiled_join(
        with_id_a, _with_side_suffix(large, "b"), ["block", "text_b"]
    ).filter("distance > 0 OR id_a < id_b")
    return pairs.union(
        id_pairs.selectExpr("least(id_a, id_b)", "greatest(id_a, id_b)", "distance")
    )


def _with_side_suffix(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed({"id": f"id_{side}", "text": f"text_{side}"})


def _find_similar_texts(texts: DataFrame) -> DataFrame:
    """Return each similar pair of a block's distinct texts once, plus each text paired with itself."""
    texts = texts.repartition(get_shuffle_partitions(texts.sparkSession), "text")
    shorter = _with_side_suffix(_explode_signatures(texts, [(0, 0)]), "a")
    longer = _with_side_suffix(_explode_signatures(texts, _LENGTH_DELTAS), "b")
    candidates = tiled_join(shorter, longer, ["block", "signature"])
    ordered_pairs = candidates.filter(
        "(length(text_a), text_a) <= (length(text_b), text_b)"
    )
    return (
        ordered_pairs.selectExpr("block", "text_a", "text_b", _DISTANCE_EXPR)
        .filter("distance >= 0")
        .distinct()
    )


def _explode_signatures(
    texts: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Return one row per text and ``signature``.

    Each signature hashes the unedited segments for one choice of two edited segments and their length deltas.
    """

    def segment_offset(segment: str) -> str:
        return f"(({segment}) * (chars - guess.total) div {NUM_SEGMENTS})"

    edit_patterns = ", ".join(
        f"struct({first_segment} AS one, {second_segment} AS other, {first_delta} AS first, {total_delta} AS total)"
        for first_segment, second_segment in combinations(range(NUM_SEGMENTS), 2)
        for first_delta, total_delta in length_deltas
    )
    head = f"substr(text, 1, {segment_offset('guess.one')})"
    middle = f"substr(text, {segment_offset('guess.one + 1')} + guess.first + 1, {segment_offset('guess.other')} - {segment_offset('guess.one + 1')})"
    tail = f"substr(text, {segment_offset('guess.other + 1')} + guess.total + 1)"
    signature = f"xxhash64(chars - guess.total, guess.one, guess.other, {head}, {middle}, {tail})"
    exploded = texts.selectExpr(
        "block",
        "text",
        "length(text) AS chars",
        f"explode(array({edit_patterns})) AS guess",
    )
    return exploded.selectExpr("block", "text", f"{signature} AS signature")
