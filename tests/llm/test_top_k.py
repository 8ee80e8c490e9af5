from __future__ import annotations

import math
import random

import pytest

from starloom.llm import top_k
from starloom.llm.top_k import (
    ROW_BYTES,
    TILE_BYTES,
    quantize_embedding,
    choose_tile_sizes,
    top_inner_products,
)
from tests.llm.support import sorted_rows, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries: list[tuple], vectors: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in vectors
            if i != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted_rows(results)


def run_top_k(
    spark, queries: list[tuple], vectors: list[tuple], k: int, **tile_sizes: int
) -> list[tuple]:
    input_dfs = (
        with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
        for rows in (queries, vectors)
    )
    return sorted_rows(top_inner_products(*input_dfs, k, **tile_sizes).collect())


def generate_clustered_vectors(
    rng: random.Random, num_vectors: int, noise: int
) -> list[list[int]]:
    centroids = [[rng.choice([-200, 200]) for _ in range(12)] for _ in range(10)]
    return [
        [x + rng.randint(-noise, noise) for x in rng.choice(centroids)]
        for _ in range(num_vectors)
    ]


@pytest.mark.parametrize("noise", [1, 30, 900])
def test_matches_brute_force_with_ties_and_many_duplicate_vectors(
    spark, spread_out, noise
):
    rng = random.Random(noise)
    points = [*generate_clustered_vectors(rng, 400, noise), *[[150] * 12] * 200]
    rng.shuffle(points)
    vectors = list(enumerate([[0] * 12, *points]))
    actual = run_top_k(
        spark, vectors[::9], vectors, 5, group_queries=8, shard_vectors=50
    )
    assert actual == reference_top_k(vectors[::9], vectors, 5)


def test_prunes_clustered_vectors_per_query_group(spark, monkeypatch):
    lookup_results, original_lookup = [], top_k.lookup
    monkeypatch.setattr(
        top_k,
        "lookup",
        lambda *args: lookup_results.append(original_lookup(*args))
        or lookup_results[-1],
    )
    vectors = list(enumerate(generate_clustered_vectors(random.Random(1), 2000, 10)))
    assert run_top_k(
        spark, vectors[::20], vectors, 3, group_queries=5
    ) == reference_top_k(vectors[::20], vectors, 3)
    assert lookup_results[0].filter("distance >= least").count() < 0.4 * 20 * len(
        vectors
    )


@pytest.mark.parametrize("scale", [1, 4001])
def test_blockwise_pruning_within_one_group_matches_brute_force(
    spark, monkeypatch, scale
):
    monkeypatch.setattr(top_k, "SCORED_AT_ONCE", 1000)
    rng = random.Random(scale)
    vectors = list(
        enumerate(
            [x * scale + rng.randint(0, 1) for x in point]
            for point in generate_clustered_vectors(rng, 900, 2)
        )
    )
    assert run_top_k(
        spark, vectors[::7], vectors, 5, shard_vectors=300
    ) == reference_top_k(vectors[::7], vectors, 5)


def test_tile_sizes_respect_memory_limit_and_keep_parallelism_for_small_inputs():
    for dim in (1, 64, 4096):
        assert (
            choose_tile_sizes(10**10, dim, 8000)
            == (TILE_BYTES // (ROW_BYTES + 8 * dim),) * 2
        )
    assert 100_000 / choose_tile_sizes(100_000, 64, 8)[1] >= 8


def test_handles_nulls_duplicates_ragged_vectors_and_overflow(spark):
    valid_rows = [(1, [2, 1]), (2, [3]), (2, [3]), (3, []), (4, [(1 << 31) + 1, -1, 7])]
    queries = [(1, [2, 1]), (9, [(1 << 31) + 3, 1, 1, 1])]
    invalid_rows = [(5, None), (6, [1, None]), (None, [9, 9])]
    assert run_top_k(
        spark, [*queries, *queries, *invalid_rows], valid_rows + invalid_rows, 9
    ) == reference_top_k(queries, valid_rows, 9)
    assert run_top_k(spark, [(1, [1 << 62])], [(2, [1 << 62])], 1) == [
        (1, 1, 2, (1 << 63) - 1)
    ]


def test_empty_inputs(spark):
    assert (
        run_top_k(spark, [], [(1, [1])], 5) == run_top_k(spark, [(1, [1])], [], 5) == []
    )


def test_quantization_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [([0.5, -0.001],), ([math.nan],), ([1.0, -math.inf],), ([None],), (None,)]
    actual = (
        spark.createDataFrame(rows, "embedding array<float>")
        .select(quantize_embedding("embedding", 256))
        .collect()
    )
    assert [row[0] for row in actual] == [[128, -1], None, None, None, None]
