"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

1. Assign every vector and query to the cell of its nearest pivot.
2. Summarise each cell by its size, radius, maximum norm and a few representative vectors (witnesses).
   Scoring the witnesses gives each query a lower bound (``floor``) on its k-th best score.
3. A vector at distance d from pivot p scores at most dot(q, p) + |q| d for a query q. For each query group
   and cell, this gives a minimum pivot distance below which no vector can reach any query's lower bound.
4. Send each group only the vectors at or beyond that distance. Each task searches one shard of candidates
   for one query group, and the per-shard results are merged.
5. Within a task, score nearby queries in small blocks, pruning again with each block's own bounds.

Groups and shards are contiguous ranges of cells, and a large cell is split across several. Vectors are
replicated per group and queries per shard, so both are as large as a fixed memory budget allows. Pivots are
fitted on a sample, which affects pruning efficiency but never the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from starloom.llm.arrays import bounded_slices, flatten_lists, counts_to_offsets
from starloom.llm.frames import annotate
from starloom.operators.joins import lookup
from starloom.session import materialized, get_shuffle_partitions

MAX_PIVOTS = 1024
SAMPLE_PER_PIVOT = 16
PIVOT_ROUNDS = 5
# Approximate memory budget per group or shard, fixed overhead per row, and size per vector component.
TILE_BYTES = 16 << 20
ROW_BYTES = 64
COMPONENT_BYTES = 8
# Small tables use smaller shards, down to the minimum size, to reach the target number of shards per task.
MIN_SHARD_VECTORS, SHARDS_PER_TASK = 2048, 2
# Number of scores or bounds a task holds in memory at a time.
SCORED_AT_ONCE = 1 << 20
# Relative tolerance for floating-point error in the pruning bounds.
BOUND_TOLERANCE = 1e-9
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


class _CellSummaries(NamedTuple):
    """Per-cell statistics and witnesses, holding at most ``MAX_PIVOTS`` * (k + 2) vectors."""

    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    witness_ids: np.ndarray
    witnesses: np.ndarray


def quantize_embedding(embedding: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or not finite."""
    all_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    group_queries: int | None = None,
    shard_vectors: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` vectors as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Ties go to the smaller id, and vectors with the query's own id are excluded. Rows with a null id,
    vector or component are ignored. Shorter vectors are zero-padded, and scores are clamped to 64 bits.
    ``vectors`` is not deduplicated. Queries are deduplicated by id, keeping the lexicographically
    smallest vector.

    Args:
        queries: Rows with ``vec_id`` and an integer ``vector``.
        vectors: Candidate rows with the same columns.
        k: Number of results per query; fewer are returned if there are not enough candidates.
        group_queries: Approximate number of queries per task. The default comes from ``choose_tile_sizes``.
        shard_vectors: Approximate maximum candidates per task. The default comes from ``choose_tile_sizes``.
    """
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    vectors = _filter_valid_vectors(vectors)
    num_vectors, width = vectors.agg(
        count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    default_group_size, default_shard_size = choose_tile_sizes(
        num_vectors, width, get_shuffle_partitions(vectors.sparkSession)
    )
    group_queries, shard_vectors = (
        group_queries or default_group_size,
        shard_vectors or default_shard_size,
    )
    pivots = _fit_pivots(vectors, num_vectors, width)
    vectors = materialized(_with_cells(vectors, pivots))
    cells = _summarize_cells(vectors, pivots, k)

    queries = materialized(_with_score_lower_bounds(queries, cells, k))
    grouped = queries.withColumn(
        "group", _assign_block(_sizes(queries, pivots), group_queries)
    )
    routes = grouped.groupBy("group").applyInArrow(
        lambda group: _route_queries(group, cells),
        "group long, cell long, least double",
    )
    routes = materialized(routes)

    candidates = lookup(vectors, routes, "cell", "inner").filter("distance >= least")
    candidates = candidates.withColumn(
        "shard", _assign_block(cells.sizes, shard_vectors)
    ).drop("norm", "least")
    first_shard, last_shard = (
        _lookup_by_cell(bounds // shard_vectors)
        for bounds in _cell_row_ranges(cells.sizes)
    )
    shards = routes.select(
        "group", explode(sequence(first_shard, last_shard)).alias("shard")
    ).distinct()
    tiles = (
        grouped.join(shards, "group")
        .groupBy("group", "shard")
        .cogroup(candidates.groupBy("group", "shard"))
    )
    shard_top_k = tiles.applyInArrow(
        lambda group, shard: _search_shard(group, shard, cells, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def choose_tile_sizes(num_vectors: int, width: int, num_tasks: int) -> tuple[int, int]:
    """Return (queries per group, candidates per shard) for ``num_vectors`` candidates of dimension ``width``."""
    max_rows = max(TILE_BYTES // (ROW_BYTES + width * COMPONENT_BYTES), 1)
    return max_rows, min(
        max_rows,
        max(num_vectors // (SHARDS_PER_TASK * num_tasks) + 1, MIN_SHARD_VECTORS),
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _fit_pivots(vectors: DataFrame, num_vectors: int, width: int) -> np.ndarray:
    """Fit centroids with a few k-means iterations on a bounded sample."""
    num_pivots = min(MAX_PIVOTS, math.isqrt(num_vectors))
    if not num_pivots:
        return np.zeros((1, width))
    sample_df = vectors.orderBy(xxhash64("vec_id")).limit(num_pivots * SAMPLE_PER_PIVOT)
    sample = _to_matrix(sample_df.toArrow()["vector"], width)
    pivots = np.unique(sample[:num_pivots], axis=0)
    for _ in range(PIVOT_ROUNDS):
        cell_ids = _find_nearest_pivots(sample, pivots)
        pivots = np.array(
            [
                sample[cell_ids == cell_id].mean(axis=0)
                for cell_id in np.unique(cell_ids)
            ]
        )
    return pivots


def _with_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign_cells(vector: pa.Array) -> list[np.ndarray]:
        points = _to_matrix(vector, pivots.shape[1])
        cell_ids = _find_nearest_pivots(points, pivots)
        return [
            cell_ids,
            np.linalg.norm(points - pivots[cell_ids], axis=1),
            np.linalg.norm(points, axis=1),
        ]

    return annotate(
        rows, [col("vector")], assign_cells, "cell long, distance double, norm double"
    )


def _with_score_lower_bounds(
    queries: DataFrame, cells: _CellSummaries, k: int
) -> DataFrame:
    """Add each query's ``cell`` and ``floor``, its k-th best witness score excluding self-matches."""

    def compute_bounds(vector: pa.Array, vec_id: pa.Array) -> list[np.ndarray]:
        points = _to_matrix(vector, cells.pivots.shape[1])
        lower_bounds = np.full(len(vector), -np.inf)
        if len(cells.witnesses) >= k:
            for block in _iter_query_blocks(len(points), len(cells.witnesses)):
                scores = points[block] @ cells.witnesses.T
                scores[vec_id.to_numpy()[block, None] == cells.witness_ids] = -np.inf
                lower_bounds[block] = np.partition(scores, -k)[:, -k]
        return [_find_nearest_pivots(points, cells.pivots), lower_bounds]

    return annotate(
        queries,
        [col("vector"), col("vec_id")],
        compute_bounds,
        "cell long, floor double",
    )


def _summarize_cells(vectors: DataFrame, pivots: np.ndarray, k: int) -> _CellSummaries:
    sizes, radii, max_norms = _aggregate_by_cell(
        vectors, pivots, count("*"), F.max("distance"), F.max("norm")
    )
    distance_rank = row_number().over(
        Window.partitionBy("cell").orderBy("distance", "vec_id")
    )
    nearest = (
        vectors.select("vec_id", "vector", distance_rank.alias("place"))
        .filter(col("place") <= k + 1)
        .toArrow()
    )
    witnesses = _to_matrix(nearest["vector"], pivots.shape[1])
    return _CellSummaries(
        pivots,
        sizes.astype(np.int64),
        radii,
        max_norms,
        nearest["vec_id"].to_numpy(),
        witnesses,
    )


def _sizes(rows: DataFrame, pivots: np.ndarray) -> np.ndarray:
    return _aggregate_by_cell(rows, pivots, count("*"))[0].astype(np.int64)


def _aggregate_by_cell(
    rows: DataFrame, pivots: np.ndarray, *aggregates: Column
) -> np.ndarray:
    """Return one array per aggregate expression, indexed by cell."""
    result = np.zeros((len(aggregates), len(pivots)))
    for cell_id, *values in rows.groupBy("cell").agg(*aggregates).collect():
        result[:, cell_id] = values
    return result


def _cell_row_ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's first and last row index (inclusive) when rows are ordered by cell."""
    offsets = counts_to_offsets(sizes)
    return offsets[:-1], offsets[1:] - 1


def _assign_block(sizes: np.ndarray, rows: int) -> Column:
    """Assign each row to a block of about ``rows`` rows, hashing its id to an offset within its cell."""
    return floor(
        (
            _lookup_by_cell(_cell_row_ranges(sizes)[0])
            + pmod(xxhash64("vec_id"), _lookup_by_cell(sizes))
        )
        / rows
    )


def _lookup_by_cell(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})[int(cell)]")


def _iter_query_blocks(num_queries: int, num_candidates: int) -> Iterator[slice]:
    """Split the queries into slices small enough to score against ``num_candidates`` vectors at once."""
    return bounded_slices(np.full(num_queries, num_candidates), SCORED_AT_ONCE)


def _min_pivot_distances(
    points: np.ndarray, lower_bounds: np.ndarray, cells: _CellSummaries
) -> np.ndarray:
    """Return, per cell, the pivot distance below which no vector can reach any query's score lower bound."""
    # An integer vector's norm is 0 or at least 1. All scores tie for a zero query, and clamping to 1 keeps every cell.
    norms = np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
    lower_bounds = (
        lower_bounds[:, None]
        - BOUND_TOLERANCE * norms * (cells.longest + cells.radii).max()
    )
    distances = (lower_bounds - points @ cells.pivots.T) / norms
    return np.where(norms * cells.longest >= lower_bounds, distances, np.inf).min(
        axis=0
    )


def _route_queries(group: pa.Table, cells: _CellSummaries) -> pa.Table:
    """Return the cells a query group must search, each with its minimum pivot distance (``least``)."""
    points = _to_matrix(group["vector"], cells.pivots.shape[1])
    lower_bounds = group["floor"].to_numpy()
    blocks = _iter_query_blocks(len(points), len(cells.pivots))
    min_distances = np.min(
        [
            _min_pivot_distances(points[block], lower_bounds[block], cells)
            for block in blocks
        ],
        axis=0,
    )
    cell_ids = np.flatnonzero((min_distances <= cells.radii) & (cells.sizes > 0))
    return pa.table(
        {
            "group": pa.repeat(group["group"][0], len(cell_ids)),
            "cell": cell_ids,
            "least": min_distances[cell_ids],
        }
    )


def _search_shard(
    queries: pa.Table, vectors: pa.Table, cells: _CellSummaries, k: int
) -> pa.Table:
    """Return each query's top-k matches in one shard, pruning candidates per query block."""
    queries, vectors = queries.sort_by("cell"), vectors.sort_by("vec_id")
    query_ids, lower_bounds = (queries[name].to_numpy() for name in ("vec_id", "floor"))
    ids, cell_ids, distances = (
        vectors[name].to_numpy() for name in ("vec_id", "cell", "distance")
    )
    query_matrix, candidates = (
        _to_matrix(table["vector"], cells.pivots.shape[1], np.int64)
        for table in (queries, vectors)
    )
    dtype = _select_exact_dtype(query_matrix, candidates)
    candidates, results = candidates.astype(dtype), [np.empty((3, 0), np.int64)]

    for block in _iter_query_blocks(
        len(query_matrix), max(len(ids), len(cells.pivots))
    ):
        mask = (
            distances
            >= _min_pivot_distances(
                query_matrix[block].astype(np.float64), lower_bounds[block], cells
            )[cell_ids]
        )
        scores = (
            query_matrix[block].astype(dtype)
            @ (candidates if mask.all() else candidates[mask]).T
        )
        if dtype is object:
            scores = scores.clip(_LOWEST + 1, _HIGHEST)
        results.extend(_iter_top_k(scores, query_ids[block], ids[mask], k))
    results = np.hstack(results)
    return pa.table(
        [column[results[2] > _LOWEST] for column in results],
        ["query_id", "vec_id", "score"],
    )


def _iter_top_k(
    scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield one array of (query ids, candidate ids, scores) per rank, best first."""
    scores[query_ids[:, None] == ids] = _LOWEST
    rows = np.arange(len(query_ids))
    for _ in range(min(k, len(ids))):
        best = scores.argmax(axis=1)
        yield np.array([query_ids, ids[best], scores[rows, best].astype(np.int64)])
        scores[rows, best] = _LOWEST


def _select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that keeps two integer matrices' row inner products and partial sums exact."""
    max_magnitudes = (
        max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    )
    bound = left.shape[1] * math.prod(max_magnitudes)
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else object


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots**2).sum(axis=1) / 2 - points @ pivots.T).argmin(axis=1)


def _to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``width``. Extra query components would only multiply zeros."""
    values, lengths = flatten_lists(lists)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
