"""NumPy helpers for ragged and sorted arrays, and hash functions used in executor tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

HASH_BASE = 0x9E3779B97F4A7C15


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run id and its index within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def flag_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Flag the elements that differ from their predecessor in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def dense_ranks(*keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key tuple; the first key is the most significant."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(flag_run_starts(*(key[order] for key in keys))) - 1
    return ranks


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Flag the elements whose value occurs more than once."""
    ranks = dense_ranks(np.ascontiguousarray(values))
    return np.bincount(ranks)[ranks] > 1


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping intervals.

    Returns the index of the first input interval and the stop of each merged interval, ordered by start.
    """
    order = np.argsort(starts)
    max_stops = np.maximum.accumulate(stops[order])
    is_start = np.ones(len(order), bool)
    is_start[1:] = starts[order[1:]] > max_stops[:-1]
    return order[is_start], max_stops[np.roll(is_start, -1)]


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total weight of at most ``limit``; an oversized element gets its own slice."""
    cum_weights, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(cum_weights, cum_weights[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into its values and list lengths, treating null lists as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a list-of-structs column into each struct's parent row index and one array per field."""
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, [field.to_numpy() for field in lists.flatten().flatten()]


def list_column(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each window of ``width`` values. Only the high bits are well mixed."""
    if width == 1:
        return values.astype(np.uint64) * np.uint64(HASH_BASE)
    suffix_len = 1 if width % 2 else width // 2
    prefix_hashes = rolling_hashes(values, width - suffix_len)
    suffix_hashes = rolling_hashes(values, 1) if width % 2 else prefix_hashes
    return (
        prefix_hashes[:-suffix_len] * np.uint64(pow(HASH_BASE, suffix_len, 1 << 64))
        + suffix_hashes[width - suffix_len :]
    )


def extract_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    return [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]


def hash_slices(
    data: bytes,
    starts: np.ndarray,
    stops: np.ndarray,
    hash_fn: Callable = xxhash.xxh3_64_intdigest,
    seed: int = 0,
) -> np.ndarray:
    """Compute a 64-bit hash of each slice of ``data``."""
    return np.fromiter(
        map(hash_fn, extract_slices(data, starts, stops), repeat(seed)),
        np.uint64,
        len(starts),
    )
