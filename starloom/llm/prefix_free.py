"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting within a single task.

A *trigger* is a short string whose rolling hash is under a threshold, and a *phrase* extends to the end
of the next trigger. No phrase suffix is a proper prefix of another. Corpus suffixes can therefore be
sorted by their leading phrase suffix, using the suffix array of the *dictionary* of distinct
phrases. Ties are broken by the subsequent phrases, using the suffix array
of the *parse*.

Suffixes are compared only to a fixed depth, so each is a *window*. Windows that start in the same
phrase and contain its trigger form a *piece*, with that trigger as its *anchor*. Windows inside a long
phrase may contain no trigger; these form pieces anchored by their minimum rolling hash. In both cases the
anchor depends only on the window's bytes, so partitioning pieces by anchor co-locates identical windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.arrays import (
    dense_ranks,
    expand_runs,
    counts_to_offsets,
    rolling_hashes,
    mix64,
    hash_slices,
)
from starloom.llm.texts import Texts

# On average, one in this many positions is a trigger.
TRIGGER_RATE = 48
_TRIGGER_THRESHOLD = np.uint64((1 << 32) // TRIGGER_RATE)
# Number of windows parsed per block, regardless of text length.
BLOCK_WINDOWS = 1 << 16


class Pieces(NamedTuple):
    """Runs of ``width`` consecutive windows, starting at byte offset ``start`` of the text at index ``owner``.

    ``content`` is a hash of all bytes the windows cover, and ``phrase`` is the number of leading bytes in the phrase.
    """

    owner: np.ndarray
    start: np.ndarray
    width: np.ndarray
    phrase: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def parse(texts: Texts, depth: int, crowded: np.ndarray) -> Iterator[Pieces]:
    """Group all windows of ``depth`` bytes into pieces.

    ``crowded`` is a sorted array of skewed anchors (hot keys). Each window with one of these anchors
    becomes its own piece and is re-keyed by a second hash of its bytes.
    """
    trigger_len = max(depth // 3 // 8 * 8, min(depth, 4))
    for block_start in range(0, len(texts.data) - depth + 1, BLOCK_WINDOWS):
        block = texts.data[block_start : block_start + BLOCK_WINDOWS + depth - 1]
        offsets = texts.offsets - block_start
        hashes = rolling_hashes(block, trigger_len)
        # Clamping makes all triggers tie, so a window selects its first trigger, or its minimum hash if it has none.
        sort_keys = np.maximum(hashes >> 32, _TRIGGER_THRESHOLD) << 32 | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(sort_keys, depth - trigger_len + 1)

        is_boundary = np.concatenate(
            [[True], minimizers[1:] != minimizers[:-1], [True]]
        )
        is_boundary[offsets[(offsets > 0) & (offsets < len(minimizers))]] = True
        boundaries = np.flatnonzero(is_boundary)
        text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        widths = (
            np.minimum(boundaries[1:], offsets[text_idx + 1] - depth + 1)
            - boundaries[:-1]
        )
        text_idx = text_idx[widths > 0]
        starts = boundaries[:-1][widths > 0]
        widths = widths[widths > 0]

        anchor_idx = (minimizers[starts] & 0xFFFFFFFF).astype(np.int64)
        phrase_lengths = np.where(
            minimizers[starts] >> 32 == _TRIGGER_THRESHOLD,
            anchor_idx - starts + trigger_len,
            widths - 1 + depth,
        )
        anchors = mix64(hashes[anchor_idx])
        is_skewed = np.searchsorted(crowded, anchors) != np.searchsorted(
            crowded, anchors, "right"
        )
        piece_idx, run_offsets = expand_runs(np.where(is_skewed, widths, 1))
        text_idx = text_idx[piece_idx]
        starts = starts[piece_idx] + run_offsets
        anchors = anchors[piece_idx]
        is_skewed = is_skewed[piece_idx]
        widths = np.where(is_skewed, 1, widths[piece_idx])
        phrase_lengths = np.where(is_skewed, depth, phrase_lengths[piece_idx])

        data = block.tobytes()
        stops = starts + widths - 1 + depth
        anchors[is_skewed] = hash_slices(
            data, starts[is_skewed], stops[is_skewed], seed=1
        )
        yield Pieces(
            text_idx,
            starts - offsets[text_idx],
            widths,
            phrase_lengths,
            anchors,
            hash_slices(data, starts, stops),
        )


def suffix_order(
    contents: Texts, phrase_lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort windows lexicographically, given each piece's bytes and phrase length.

    Returns, in sorted order, each window's piece index, its offset within the piece, and whether it
    differs from the previous window.
    """
    starts = contents.offsets[:-1]
    sizes = np.diff(contents.offsets)
    dictionary, phrase_ids = _build_phrase_dictionary(
        contents.data, starts, phrase_lengths
    )
    parse_rank, lcp = _rank_parse_suffixes(
        contents.data, starts + phrase_lengths, sizes - phrase_lengths
    )

    piece_idx, offsets = expand_runs(sizes - depth + 1)
    dictionary_rank = suffix_ranks(dictionary, depth)[
        dictionary.offsets[phrase_ids[piece_idx]] + offsets
    ]
    order = np.argsort(dictionary_rank * len(phrase_lengths) + parse_rank[piece_idx])
    piece_idx = piece_idx[order]
    offsets = offsets[order]
    dictionary_rank = dictionary_rank[order]

    # Adjacent windows with the same phrase suffix are equal if the bytes after the phrase match to the window's end.
    tied_idx = np.flatnonzero(dictionary_rank[1:] == dictionary_rank[:-1]) + 1
    match_lengths = _range_minimum(
        lcp, parse_rank[piece_idx[tied_idx - 1]], parse_rank[piece_idx[tied_idx]], depth
    )
    differs_from_prev = np.ones(len(piece_idx), bool)
    differs_from_prev[tied_idx] = (
        phrase_lengths[piece_idx[tied_idx]] - offsets[tied_idx] + match_lengths < depth
    )
    return piece_idx, offsets, differs_from_prev


def suffix_ranks(strings: Texts, depth: int) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling. Suffixes with the same first ``depth`` bytes share a rank."""
    suffix_lengths = np.repeat(
        strings.offsets[1:], np.diff(strings.offsets)
    ) - np.arange(len(strings.data))

    def lookahead(values: np.ndarray, step: int) -> np.ndarray:
        return (np.roll(values, -step) + 1) * (suffix_lengths > step)

    symbols, prefix_len = strings.data.astype(np.int64), min(depth, 7)
    ranks = dense_ranks(
        sum(
            lookahead(symbols, step) << 9 * (prefix_len - 1 - step)
            for step in range(prefix_len)
        )
    )
    while prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        ranks = dense_ranks(ranks * (len(ranks) + 1) + lookahead(ranks, step))
        prefix_len += step
    return ranks


def _build_phrase_dictionary(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[Texts, np.ndarray]:
    """Return the distinct phrases and the dictionary index of each input phrase."""
    phrase_ids = dense_ranks(
        dense_ranks(_as_strings(_pad_slices(data, starts, lengths))), lengths
    )
    first_idx = np.unique(phrase_ids, return_index=True)[1]
    entry_idx, run_offsets = expand_runs(lengths[first_idx])
    return (
        Texts(
            data[starts[first_idx][entry_idx] + run_offsets],
            counts_to_offsets(lengths[first_idx]),
        ),
        phrase_ids,
    )


def _rank_parse_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank of each parse suffix and the longest common prefix (LCP) length between adjacent ranks.

    Because phrases are prefix-free, comparing bytes gives the same order as comparing phrase by phrase.
    """
    rows = _pad_slices(data, starts, lengths)
    order = np.argsort(_as_strings(rows))
    mismatch = rows[order[1:]] != rows[order[:-1]]
    mismatch[:, -1] = True
    return np.argsort(order), mismatch.argmax(axis=1)


def _pad_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Stack slices into a matrix, right-padding each row with at least one zero."""
    width = int(lengths.max()) + 1
    return sliding_window_view(np.pad(data, (0, width)), width)[starts] * (
        np.arange(width) < lengths[:, None]
    )


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"S{rows.shape[1]}").ravel()


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _range_minimum(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, default: int
) -> np.ndarray:
    minima, span = np.full(len(starts), default), 1
    pending = np.flatnonzero(stops > starts)
    while len(pending):
        is_covered = stops[pending] - starts[pending] < 2 * span
        ready = pending[is_covered]
        pending = pending[~is_covered]
        minima[ready] = np.minimum(values[starts[ready]], values[stops[ready] - span])
        values = np.minimum(values[:-span], values[span:])
        span = 2 * span
    return minima
