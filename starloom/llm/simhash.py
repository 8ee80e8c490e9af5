"""Near-duplicate detection using SimHash fingerprints and multi-index hashing (Norouzi et al., 2012).

Each fingerprint is split into two segments, and each segment indexes a hash table. Fingerprints within
Hamming distance *d* are within *d* // 2 in at least one segment, so each bucket probes the keys within
that radius of its own, and the resulting candidate pairs are verified against the full distance.

Exact duplicates share a fingerprint and are indexed once. Oversized buckets are split into pages that
separate tasks verify, and each task emits only a spanning forest of its edges rather than all matching pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from starloom.llm.arrays import (
    bounded_slices,
    expand_runs,
    flatten_lists,
    counts_to_offsets,
    hash_slices,
)
from starloom.llm.frames import (
    annotate,
    has_unique_ids,
    with_doc_keys,
    map_batches,
    restore_doc_columns,
)
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup, lookup_exploded, shuffle_lookup
from starloom.session import materialized

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 3, 3, 42
SEGMENTS, SEGMENT_BITS = 2, 32
# Target number of fingerprints per bucket page, and number of pairs a task compares at a time.
PAGE_SIZE, COMPARED_AT_ONCE = 256, 1 << 20
HASH_BATCH_SIZE = 1 << 15

_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)
_SPACES = re.compile(b"  +")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def with_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``fingerprint`` column with the 64-bit SimHash of each row's ``text``.

    Text is split on ASCII whitespace, and only A-Z are lower-cased. A bit is set if it is set in the XXH64
    of more than half of the shingles, counting duplicates. A text shorter than a shingle counts as one
    shingle. Null text and text without words get fingerprint 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return annotate(
        docs, [col("text").cast("string")], compute, "fingerprint long", keep
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints share an edge if they differ in at most ``max_distance`` bits. Texts without words are matched
    like any other. Every row is returned and matched on its own text, even if ids are duplicated. A row with
    a null id still connects other rows, and ``component_id`` is null only if all ids in the component are null.
    """
    hashed = materialized(with_fingerprints(docs, shingle_words, ["doc_id"]))
    nodes = _with_groups(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), max_distance
    )
    min_ids = nodes.groupBy("group").agg(F.min("first").alias("component_id"))
    components = shuffle_lookup(nodes, min_ids, "group").select(
        "fingerprint", "component_id"
    )
    return shuffle_lookup(hashed, components, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each group of ``near_duplicate_groups``, preserving all columns.

    Null ids sort last, ties are broken by a hash of the text, and duplicate rows are kept only once.
    """
    unique_ids = has_unique_ids(docs)
    corpus = with_doc_keys(docs, unique_ids)
    key = ["doc", "tie"]
    hashed = with_fingerprints(corpus, shingle_words, key)
    nodes = _with_groups(
        hashed.groupBy("fingerprint").agg(F.min(struct(*key)).alias("first")),
        max_distance,
    )
    min_keys = (
        nodes.groupBy("group").agg(F.min("first").alias("first")).select("first.*")
    )
    return restore_doc_columns(
        (corpus if unique_ids else corpus.dropDuplicates(key)).join(
            min_keys, key, "semi"
        ),
        docs.columns,
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` that span each connected component of distinct fingerprints within ``max_distance``."""
    pages = materialized(_build_segment_pages(fingerprints, page_size))
    radius = max_distance // SEGMENTS
    masks = [
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(SEGMENT_BITS), n)
    ]
    probes = pages.select(
        "*",
        explode(expr(f"array({', '.join(f'{mask}L' for mask in masks)})")).alias(
            "flip"
        ),
    )
    # Compare each pair of buckets once, probing from the larger key. Single-fingerprint buckets skip the self-join.
    probes = probes.filter("if(flip = 0, size > 1, (key ^ flip) < key)")
    probes = probes.selectExpr(
        "key ^ flip AS key", "if(flip = 0, page, 0) AS from_page", "members AS probing"
    )
    candidates = (
        lookup_exploded(probes, pages, "key")
        .filter("page >= from_page")
        .select("probing", "members")
    )
    return map_batches(
        candidates,
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "a long, b long",
    )


def _with_groups(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Label distinct fingerprints with their connected component. ``group`` is a fingerprint from that component."""
    nodes = materialized(nodes)
    labels = connected_components(
        find_hamming_edges(nodes.select("fingerprint"), max_distance)
    )
    labelled = shuffle_lookup(
        nodes, materialized(labels).toDF("fingerprint", "group"), "fingerprint"
    )
    return labelled.withColumn("group", coalesce("group", "fingerprint"))


def _build_segment_pages(fingerprints: DataFrame, page_size: int) -> DataFrame:
    """Build one paged index for all segments, where ``key`` is the segment number followed by the segment's bits."""
    mask = (1 << SEGMENT_BITS) - 1
    keys = [
        shiftright("fingerprint", segment * SEGMENT_BITS).bitwiseAND(mask)
        + (segment << SEGMENT_BITS)
        for segment in range(SEGMENTS)
    ]
    entries = fingerprints.select("fingerprint", explode(array(*keys)).alias("key"))
    hot_keys = (
        entries.groupBy("key")
        .agg(count("*").alias("size"))
        .filter(col("size") > page_size)
    )
    page = pmod(
        xxhash64("fingerprint"), coalesce(ceil(col("size") / page_size), lit(1))
    )
    paged = lookup(entries, hot_keys, "key").groupBy("key", page.alias("page"))
    return paged.agg(
        expr("coalesce(max(size), count(*)) AS size"),
        collect_list("fingerprint").alias("members"),
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        (probes, n_probes), (members, n_members) = flatten_lists(
            batch["probing"]
        ), flatten_lists(batch["members"])
        probe_offsets = counts_to_offsets(n_probes)
        member_offsets = counts_to_offsets(n_members)
        forest = np.empty(0, np.int64), np.empty(0, np.int64)
        for rows in bounded_slices(n_probes * n_members, COMPARED_AT_ONCE):
            row, pair = expand_runs(n_probes[rows] * n_members[rows])
            row += rows.start
            a = probes[probe_offsets[row] + pair // n_members[row]]
            b = members[member_offsets[row] + pair % n_members[row]]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            forest = _spanning_forest(
                np.append(forest[0], a[is_match]), np.append(forest[1], b[is_match])
            )
        yield forest


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to the minimum node of its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    root, (a, b) = np.arange(len(nodes)), np.split(endpoints, 2)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    non_root = root != np.arange(len(nodes))
    return nodes[non_root], nodes[root[non_root]]


def _compute_fingerprints(text: pa.Array, shingle_words: int) -> list[np.ndarray]:
    # End each word with one space so a shingle is a contiguous slice. The bytes methods are ASCII-only, as intended.
    encoded = text.cast(pa.binary()).fill_null(b"").to_pylist()
    normalized = [
        _SPACES.sub(b" ", raw.translate(_NORMALIZATION_TABLE) + b" ").lstrip()
        for raw in encoded
    ]
    data = b"".join(normalized)
    stops = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    starts = np.append(0, stops + 1)
    word_offsets = np.searchsorted(stops, counts_to_offsets(list(map(len, normalized))))

    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    bit_counts = np.zeros((len(text), 64))
    n_batches = 1 + n_shingles.sum() // HASH_BATCH_SIZE
    for row_idx, shingle_idx in zip(
        *(np.array_split(values, n_batches) for values in expand_runs(n_shingles))
    ):
        first_word = word_offsets[row_idx] + shingle_idx
        last_word = first_word + np.minimum(n_words, shingle_words)[row_idx] - 1
        hashes = hash_slices(
            data,
            starts[first_word],
            stops[last_word],
            xxhash.xxh64_intdigest,
            HASH_SEED,
        )
        planes, bin_offsets = (
            hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T,
            row_idx * 256,
        )
        histograms = [
            np.bincount(bin_offsets + plane, minlength=len(text) * 256).reshape(-1, 256)
            for plane in planes
        ]
        bit_counts += np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    return [
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    ]
