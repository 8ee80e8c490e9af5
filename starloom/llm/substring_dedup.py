"""Exact substring deduplication across a corpus, using a suffix order built by prefix-free parsing.

Identical windows are adjacent in the corpus's suffix order, and all but the first occurrence are removed.
The order is built per bucket, and only for candidate duplicates (see ``prefix_free`` for terminology):

1. Each task parses its texts into pieces and shuffles about 20 bytes per piece to its anchor's bucket.
2. A piece whose content occurred earlier is a full duplicate. These are resolved before and after the
   shuffle, so a passage with a billion copies is sorted once. Content is identified by 96 bits of hash.
3. A remaining piece with a unique anchor cannot match any other. The rest are joined back to their bytes,
   and the suffix arrays of their dictionary and parse are combined to sort their windows.
4. The duplicate windows are joined back to their documents and removed.

A hot anchor that occurs in many distinct pieces, such as at the edge of a common footer, would skew its
bucket. Hot anchors are estimated from a sample, and their windows are partitioned individually. The
sample affects only partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    octet_length,
    shiftright,
    struct,
    xxhash64,
)

from starloom.llm.arrays import (
    bounded_slices,
    dense_ranks,
    is_duplicated,
    list_column,
    flatten_struct_lists,
    merge_intervals,
    counts_to_offsets,
    flag_run_starts,
    mix64,
    extract_slices,
)
from starloom.llm.frames import (
    annotate,
    has_unique_ids,
    with_doc_keys,
    map_batches,
    restore_doc_columns,
)
from starloom.llm.prefix_free import parse, suffix_order
from starloom.llm.texts import Texts, iter_chunks
from starloom.session import materialized, get_shuffle_partitions

MIN_BYTES = 100
# Target bytes of corpus text per bucket.
BUCKET_BYTES = 8 << 20
# Number of pieces per map-side combine, and number of pieces whose windows are sorted at a time.
COMBINED_PIECES, SORTED_PIECES = 300_000, 1_000
# An anchor is hot if it has at least CROWDED_IN_SAMPLE distinct pieces in a 1% sample of documents.
SAMPLE_ONE_IN = 100
CROWDED_IN_SAMPLE = 20
MAX_CROWDED = 1_000_000

# Shuffle record for a piece. A ``phrase`` of 0 marks a run of windows already known to be duplicates.
_PIECE_DTYPE = np.dtype(
    {
        "names": ["doc", "tie", "start", "width", "phrase", "anchor", "content"],
        "formats": ["i8", "i8", "i4", "i4", "i4", "u8", "u8"],
    }
)
_DOC_KEY = ["doc", "tie"]
_RUN_COLUMNS = [*_DOC_KEY, "start", "width"]
_RUN_SCHEMA = "doc long, tie long, start int, width int"
_RESULT_TYPES = {
    "n_bytes": "long",
    "n_removed": "long",
    "removed": "array<struct<start long, stop long>>",
    "kept": "binary",
}


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Matches
    may overlap, never span documents, and are evaluated against the original input.

    Every row gets a result. Null text is treated as empty. Null ids sort last, and ties are broken by a hash
    of the text. Rows with the same id and text count as one document and are not deduplicated against each other.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        min_bytes: Minimum length of a duplicate substring, in UTF-8 bytes.
        whole_characters: Preserve partially covered characters so that the output remains valid UTF-8.
        keep: Input columns to return alongside the results. Defaults to all.

    Returns:
        ``n_bytes``, ``n_removed``, the maximal ``removed`` byte ranges, and the remaining bytes as ``kept``.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    corpus = with_doc_keys(docs, has_unique_ids(docs))
    total_bytes = corpus.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_buckets = n_partitions * (total_bytes // (BUCKET_BYTES * n_partitions) + 1)

    partition = partial(
        _partition_pieces,
        depth=min_bytes,
        crowded=_find_hot_anchors(corpus, min_bytes),
        buckets=n_buckets,
    )
    partitioned = map_batches(
        corpus.drop("rest"), partition, "bucket int, pieces binary"
    )
    prefiltered = materialized(
        _group_by_bucket(partitioned, n_partitions).applyInArrow(
            _prefilter_bucket, f"{_RUN_SCHEMA}, phrase int, anchor long"
        )
    )

    # Both joins use the same corpus columns, so Spark reuses the exchange and shuffles the texts only once.
    candidates = _group_by_document(
        prefiltered.filter("phrase > 0"), "start", "width", "phrase", "anchor"
    )
    fetch = partial(_fetch_piece_bytes, depth=min_bytes)
    fetched = map_batches(
        corpus.join(candidates, _DOC_KEY),
        fetch,
        f"{_RUN_SCHEMA}, phrase int, anchor long, bytes binary",
    )
    by_bucket = _group_by_bucket(
        fetched.withColumn("bucket", shiftright("anchor", 32).cast("int")), n_partitions
    )
    window_runs = by_bucket.applyInArrow(
        lambda bucket: _find_duplicate_windows(bucket, min_bytes), _RUN_SCHEMA
    )
    duplicates = _group_by_document(
        prefiltered.filter("phrase = 0").select(*_RUN_COLUMNS).union(window_runs),
        "start",
        "width",
    )

    keep = docs.columns if keep is None else keep
    deduplicated = annotate(
        corpus.join(duplicates, _DOC_KEY, "left"),
        [col("text"), col("pieces")],
        partial(_remove_spans, depth=min_bytes, whole_characters=whole_characters),
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()),
        ["rest", *("text" for name in keep if name.lower() == "text")],
        chunk_bytes=1 << 20,
    )
    return restore_doc_columns(deduplicated, keep, list(_RESULT_TYPES))


def _group_by_bucket(rows: DataFrame, n_partitions: int) -> GroupedData:
    """Group by bucket, spreading buckets evenly over partitions. Hash partitioning so few keys would be skewed."""
    return rows.repartitionById(n_partitions, "bucket").groupBy("bucket")


def _group_by_document(pieces: DataFrame, *fields: str) -> DataFrame:
    """Collect each document's pieces into a list, whose size is bounded by the text length."""
    return pieces.groupBy(*_DOC_KEY).agg(collect_list(struct(*fields)).alias("pieces"))


def _find_hot_anchors(corpus: DataFrame, depth: int) -> np.ndarray:
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for pieces in _parse_pieces(batches, depth, np.empty(0, np.uint64)):
            yield [
                pieces["anchor"].astype(np.int64),
                pieces["content"].astype(np.int64),
            ]

    sample = corpus.drop("rest").filter(xxhash64(*_DOC_KEY) % SAMPLE_ONE_IN == 0)
    counts = (
        map_batches(sample, extract_anchors, "anchor long, content long")
        .distinct()
        .groupBy("anchor")
        .count()
    )
    hot_anchors = (
        counts.filter(col("count") >= CROWDED_IN_SAMPLE)
        .orderBy(desc("count"), "anchor")
        .limit(MAX_CROWDED)
    )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy().astype(np.uint64))


def _parse_pieces(
    batches: Iterator[pa.RecordBatch], depth: int, crowded: np.ndarray
) -> Iterator[np.ndarray]:
    """Parse a partition's documents into pieces, yielding about ``COMBINED_PIECES`` at a time."""
    buffer, count = [], 0
    for chunk in iter_chunks(batches, "text", 4 << 20):
        doc, tie = (chunk[name].to_numpy() for name in _DOC_KEY)
        for row_idx, *fields in parse(Texts.of(chunk["text"]), depth, crowded):
            buffer.append(
                np.asarray(
                    np.rec.fromarrays(
                        [doc[row_idx], tie[row_idx], *fields], _PIECE_DTYPE
                    )
                )
            )
            count += len(row_idx)
            if count >= COMBINED_PIECES:
                yield np.concatenate(buffer)
                buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _partition_pieces(
    batches: Iterator[pa.RecordBatch], depth: int, crowded: np.ndarray, buckets: int
) -> Iterator[list]:
    """Serialise a partition's pieces by bucket, transposed into byte planes to improve shuffle compression."""
    for pieces in _parse_pieces(batches, depth, crowded):
        distinct, duplicates = _deduplicate_pieces(pieces)
        duplicates["anchor"] = mix64(duplicates["doc"] ^ duplicates["tie"]) << 32
        pieces = np.concatenate([distinct, duplicates])
        bucket = ((pieces["anchor"] >> 32) % buckets).astype(np.int32)
        pieces["anchor"] &= 0xFFFFFFFF
        order = np.argsort(bucket, kind="stable")
        bucket_starts = np.flatnonzero(flag_run_starts(bucket[order]))
        payloads = np.split(
            pieces.view(np.uint8).reshape(-1, _PIECE_DTYPE.itemsize)[order],
            bucket_starts[1:],
        )
        yield [
            bucket[order[bucket_starts]],
            [payload.T.tobytes() for payload in payloads],
        ]


def _prefilter_bucket(bucket: pa.Table) -> pa.Table:
    """Return a bucket's known duplicates and the candidate pieces that share an anchor with a different piece."""
    planes = [
        np.frombuffer(payload, np.uint8).reshape(_PIECE_DTYPE.itemsize, -1)
        for payload in bucket["pieces"].to_pylist()
    ]
    distinct, duplicates = _deduplicate_pieces(
        np.ascontiguousarray(np.hstack(planes).T).view(_PIECE_DTYPE).ravel()
    )
    selected = np.concatenate([distinct[is_duplicated(distinct["anchor"])], duplicates])
    anchor = selected["anchor"].astype(np.int64) | bucket["bucket"][0].as_py() << 32
    return pa.table(
        {
            **{name: selected[name].copy() for name in (*_RUN_COLUMNS, "phrase")},
            "anchor": anchor,
        }
    )


def _deduplicate_pieces(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each distinct piece, and the window runs covered by its duplicates."""
    is_resolved = pieces["phrase"] == 0
    is_candidate = is_duplicated(pieces["content"]) & ~is_resolved
    candidates = pieces[is_candidate]
    positions = _position_sort_keys(
        candidates["doc"], candidates["tie"], candidates["start"]
    )
    order = np.lexsort((positions, candidates["anchor"], candidates["content"]))
    candidates = candidates[order]
    positions = positions[order]
    is_run_start = flag_run_starts(candidates["content"], candidates["anchor"])

    duplicates = np.concatenate(
        [pieces[is_resolved], candidates[_is_later_occurrence(positions, is_run_start)]]
    )
    positions = _position_sort_keys(
        duplicates["doc"], duplicates["tie"], duplicates["start"]
    )
    first, stop = merge_intervals(positions, positions + duplicates["width"])
    runs = duplicates[first]
    runs["width"] = stop - positions[first]
    runs["phrase"] = runs["anchor"] = runs["content"] = 0
    return (
        np.concatenate(
            [pieces[~is_candidate & ~is_resolved], candidates[is_run_start]]
        ),
        runs,
    )


def _fetch_piece_bytes(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[list]:
    for chunk in iter_chunks(batches, "text", 1 << 20):
        texts, (row_idx, (start, width, phrase, anchor)) = Texts.of(
            chunk["text"]
        ), flatten_struct_lists(chunk["pieces"])
        begin = texts.offsets[row_idx] + start
        contents = extract_slices(
            texts.data.tobytes(), begin, begin + width - 1 + depth
        )
        yield [
            *(chunk[name].take(row_idx) for name in _DOC_KEY),
            start,
            width,
            phrase,
            anchor,
            contents,
        ]


def _find_duplicate_windows(bucket: pa.Table, depth: int) -> pa.Table:
    """Find runs of windows that duplicate an earlier window, suffix-sorting a few anchors' pieces at a time."""
    bucket = bucket.sort_by("anchor").combine_chunks()
    bounds = np.append(
        np.flatnonzero(flag_run_starts(bucket["anchor"].to_numpy())), len(bucket)
    )
    runs = []
    for anchors in bounded_slices(np.diff(bounds), SORTED_PIECES):
        pieces = bucket[bounds[anchors.start] : bounds[anchors.stop]]
        doc, tie, start, phrase = (
            pieces[name].to_numpy() for name in (*_DOC_KEY, "start", "phrase")
        )
        piece_idx, offset, is_run_start = suffix_order(
            Texts.of(pieces["bytes"].chunk(0)), phrase, depth
        )
        positions = _position_sort_keys(doc, tie, start)[piece_idx] + offset
        duplicate_mask = _is_later_occurrence(positions, is_run_start)
        piece_idx = piece_idx[duplicate_mask]
        positions = positions[duplicate_mask]
        first, stop = merge_intervals(positions, positions + 1)
        span_columns = [
            (positions[first] & 0xFFFFFFFF).astype(np.int32),
            (stop - positions[first]).astype(np.int32),
        ]
        runs.append(
            pa.table(
                [doc[piece_idx[first]], tie[piece_idx[first]], *span_columns],
                _RUN_COLUMNS,
            )
        )
    return pa.concat_tables(runs).combine_chunks()


def _remove_spans(
    text: pa.Array, repeats: pa.Array, depth: int, whole_characters: bool
) -> list:
    texts, (row_idx, (start, width)) = Texts.of(text), flatten_struct_lists(repeats)
    # Offset each text by its row index so that ranges from adjacent texts are never merged.
    begin = texts.offsets[row_idx] + start
    first, end = merge_intervals(begin + row_idx, begin + width - 1 + depth + row_idx)
    row_idx, begin, end = row_idx[first], begin[first], end - row_idx[first]
    if whole_characters:
        is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
        is_continuation[texts.offsets] = False
        for _ in range(3):
            begin, end = begin + is_continuation[begin], end - is_continuation[end]
        row_idx, begin, end = (values[begin < end] for values in (row_idx, begin, end))

    span_lengths = np.diff(
        np.column_stack([begin, end]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
    n_bytes = np.diff(texts.offsets)
    n_removed = np.bincount(row_idx, end - begin, len(text)).astype(np.int64)
    ranges = pa.StructArray.from_arrays(
        [begin - texts.offsets[row_idx], end - texts.offsets[row_idx]],
        ["start", "stop"],
    )
    remaining = Texts(texts.data[keep_mask], counts_to_offsets(n_bytes - n_removed))
    return [
        n_bytes,
        n_removed,
        list_column(ranges, np.bincount(row_idx, minlength=len(text))),
        remaining.column(),
    ]


def _position_sort_keys(
    doc: np.ndarray, tie: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Encode each position as a single integer sort key that preserves corpus order."""
    return dense_ranks(doc, tie) << 32 | start


def _is_later_occurrence(positions: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Flag the positions that are not the earliest in their run."""
    return (
        positions
        > np.minimum.reduceat(positions, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )
