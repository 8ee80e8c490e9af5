"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend alignment.

1. Scan each document for benchmark word n-grams, using a bounded-size bitmap as a prefilter.
2. Equi-join on those n-grams (the seeds) to generate candidate passage-item pairs. Frequent n-grams are not
   dropped, because an edited copy may retain only one seed and may appear in any number of documents.
3. Score each pair with word-level Smith-Waterman alignment, which tolerates substitutions, insertions and deletions.

If the seed index is small enough to broadcast, the join runs map-side during the scan and no text is
shuffled. Otherwise, one shuffle joins the hits to the seeds and a second fetches the passages.

Words are case-insensitive alphanumeric runs, so formatting does not affect matching.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from starloom.llm.arrays import (
    bounded_slices,
    expand_runs,
    flatten_lists,
    list_column,
    flatten_struct_lists,
    rolling_hashes,
)
from starloom.llm.frames import (
    annotate,
    with_doc_keys,
    map_batches,
    restore_doc_columns,
)
from starloom.llm.texts import Words, iter_chunks, extract_words
from starloom.operators.joins import lookup
from starloom.session import materialized

SEED_WORDS = 3
# An n-gram is treated as template text if it occurs more than this many times in the benchmark.
COMMON_PAIRS = 100
# Minimum similarity for a passage match seeded only by template n-grams.
TEMPLATE_SHARE = 0.25
MATCH, MISMATCH, GAP = 2, -1, -1
MIN_SIMILARITY, PASSAGE_WORDS = 0.5, 13
# A similarity match must score the equivalent of this many matching words, or cover the entire item.
MIN_WORDS = 8
BITS_PER_GRAM, MAX_BITMAP_WORDS = 1024, 1 << 21
# Broadcast threshold for the seed index, at 33 bytes per seed.
MAX_BROADCAST_SEEDS = 2_000_000
# Number of passage words a task extracts or aligns per batch.
ALIGNMENT_BATCH_SIZE = 1 << 15

_DOC_KEY = ["doc", "tie"]
_PASSAGE_SCHEMA = "doc long, tie long, doc_id long, item long, template byte, base long, cut array<long>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    passage_words: int = PASSAGE_WORDS,
    seed_words: int = SEED_WORDS,
) -> DataFrame:
    """Return the best alignment for each matching pair of document and benchmark item.

    Null texts and items shorter than a seed never match. Both inputs are deduplicated on id and text;
    all other rows are evaluated independently, even if their id is null or duplicated.
    A document's matches do not depend on other documents, so exact and edited copies are detected regardless
    of corpus frequency. N-grams that occur more than ``COMMON_PAIRS`` times in the benchmark are template text,
    such as instructions. A passage match seeded only by them needs a similarity of at least ``TEMPLATE_SHARE``.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        min_similarity: Minimum alignment score, as a fraction of the score of an exact copy.
        passage_words: An alignment scoring the equivalent of this many words also matches, regardless of item length.
        seed_words: Seed n-gram size. A copy must retain this many consecutive words to be detected.

    Returns:
        ``doc_id``, ``item_id``, ``similarity`` (0 to 1), and the aligned word range in the document, from
        ``start`` (inclusive) to ``stop`` (exclusive). Ties resolve to the last alignment.
    """
    matches = _find_matches(
        with_doc_keys(docs.select("doc_id", "text")),
        benchmark,
        min_similarity,
        passage_words,
        seed_words,
    )
    return matches.select("doc_id", "item_id", "similarity", "start", "stop")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    passage_words: int = PASSAGE_WORDS,
    seed_words: int = SEED_WORDS,
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``. Other rows, including duplicates, are unchanged."""
    matches = _find_matches(
        with_doc_keys(docs.select("doc_id", "text")),
        benchmark,
        min_similarity,
        passage_words,
        seed_words,
    )
    return restore_doc_columns(
        with_doc_keys(docs).join(
            materialized(matches.select(*_DOC_KEY).distinct()), _DOC_KEY, "anti"
        ),
        docs.columns,
    )


def align(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run vectorized Smith-Waterman and return each pair's best score and its start and stop in the passage.

    Each row of the scoring matrix is computed for all pairs at once. A cell packs its score into the high 32 bits
    and its start column into the low 32. A cumulative maximum along the row replaces the left-cell recurrence.
    """
    col_idx = np.arange(passages.shape[1] + 1)
    gap_offsets = -(GAP << 32) * col_idx
    row = np.tile(col_idx, (len(passages), 1))
    col_max = row.copy()
    for word in items.T:
        diagonal = row[:, :-1] + np.where(
            passages == word[:, None], MATCH << 32, MISMATCH << 32
        )
        row[:, 1:] = np.maximum(
            np.maximum(diagonal, row[:, 1:] + (GAP << 32)), col_idx[1:]
        )
        row = np.maximum.accumulate(row + gap_offsets, axis=1) - gap_offsets
        np.maximum(col_max, row, out=col_max)
    best_cells = col_max.max(axis=1)
    return best_cells >> 32, best_cells & 0xFFFFFFFF, col_max.argmax(axis=1)


def _find_matches(
    corpus: DataFrame,
    benchmark: DataFrame,
    min_similarity: float,
    passage_words: int,
    seed_words: int,
) -> DataFrame:
    items = materialized(_prepare_benchmark_items(benchmark, seed_words))
    ngrams = items.selectExpr(
        "item", "size(words) AS length", "posexplode(grams) AS (offset, gram)"
    )
    bitmap = _build_ngram_bitmap(ngrams)
    seeds = materialized(_build_seed_index(ngrams))
    scan = partial(_scan_ngrams, bitmap=bitmap, seed_words=seed_words)
    hits = map_batches(
        corpus.drop("rest"), scan, "doc long, tie long, position long, gram long"
    )
    if seeds.count() > MAX_BROADCAST_SEEDS:
        # Pruning to seeds present in the corpus may still allow a broadcast, which justifies the extra scan.
        hits = materialized(hits)
        seeds = materialized(
            lookup(seeds, hits.select("gram").distinct(), "gram", "inner")
        )

    texts = corpus.select(
        *_DOC_KEY, col("rest.doc_id").cast("long").alias("doc_id"), "text"
    )
    if seeds.count() <= MAX_BROADCAST_SEEDS:
        locate = partial(
            _bands_from_seeds,
            seeds=seeds.toArrow().sort_by("gram"),
            bitmap=bitmap,
            seed_words=seed_words,
        )
    else:
        band = expr(
            "struct(item, length, floor((position - offset) / length) AS band, template)"
        )
        bands = (
            lookup(hits, seeds, "gram", "inner")
            .groupBy(*_DOC_KEY)
            .agg(collect_set(band).alias("bands"))
        )
        texts = texts.join(bands, _DOC_KEY)
        locate = _bands_from_join
    passages = map_batches(
        texts, partial(_extract_passages, locate=locate), _PASSAGE_SCHEMA
    )
    candidate_pairs = lookup(passages, items.drop("grams"), "item", "inner")
    alignments = annotate(
        candidate_pairs,
        [col("cut"), col("words")],
        _align_pairs,
        "points long, start long, stop long, length long",
        [*_DOC_KEY, "doc_id", "item", "item_id", "template", "base"],
        chunk_bytes=1 << 20,
    )
    score_in_words = col("points") / MATCH
    similarity = score_in_words / col("length")
    is_copy = (similarity >= min_similarity) & (
        score_in_words >= least("length", lit(MIN_WORDS))
    )
    is_passage_match = (score_in_words >= passage_words) & (
        (col("template") == 0) | (similarity >= TEMPLATE_SHARE)
    )
    span_cols = ((col("base") + col(name)).alias(name) for name in ("start", "stop"))
    matches = alignments.filter(is_copy | is_passage_match).groupBy(
        *_DOC_KEY, "doc_id", "item", "item_id"
    )
    return matches.agg(
        F.max(struct(similarity.alias("similarity"), *span_cols)).alias("best")
    ).select("*", "best.*")


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Deduplicate benchmark items and add a surrogate key and the hashed ``words`` and ``grams``."""

    def hash_words_and_ngrams(texts: pa.Array) -> list[pa.Array]:
        words = extract_words(texts)
        text_idx, _, ngrams = _extract_ngrams(words, seed_words)
        word_counts = np.diff(words.offsets)
        ngram_counts = np.bincount(text_idx, minlength=len(texts))
        return [
            list_column(words.hashes.view(np.int64), word_counts),
            list_column(ngrams, ngram_counts),
        ]

    items = benchmark.select("item_id", col("text").cast("string")).distinct()
    items = items.withColumn("item", xxhash64("item_id", "text"))
    return annotate(
        items,
        [col("text")],
        hash_words_and_ngrams,
        "words array<long>, grams array<long>",
        ["item", "item_id"],
    )


def _build_ngram_bitmap(ngrams: DataFrame) -> np.ndarray:
    """Build a bitmap filter of benchmark n-grams, capped at 16 MB. Saturation only adds false positives."""
    size = min(
        1 << (ngrams.count() * BITS_PER_GRAM // 64).bit_length(), MAX_BITMAP_WORDS
    )
    slots = ngrams.selectExpr(f"shiftright(gram, 32) & {size * 64 - 1} AS slot")
    bitmap_words = (
        slots.groupBy(expr("slot div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(size, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return bitmap


def _build_seed_index(ngrams: DataFrame) -> DataFrame:
    """Add a ``template`` flag to every item n-gram: 1 for template text, otherwise 0."""
    is_template = (count("*") > COMMON_PAIRS).cast("byte")
    return lookup(
        ngrams,
        ngrams.groupBy("gram").agg(is_template.alias("template")),
        "gram",
        "inner",
    )


def _extract_ngrams(
    words: Words, size: int, bitmap: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, position and hash of each n-gram, optionally filtered by ``bitmap``."""
    hashes = rolling_hashes(words.hashes, size).view(np.int64)
    if bitmap is None:
        starts = np.arange(len(hashes))
    else:
        slots = hashes >> 32 & len(bitmap) * 64 - 1
        starts = np.flatnonzero(bitmap[slots >> 6] >> (slots & 63) & 1)
    text_idx = np.searchsorted(words.offsets, starts, "right") - 1
    in_bounds = starts + size <= words.offsets[text_idx + 1]
    return (
        text_idx[in_bounds],
        (starts - words.offsets[text_idx])[in_bounds],
        hashes[starts[in_bounds]],
    )


def _scan_ngrams(
    batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, seed_words: int
) -> Iterator[list]:
    for chunk in iter_chunks(batches, "text"):
        text_idx, positions, ngrams = _extract_ngrams(
            extract_words(chunk["text"]), seed_words, bitmap
        )
        yield [*(chunk[name].take(text_idx) for name in _DOC_KEY), positions, ngrams]


def _bands_from_seeds(
    chunk: pa.RecordBatch,
    words: Words,
    seeds: pa.Table,
    bitmap: np.ndarray,
    seed_words: int,
) -> list:
    """Probe the sorted seeds for distinct (text index, item, item length, diagonal band, template flag) matches."""
    text_idx, positions, ngrams = _extract_ngrams(words, seed_words, bitmap)
    seed_cols = "item", "length", "offset", "template", "gram"
    item_keys, item_lengths, offsets, is_template, seed_ngrams = (
        seeds[name].to_numpy() for name in seed_cols
    )
    first_match = np.searchsorted(seed_ngrams, ngrams)
    match_counts = np.searchsorted(seed_ngrams, ngrams, "right") - first_match
    bands = [np.empty((5, 0), np.int64)]
    for hits in bounded_slices(match_counts, ALIGNMENT_BATCH_SIZE):
        hit_idx, run_offsets = expand_runs(match_counts[hits])
        seed_idx = first_match[hits][hit_idx] + run_offsets
        band = (positions[hits][hit_idx] - offsets[seed_idx]) // item_lengths[seed_idx]
        bands.append(
            np.unique(
                [
                    text_idx[hits][hit_idx],
                    item_keys[seed_idx],
                    item_lengths[seed_idx],
                    band,
                    is_template[seed_idx],
                ],
                axis=1,
            )
        )
    return list(np.unique(np.hstack(bands), axis=1))


def _bands_from_join(chunk: pa.RecordBatch, words: Words) -> list:
    """Flatten the pre-joined ``bands`` column into the format returned by ``_bands_from_seeds``."""
    text_idx, fields = flatten_struct_lists(chunk["bands"])
    return [text_idx, *fields]


def _extract_passages(
    batches: Iterator[pa.RecordBatch], locate: Callable[[pa.RecordBatch, Words], list]
) -> Iterator[list]:
    """Extract one passage per item-width band, with a half-item margin on each side to allow for edits."""
    for chunk in iter_chunks(batches, "text"):
        words = extract_words(chunk["text"])
        text_idx, item_keys, item_lengths, bands, is_template = locate(chunk, words)
        unclipped_starts = bands * item_lengths - item_lengths // 2
        starts = np.maximum(unclipped_starts, 0)
        lengths = (
            np.minimum(
                unclipped_starts + 3 * item_lengths, np.diff(words.offsets)[text_idx]
            )
            - starts
        )
        for rows in bounded_slices(lengths, ALIGNMENT_BATCH_SIZE):
            passage_idx, run_offsets = expand_runs(lengths[rows])
            word_hashes = words.hashes.view(np.int64)[
                (words.offsets[text_idx[rows]] + starts[rows])[passage_idx]
                + run_offsets
            ]
            doc_cols = (
                chunk[name].take(text_idx[rows]) for name in (*_DOC_KEY, "doc_id")
            )
            yield [
                *doc_cols,
                item_keys[rows],
                is_template[rows],
                starts[rows],
                list_column(word_hashes, lengths[rows]),
            ]


def _align_pairs(passages: pa.Array, items: pa.Array) -> list[np.ndarray]:
    """Align pairs bucketed by item length. Each side uses a different pad value, so padding never matches."""

    def pad_sequences(sequences: pa.Array, pad_value: int) -> np.ndarray:
        values, sizes = flatten_lists(sequences)
        matrix = np.full((len(sizes), sizes.max()), pad_value)
        matrix[np.arange(sizes.max()) < sizes[:, None]] = values
        return matrix

    lengths = flatten_lists(items)[1]
    length_buckets = np.frexp(lengths)[1]
    results = np.empty((3, len(items)), np.int64)
    for bucket_rows in (
        np.flatnonzero(length_buckets == bucket) for bucket in np.unique(length_buckets)
    ):
        for rows in (
            bucket_rows[batch]
            for batch in bounded_slices(3 * lengths[bucket_rows], ALIGNMENT_BATCH_SIZE)
        ):
            results[:, rows] = align(
                pad_sequences(items.take(rows), 0),
                pad_sequences(passages.take(rows), 1),
            )
    return [*results, lengths]
