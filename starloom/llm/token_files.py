"""Flat token files for model training: concatenated token ids, a separator after each document, and no index.

Document lengths are recovered by scanning for separators. Files are split into fixed-size blocks that
tasks scan independently. A prefix scan over one summary row per block then gives each block the number
of preceding documents and the start offset of the document that spans into it.

Tasks open files with ``pyarrow.fs``, so any URI that it supports and all executors can access will work.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, lit, size

from starloom.llm.bpe import BLOCK_BYTES, encode_texts, valid_text
from starloom.llm.frames import map_batches
from starloom.llm.texts import Texts, iter_chunks
from starloom.llm.vocabulary import Vocabulary
from starloom.session import materialized, get_shuffle_partitions

BLOCK_TOKENS = 1 << 22


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List ``file`` and ``n_bytes`` for every file in a directory or matching a glob, without reading contents."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("path AS file", "length AS n_bytes")
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document with ``file``, ``doc_no``, ``start``, ``n_tokens`` and ``terminated``.

    Documents are numbered from 0 in each file, ``start`` is a token offset, and ``n_tokens`` excludes the
    separator. Consecutive separators delimit an empty document. Tokens after a file's last separator form
    a document that is not ``terminated``, and a trailing partial token is ignored. Empty files and input
    rows with nulls produce no documents. A file listed more than once is scanned once.

    Args:
        files: Rows with ``file`` and ``n_bytes``.
        separator: Token id that ends a document.
        dtype: NumPy dtype of the token ids in the files.
        block_tokens: Number of tokens a task reads into memory at a time.
    """
    itemsize = np.dtype(dtype).itemsize

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for file, total, offset in zip(*batch.to_pydict().values()):
                file_system, path = _resolve_arrow_path(file)
                with file_system.open_input_file(path) as source:
                    ids = np.frombuffer(
                        source.read_at(
                            min(block_tokens, total - offset) * itemsize,
                            offset * itemsize,
                        ),
                        dtype,
                    )
                ends = offset + np.flatnonzero(ids == separator)
                is_unterminated = offset + len(ids) == total and ids[-1] != separator
                yield [
                    [file],
                    [total],
                    [offset],
                    [np.append(ends, total) if is_unterminated else ends],
                ]

    file_sizes = (
        files.selectExpr("file", f"n_bytes div {itemsize} AS total")
        .filter("file IS NOT NULL AND total > 0")
        .distinct()
    )
    blocks = file_sizes.selectExpr(
        "*", f"explode(sequence(0L, total - 1, {block_tokens}L)) AS first"
    )
    blocks = blocks.repartition(
        get_shuffle_partitions(files.sparkSession), "file", "first"
    )
    doc_ends = map_batches(
        blocks, scan_blocks, "file string, total long, first long, ends array<long>"
    )
    doc_ends = materialized(doc_ends.filter("size(ends) > 0"))

    # The window processes only one small row per block: about 130,000 rows for a 1 TB file.
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = doc_ends.select(
        "file",
        "first",
        coalesce(F.sum(size("ends")).over(preceding_blocks), lit(0)).alias(
            "docs_before"
        ),
        coalesce(F.max(array_max("ends")).over(preceding_blocks), lit(-1)).alias(
            "end_before"
        ),
    )
    exploded = doc_ends.join(block_offsets, ["file", "first"]).selectExpr(
        "*", "posexplode(ends) AS (place, end)"
    )
    start_expr = "if(place = 0, end_before, ends[place - 1]) + 1"
    return exploded.selectExpr(
        "file",
        "docs_before + place AS doc_no",
        f"{start_expr} AS start",
        f"end - ({start_expr}) AS n_tokens",
        "end < total AS terminated",
    )


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    separator: int,
    folder: str,
    dtype: str = "<u2",
) -> DataFrame:
    """Tokenise ``text`` into flat files, one per task, and return each row's ``doc_id``, ``file`` and ``doc_no``.

    Null text becomes an empty document. Special-token strings are encoded as ordinary text, so they cannot
    be mistaken for the separator. Each task attempt writes its own file. Only the files listed in the result
    are complete; any others in the folder are orphans from a lost executor.
    """
    if max(len(vocabulary.tokens) - 1, separator) > np.iinfo(dtype).max:
        raise ValueError(f"the ids do not fit {dtype}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        file = f"{folder}/tokens-{uuid.uuid4().hex}.bin"
        docs_written = 0
        file_system, path = _resolve_arrow_path(file)
        file_system.create_dir(path.rpartition("/")[0])
        with file_system.open_output_stream(path) as sink:
            for chunk in iter_chunks(batches, "text", BLOCK_BYTES):
                ids, counts = encode_texts(
                    Texts.of(chunk["text"]), vocabulary, specials=False
                )
                sink.write(
                    np.insert(ids, np.cumsum(counts), separator).astype(dtype).tobytes()
                )
                yield [
                    chunk["doc_id"],
                    [file] * len(chunk),
                    docs_written + np.arange(len(chunk)),
                ]
                docs_written += len(chunk)

    texts = docs.select(col("doc_id").cast("long"), valid_text().alias("text"))
    return materialized(
        map_batches(texts, write_partition, "doc_id long, file string, doc_no long")
    )


def _resolve_arrow_path(file: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path, handling Spark's unescaped ``file:`` URIs, which Arrow would misparse."""
    return FileSystem.from_uri(
        "/" + file.removeprefix("file:").lstrip("/")
        if file.startswith("file:")
        else file
    )
