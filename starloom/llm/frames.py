"""DataFrame helpers that let operators pass through arbitrary input columns.

An operator's output columns replace input columns of the same name, as in ``withColumn``. Internal
columns are isolated from the caller's, so no column names are reserved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from starloom.llm.texts import CHUNK_BYTES, iter_chunks

MAX_DOC_ID = (1 << 63) - 1
# Batches are copied off-heap several times when sent to Python, so Spark's 64 MB default is too large for text.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def named(*path: str) -> Column:
    """Reference a column or nested field by its literal name, escaping dots and backticks."""
    return col(".".join("`" + name.replace("`", "``") + "`" for name in path))


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from plan literals. Unlike ``createDataFrame``, this starts no Python worker."""
    rows_array = array(*(struct(*map(lit, row)) for row in rows)).cast(
        f"array<struct<{schema}>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(rows_array))


def assign_fold(num_folds: int) -> Column:
    """Hash ``doc_id`` to a fold that is stable across tables and runs. A null id gives a null fold."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a generator that yields sequences of columns, casting them to ``schema``.

    As a side effect, this lowers the session's Arrow batch byte limit unless it is already set explicitly.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def annotate(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Sequence],
    result_ddl: str,
    keep: Sequence[str] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add columns by applying ``func`` to each chunk of rows, without a shuffle.

    Args:
        df: Input DataFrame.
        input_cols: Columns passed to ``func`` as Arrow arrays. Put the largest first, as it determines chunking.
        func: Returns one array per result column, with one value per row of the chunk.
        result_ddl: DDL schema of the new columns.
        keep: Columns of ``df`` to pass through; defaults to all. Spark cannot prune them afterwards.
        chunk_bytes: Chunk size in bytes. A larger row gets its own chunk.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in result_schema.names
    ]
    input_df = df.select(
        *(
            column.alias(f"_{i}")
            for i, column in enumerate([*input_cols, *map(named, passthrough_cols)])
        )
    )
    num_inputs = len(input_cols)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches, 0, chunk_bytes):
            yield [*chunk.columns[num_inputs:], *func(*chunk.columns[:num_inputs])]

    fields = [
        StructField(field.name, field.dataType)
        for field in input_df.schema.fields[num_inputs:]
    ]
    return map_batches(
        input_df, process_batches, StructType([*fields, *result_schema.fields])
    ).toDF(*passthrough_cols, *result_schema.names)


def has_unique_ids(docs: DataFrame) -> bool:
    """Return whether ``doc_id`` is unique and non-null. Only that column is read."""
    return (
        docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .where("doc_id IS NULL OR count > 1")
        .isEmpty()
    )


def with_doc_keys(docs: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Add the ``doc`` and ``tie`` key columns and pack all input columns except ``text`` into the ``rest`` struct.

    ``doc`` and ``tie`` form a non-null composite key that orders the corpus by ``doc_id`` (nulls last),
    then by a hash of the text. Rows with the same id and text are treated as one document.
    With ``unique_ids``, the hash is unnecessary and ``tie`` is a constant 0, which is cheap to shuffle.
    """
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    tiebreaker = lit(0).cast("long") if unique_ids else xxhash64(isnull(doc_id), text)
    passthrough = struct(
        *(named(name) for name in docs.columns if name.lower() != "text")
    )
    key_cols = [coalesce(doc_id, lit(MAX_DOC_ID)).alias("doc"), tiebreaker.alias("tie")]
    return docs.select(*key_cols, text.alias("text"), passthrough.alias("rest"))


def restore_doc_columns(
    df: DataFrame, columns: Sequence[str], added_cols: Sequence[str] = ()
) -> DataFrame:
    """Reverse ``with_doc_keys`` by selecting the original ``columns``, followed by ``added_cols``."""
    passthrough_cols = [name for name in columns if name.lower() not in added_cols]
    return df.select(
        *(
            named(name) if name.lower() == "text" else named("rest", name)
            for name in passthrough_cols
        ),
        *added_cols,
    )


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
