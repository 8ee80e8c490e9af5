"""Import and export of exchange files: headerless gzip CSV that round-trips values losslessly.

The dialect is standard CSV with quotes escaped by doubling and ``\\N`` as the null marker. Spark's reader
also treats a quoted ``\\N`` as null, so strings consisting of backslashes followed by ``N`` are escaped
with an extra backslash on export and unescaped on import.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error, regexp_replace, when
from pyspark.sql.types import StructField, StructType

from starloom.files import ManagedFolder, matching_paths, move_folder
from starloom.model import MONEY, TEXT, TIME, build_schema
from starloom.sources.tables import WorkTable, writer_with_success_marker

CSV_OPTIONS = {
    "header": "false",
    "encoding": "UTF-8",
    "escape": '"',
    # With the default value, the reader drops a NUL character adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    # An explicit line separator stops the reader from normalizing carriage returns inside quoted strings.
    "lineSep": "\n",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Gzip is not splittable, so keep each file small enough for a single task.
RECORDS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as exchange files to a new folder."""
    text_cols = _text_columns(df.schema)
    escaped = df.withColumns(
        {name: regexp_replace(name, r"\A(\\+N)\z", r"\\$1") for name in text_cols}
    )
    writer = writer_with_success_marker(escaped).options(
        **CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    # The files are read only once, so use the fastest compression level: a third less time for 20% more bytes.
    writer.option("zlib.compress.level", "BEST_SPEED").csv(
        folder, compression="gzip", quoteAll=bool(text_cols)
    )


def replace_export(df: DataFrame, folder: str) -> None:
    """Replace the contents of ``folder`` with an export of ``df`` for external consumers.

    The files are staged and moved into place only once complete. The previous export is archived intact under
    ``<folder>.earlier``.
    """
    spark = df.sparkSession
    staging = ManagedFolder(spark, f"{folder}.incoming-")
    try:
        export_csv(df, staging.path)
        if matching_paths(spark, folder):
            move_folder(spark, folder, f"{folder}.earlier/{uuid.uuid4().hex}")
        move_folder(spark, staging.path, folder)
    finally:
        staging.remove()


def import_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    not_null: Sequence[str] = (),
    by_cast: Sequence[str] = (),
) -> DataFrame:
    """Read all exchange files in a folder, applying the schema by position.

    The read fails on a record with the wrong number of fields, a value that is invalid for its type,
    or a null in a ``not_null`` column. Columns in ``by_cast`` are read as strings and then cast. For
    timestamps and decimals this is faster than the CSV reader's parsing, but it accepts more timestamp formats.
    """
    text_cols = _text_columns(schema)
    read_schema = build_schema(
        **{
            field.name: TEXT if field.name in by_cast else field.dataType
            for field in schema
        }
    )
    raw = (
        spark.read.schema(read_schema)
        .options(**CSV_OPTIONS)
        .csv(folder, mode="FAILFAST", multiLine=bool(text_cols))
    )
    typed = raw.withColumns({name: _cast_or_fail(schema[name]) for name in by_cast})
    unescaped_cols = {
        name: regexp_replace(name, r"\A\\(\\+N)\z", "$1") for name in text_cols
    }
    null_checks = {
        name: coalesce(name, raise_error(f"{name} must not be null"))
        for name in not_null
    }
    return typed.withColumns(unescaped_cols | null_checks)


@dataclass
class Export(WorkTable):
    """A table stored as exchange files. Each export is written to its own folder and replaces the previous one."""

    not_null: Sequence[str] = ()

    def _fill(self, df: DataFrame, folder: ManagedFolder) -> None:
        export_csv(df, folder.path)

    def _load(self, folders: list[str]) -> DataFrame:
        by_cast = [
            field.name for field in self.schema if field.dataType in (TIME, MONEY)
        ]
        return (
            import_csv(self.spark, folders[0], self.schema, self.not_null, by_cast)
            if folders
            else self._empty()
        )


def _cast_or_fail(field: StructField) -> Column:
    raw_value = col(field.name)
    error_message = f"{field.name} must be a {field.dataType.simpleString()}"
    return when(
        raw_value.isNotNull(),
        coalesce(raw_value.try_cast(field.dataType), raise_error(error_message)),
    )


def _text_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == TEXT]
