"""Versioned Parquet tables on any file system that Spark supports.

Plain Parquet has no ``MERGE`` or transactions, so each write creates a new *version* subfolder, which
is committed once Spark writes its ``_SUCCESS`` marker. Readers never see partial writes, a failed
write leaves the table unchanged, and a table can be overwritten with data read from itself.
The table types differ only in which folders are visible to readers. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from starloom.files import (
    GLOB_CHARACTERS,
    ManagedFolder,
    is_file,
    matching_paths,
    move_folder,
)
from starloom.session import resolve_output_folder

SUCCESS_MARKER = "_SUCCESS"


@dataclass
class Table:
    """A typed table in which each write overwrites all rows. ``options`` are passed to the Parquet writer."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    def __post_init__(self) -> None:
        if any(character in self.path for character in GLOB_CHARACTERS):
            raise ValueError(
                f"{self.path} would be read as a pattern; choose a path without {GLOB_CHARACTERS}"
            )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def create(self) -> None:
        """Create an empty table with this schema if it does not exist."""
        self._empty().write.mode("ignore").parquet(f"{self.path}/schema")

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Conform ``df`` to the table schema and write it as ``version``, which defaults to the next number.

        Rewriting the latest version is a no-op, so retries with an explicit version are idempotent.
        """
        latest_version = self.newest_version()
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{self.name} is at version {latest_version} and cannot go back to {version}"
            )
        if version == latest_version:
            return
        folder = ManagedFolder(self.spark, f"{self.path}/version={version}_")
        self._save(df.to(self.schema), folder)
        if not is_file(self.spark, f"{folder.path}/{SUCCESS_MARKER}"):
            raise OSError(
                f"the output committer left no {SUCCESS_MARKER} marker in {folder.path}, so no reader would see it"
            )

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the table as of version ``up_to``, or the latest version by default."""
        return self._load(self.live_folders(up_to))

    def versions(self, up_to: int | None = None) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return [_parse_folder_version(folder) for folder in self._complete(up_to)]

    def newest_version(self, up_to: int | None = None) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max(self.versions(up_to), default=-1)

    def live_folders(self, up_to: int | None = None) -> list[str]:
        """Return the folders that make up the table snapshot. Any Parquet reader can read them."""
        return self._complete(up_to)[-1:]

    def superseded_folders(self, up_to: int | None = None) -> list[str]:
        """Return the folders not needed to read the latest version, or any version from ``up_to`` onward.

        They contain overwritten rows or failed writes, and are left for a retention policy to expire.
        """
        committed = self._complete(up_to)
        latest = self.newest_version(up_to)
        failed = {
            folder
            for folder in self._entries("")
            if _parse_folder_version(folder) <= latest
        }.difference(committed)
        overwritten = set(self._partitions(committed)).difference(
            self.live_folders(up_to)
        )
        return sorted(failed | overwritten)

    def withdraw(self, version: int) -> None:
        """Roll back ``version`` and all later versions, newest first, moving them to the ``withdrawn`` subfolder."""
        for folder in reversed(self._complete()):
            if _parse_folder_version(folder) >= version:
                move_folder(
                    self.spark,
                    folder,
                    f"{self.path}/withdrawn/{folder.rpartition('/')[2]}",
                )

    def _save(self, df: DataFrame, folder: ManagedFolder) -> None:
        if self.partition_by:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            df = df.hint("rebalance", self.partition_by)
        writer_with_success_marker(df).options(**self.options).parquet(
            folder.path, partitionBy=self.partition_by
        )

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._empty()
        reader = self.spark.read.schema(self.schema)
        if not self.partition_by:
            return reader.parquet(*folders)
        return (
            reader.option("basePath", self.path)
            .parquet(*folders)
            .selectExpr(*self.schema.names)
        )

    def _empty(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self.schema
        ]
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def _complete(self, up_to: int | None = None) -> list[str]:
        folders = sorted(
            (marker.rpartition("/")[0] for marker in self._entries(SUCCESS_MARKER)),
            key=_parse_folder_version,
        )
        return [
            folder
            for folder in folders
            if up_to is None or _parse_folder_version(folder) <= up_to
        ]

    def _partitions(self, folders: list[str]) -> list[str]:
        """Return the partition paths in these version folders, oldest first, or ``folders`` if unpartitioned."""
        if not self.partition_by:
            return folders
        version_folders = set(folders)
        paths = self._entries(f"{self.partition_by}=*")
        return sorted(
            (path for path in paths if path.rpartition("/")[0] in version_folders),
            key=_parse_folder_version,
        )

    def _entries(self, pattern: str) -> list[str]:
        return matching_paths(self.spark, f"{self.path}/version=*/{pattern}")


class AppendTable(Table):
    """An append-only table."""

    def live_folders(self, up_to: int | None = None) -> list[str]:
        return self._complete(up_to)

    def folders_after(self, version: int, up_to: int | None = None) -> list[str]:
        return [
            folder
            for folder in self._complete(up_to)
            if _parse_folder_version(folder) > version
        ]

    def read_after(self, version: int, up_to: int | None = None) -> DataFrame:
        """Read the rows appended after ``version``."""
        return self._load(self.folders_after(version, up_to))


class PartitionedTable(Table):
    """A table with dynamic partition overwrite: each write replaces only the partitions present in its data."""

    def live_folders(self, up_to: int | None = None) -> list[str]:
        latest_by_partition = {
            folder.rpartition("/")[2]: folder
            for folder in self._partitions(self._complete(up_to))
        }
        return list(latest_by_partition.values())


@dataclass
class DimensionTable(Table):
    """An SCD Type 2 table in which each write overwrites the active rows and appends closed ones.

    Closed rows are immutable and written only once, so the cost of a load does not grow with the history.
    """

    partition_by: str = field(default="active_flag", init=False)

    def live_folders(self, up_to: int | None = None) -> list[str]:
        committed = self._complete(up_to)
        partitions = self._partitions(committed)
        return [
            folder
            for folder in partitions
            if folder.endswith("=false") or folder.startswith(committed[-1])
        ]

    def _save(self, df: DataFrame, folder: ManagedFolder) -> None:
        writer_with_success_marker(df).options(**self.options).parquet(
            folder.path, partitionBy=self.partition_by
        )


@dataclass
class WorkTable(Table):
    """A truncate-and-load table: each write deletes the folder previously written by this instance."""

    _own_folder: ManagedFolder | None = field(default=None, init=False, repr=False)

    def _save(self, df: DataFrame, folder: ManagedFolder) -> None:
        self._fill(df, folder)
        if self._own_folder:
            self._own_folder.remove()
        self._own_folder = folder

    def _fill(self, df: DataFrame, folder: ManagedFolder) -> None:
        super()._save(df, folder)


def publish(
    df: DataFrame, out_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table ``name`` with a job's result and return the persisted data."""
    spark = df.sparkSession
    table = Table(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/{name}",
        df.schema,
        partition_by,
    )
    table.write(df)
    return table.read()


def read_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read the latest published version of the table ``name``."""
    folders = Table(spark, f"{out_dir}/{name}", StructType()).live_folders()
    if not folders:
        raise FileNotFoundError(f"no table {name} has been published in {out_dir}")
    return spark.read.parquet(*folders)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker even if the cluster configuration disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def _parse_folder_version(folder: str) -> int:
    return int(folder.rpartition("/version=")[2].partition("_")[0])
