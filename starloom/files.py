"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

GLOB_CHARACTERS = "*?[]{}"


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def move_folder(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a directory without overwriting. The destination must not exist."""
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"{path} could not be moved to {new_path}")


class ManagedFolder:
    """A new, uniquely named directory. Only these directories are ever deleted, which protects all other data."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = f"{prefix}{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know Spark's default file system."""
        return self._file_system.makeQualified(self._location).toString()

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when Spark exits. Has no effect if it does not exist yet."""
        self._file_system.deleteOnExit(self._location)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
