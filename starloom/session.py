"""Spark session configuration, shared scratch storage and concurrent execution of actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starloom.files import ManagedFolder

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide hot keys from skew join detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Lets a task write active and closed dimension versions to their partitions without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A load run compiles several hundred stages, most of which the next run can reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. On a cluster, let spark-submit set ``master``."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, only a local session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: ``out_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/starloom-{uuid.uuid4().hex}"
    )


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table in the shared folder. The table is deleted when Spark exits.

    The table survives executor loss. Unlike a checkpoint, it is columnar and has accurate size statistics,
    so downstream steps can prune columns and Spark can tell whether it is small enough to broadcast.
    """
    folder = _create_scratch_folder(rows.sparkSession)
    try:
        return _materialize(rows, folder)
    finally:
        folder.remove_at_exit()


@contextmanager
def scratch_table(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame like ``materialized``, but delete the table when the ``with`` block exits."""
    folder = _create_scratch_folder(rows.sparkSession)
    try:
        yield _materialize(rows, folder, **options)
    finally:
        folder.remove()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use before an operation that expands its input."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and wait for all. Return their results or raise the first error."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(spark, f"{get_shared_folder(spark)}/starloom-scratch-")


def _materialize(rows: DataFrame, folder: ManagedFolder, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
