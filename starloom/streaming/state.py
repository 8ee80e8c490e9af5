"""A primary-key table that supports per-batch upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import StructType

from starloom.files import get_folder_size
from starloom.model import FLAG, INTEGER, build_schema
from starloom.operators.joins import lookup
from starloom.operators.rows import get_latest_rows, union_all
from starloom.sources.tables import AppendTable, Table

# How often to check for compaction, in batches, and the change-log-to-snapshot size ratio that triggers it.
BATCHES_PER_SNAPSHOT, CHANGED_SHARE = 10, 0.25
# Always compact once there are this many change folders to list.
MAX_CHANGE_FOLDERS = 500
# Push down up to MAX_LISTED_KEYS keys as an IN list, and larger key sets as about MAX_RANGES range predicates.
MAX_LISTED_KEYS, MAX_RANGES = 500, 32


class KeyedTable:
    """A merge-on-read table. Batches append to a change log that is periodically compacted into a new snapshot.

    Rows are sorted by key and a batch's keys are pushed down to the scan, so Parquet statistics can be
    used to skip files and pages with no matching keys.

    Each update is based on the table state before that batch, so replaying a batch is idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self.key = list(key)
        self.snapshots = Table(spark, f"{path}/snapshots", schema)
        change_schema = StructType(
            [*schema, *build_schema(batch_id=INTEGER, removed=FLAG)]
        )
        self.changes = AppendTable(spark, f"{path}/changes", change_schema)

    def read(
        self, up_to: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch ``up_to`` (default: latest), optionally filtered to the key prefixes in ``matching``."""
        snapshot_version = self.snapshots.newest_version(up_to)
        dfs = [
            self.snapshots.read(up_to),
            self.changes.read_after(snapshot_version, up_to),
        ]
        if matching is not None and snapshot_version >= 0:
            key_filter = self._scan_filter(matching)
            dfs = [
                lookup(
                    df.filter(key_filter), matching.distinct(), matching.columns, "semi"
                )
                for df in dfs
            ]
        snapshot_df, changes_df = dfs
        return self._applied(
            snapshot_df, get_latest_rows(changes_df, self.key, ["batch_id"])
        )

    def last_batch(self) -> int:
        """Return the ID of the last stored batch, or -1 if there is none."""
        return max(self.snapshots.newest_version(), self.changes.newest_version())

    def upsert(
        self, batch_id: int, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by primary key and delete the keys in ``removed``."""
        change_sets = (
            [(rows, False)]
            if removed is None
            else [(rows, False), (removed.select(*self.key), True)]
        )
        changes_df = union_all(
            df.withColumn("removed", lit(is_removed)) for df, is_removed in change_sets
        )
        if self._snapshot_is_due(batch_id - 1):
            self.snapshots.write(
                self._applied(self.read(batch_id - 1), changes_df).orderBy(*self.key),
                batch_id,
            )
        else:
            versioned_df = changes_df.withColumn(
                "batch_id", lit(batch_id).cast(INTEGER)
            )
            self.changes.write(versioned_df.sortWithinPartitions(*self.key), batch_id)

    def fold(
        self, batch_id: int, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``rows`` with the stored rows for their keys, then upsert. ``merge_fn`` must return one row per key."""
        existing_df = self.read(batch_id - 1, rows.select(*self.key))
        self.upsert(
            batch_id,
            merge_fn(existing_df.unionByName(rows.select(*existing_df.columns))),
        )

    def rebuild(self, batch_id: int, old: DataFrame, new: DataFrame) -> None:
        """Replace the stored rows ``old`` with ``new``, deleting keys that appear only in ``old``."""
        self.upsert(batch_id, new, removed=old.join(new, self.key, "anti"))

    def superseded_folders(self) -> list[str]:
        """List the folders a retention policy can safely expire; even a replay of the last batch does not read them."""
        snapshot_version = self.snapshots.newest_version(self.last_batch() - 1)
        return [
            *self.snapshots.superseded_folders(snapshot_version),
            *self.changes.live_folders(snapshot_version),
        ]

    def _scan_filter(self, matching: DataFrame) -> Column:
        """Build a predicate on the first key column that covers all matching rows, using literals to allow pushdown."""
        key_col = col(self.key[0])
        key_values = [
            row[0]
            for row in matching.select(key_col)
            .dropna()
            .distinct()
            .take(MAX_LISTED_KEYS + 1)
        ]
        if len(key_values) <= MAX_LISTED_KEYS:
            return key_col.isin(key_values)
        bounds = F.min(key_col), F.max(key_col)
        min_key, max_key = matching.agg(*bounds).first()
        if not isinstance(min_key, int):
            return key_col.between(min_key, max_key)
        # Use multiple ranges so a batch of many new IDs and a few corrected old ones does not scan everything in between.
        ranges = (
            matching.groupBy(floor(key_col / ((max_key - min_key) / MAX_RANGES)))
            .agg(*bounds)
            .collect()
        )
        return reduce(
            or_,
            (
                key_col.between(lower, upper)
                for bucket, lower, upper in ranges
                if bucket is not None
            ),
        )

    def _snapshot_is_due(self, up_to: int) -> bool:
        snapshot_folders = self.snapshots.live_folders(up_to)
        change_folders = self.changes.folders_after(
            self.snapshots.newest_version(up_to), up_to
        )
        if not snapshot_folders or len(change_folders) >= MAX_CHANGE_FOLDERS:
            return True
        if (len(change_folders) + 1) % BATCHES_PER_SNAPSHOT:
            return False
        spark = self.snapshots.spark
        return sum(
            get_folder_size(spark, folder) for folder in change_folders
        ) >= CHANGED_SHARE * get_folder_size(spark, snapshot_folders[0])

    def _applied(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        dfs = (
            rows.join(changes_df, self.key, "anti"),
            changes_df.filter("NOT removed"),
        )
        return union_all(df.selectExpr(*self.snapshots.schema.names) for df in dfs)
