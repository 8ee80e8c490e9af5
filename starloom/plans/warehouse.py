"""The layers and tables of a warehouse.

::

    <root>/exchange   gzip CSV exports of the extracts being loaded
    <root>/STG        staging: the exports with their schemas applied
    <root>/TMP        temp: a copy of staging used as the merge source
    <root>/TGT        seven dimensions, the sales fact and the month-by-store aggregate
    <root>/AUDIT      each run's constraint violations, rejected sales and fact change counts
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from starloom.files import matching_paths
from starloom.functions.clock import instant
from starloom.model import (
    DIMENSIONS,
    ENTITIES,
    EXACT_TOTALS_SCHEMA,
    FACT_CHANGES,
    FACT_SCHEMA,
    INTEGER,
    MONTH_STORE,
    MONTH_STORE_SCHEMA,
    SALES,
    TARGETS,
    TEXT,
    TIME,
    Entity,
    dimension_schema,
    build_schema,
    source_of,
)
from starloom.operators.dimension_merge import get_version_keys
from starloom.operators.keys import KEYS_PER_RUN
from starloom.session import resolve_output_folder, run_concurrently
from starloom.sources.exchange import Export
from starloom.sources.tables import (
    AppendTable,
    DimensionTable,
    PartitionedTable,
    Table,
    WorkTable,
)

MONTH_STORE_TABLE = "DWH_F_AGG_SLS_PLC_MONTH_T"
EXACT_TOTALS_TABLE = "DWH_F_AGG_SALES_STORE_MONTH_EXACT_T"
FINDINGS_SCHEMA = build_schema(
    run_ts=TIME, problem=TEXT, id=INTEGER, column_name=TEXT, extent=INTEGER
)
REJECTS_SCHEMA = build_schema(run_ts=TIME, row_id=INTEGER, **SALES.columns, reason=TEXT)
CHANGES_SCHEMA = build_schema(run_ts=TIME, **dict.fromkeys(FACT_CHANGES, INTEGER))
# Halves the size of sales tables. Not used for dimensions, because Spark bases broadcast decisions on size in bytes.
SALES_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    # Dictionary encoding only saves space for low-cardinality columns.
    "parquet.enable.dictionary#store_id_sk": "true",
    "parquet.enable.dictionary#quantity": "true",
    "parquet.enable.dictionary#load_date": "true",
    "parquet.enable.dictionary#change_flags": "true",
}


def run_version(run_ts: datetime) -> int:
    """Return the table version that a run writes: its timestamp formatted as an integer."""
    return int(run_ts.strftime("%Y%m%d%H%M%S%f"))


def runs_after(runs: Iterable[datetime], version: int) -> list[datetime]:
    """Return the runs that are newer than the given table version."""
    return [run_ts for run_ts in runs if run_version(run_ts) > version]


class Warehouse:
    """The tables under one root folder. All state is persisted in those tables, so any process can reopen them.

    Attributes:
        exports: Each entity's exchange files.
        staging: Each entity's staging table.
        temp: Each entity's temp table.
        targets: The nine tables of the star schema, by name.
        exact_totals: The aggregate in exact cents, maintained by a separate job that overwrites month partitions.
        findings: Each entity's duplicate ids and text length violations, by run. ``extent`` is the number
            of rows or characters.
        rejects: The sales that each run could not load.
        fact_changes: The number of facts each run inserted, corrected and moved.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root = resolve_output_folder(spark, root)
        self.audit_folder = audit_folder = f"{root}/AUDIT"
        self.exports: dict[Entity, Table] = {}
        self.staging: dict[Entity, Table] = {}
        self.temp: dict[Entity, Table] = {}
        self.findings: dict[Entity, Table] = {}
        for entity in ENTITIES:
            prefix = entity.name.upper()
            schema = entity.staging_schema
            options = SALES_PARQUET_OPTIONS if entity.is_fact else {}
            self.exports[entity] = Export(
                spark,
                f"{root}/exchange/{prefix}_export",
                schema,
                not_null=entity.not_null,
            )
            self.staging[entity] = WorkTable(
                spark, f"{root}/STG/{entity.table_name('STG')}", schema, options=options
            )
            self.temp[entity] = WorkTable(
                spark, f"{root}/TMP/{entity.table_name('TMP')}", schema, options=options
            )
            self.findings[entity] = AppendTable(
                spark, f"{audit_folder}/{prefix}_FINDINGS", FINDINGS_SCHEMA
            )
        self.rejects = AppendTable(
            spark, f"{audit_folder}/SALES_REJECTS", REJECTS_SCHEMA
        )
        self.fact_changes = AppendTable(
            spark, f"{audit_folder}/SALES_CHANGES", CHANGES_SCHEMA
        )

        self.targets: dict[str, Table] = {
            entity.name: DimensionTable(
                spark,
                f"{root}/TGT/{entity.table_name('DWH')}",
                dimension_schema(entity),
            )
            for entity in DIMENSIONS
        }
        fact_path = f"{root}/TGT/{SALES.table_name('DWH')}"
        self.targets[SALES.name] = Table(
            spark, fact_path, FACT_SCHEMA, options=SALES_PARQUET_OPTIONS
        )
        self.targets[MONTH_STORE] = AppendTable(
            spark, f"{root}/TGT/{MONTH_STORE_TABLE}", MONTH_STORE_SCHEMA
        )
        self.exact_totals = PartitionedTable(
            spark, f"{root}/TGT/{EXACT_TOTALS_TABLE}", EXACT_TOTALS_SCHEMA, "month"
        )

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open an existing warehouse for reading. Raises if it is missing, as a mistyped root would read as empty."""
        if not matching_paths(spark, f"{root}/TGT"):
            raise FileNotFoundError(f"there is no warehouse at {root}")
        return cls(spark, root)

    def tables(
        self, entities: Iterable[Entity] = ENTITIES, targets: Iterable[str] = TARGETS
    ) -> list[Table]:
        """Return the staging and temp tables of the given entities, followed by the given target tables."""
        work_tables = [
            layer[entity] for entity in entities for layer in (self.staging, self.temp)
        ]
        return [*work_tables, *(self.targets[target] for target in targets)]

    def create(
        self, entities: Iterable[Entity] = ENTITIES, targets: Iterable[str] = TARGETS
    ) -> None:
        """Create any missing layers and typed tables, leaving existing ones unchanged."""
        run_concurrently(
            self.spark, *(table.create for table in self.tables(entities, targets))
        )

    def register_views(self) -> None:
        """Register the current snapshot of each staging, temp, target and audit table as a same-named temp view."""
        for table in (
            *self.tables(),
            self.exact_totals,
            *self.findings.values(),
            self.rejects,
            self.fact_changes,
        ):
            table.read().createOrReplaceTempView(table.name)

    def superseded_folders(self) -> list[str]:
        """Return the folders that a retention policy may expire; only time travel (``as_of``) reads use them.

        Dimension versions still needed to load a lagging target are excluded.
        """
        latest_versions = [
            versions[-1]
            for table in self.targets.values()
            if (versions := table.versions())
        ]
        low_watermark = min(latest_versions, default=None)
        non_target_tables = [
            *self.exports.values(),
            *self.tables(targets=()),
            self.exact_totals,
        ]
        return [
            *(
                folder
                for table in non_target_tables
                for folder in table.superseded_folders()
            ),
            *(
                folder
                for table in self.targets.values()
                for folder in table.superseded_folders(low_watermark)
            ),
        ]

    def read(self, target: str, as_of: datetime | None = None) -> DataFrame:
        """Read a target's latest complete snapshot, or the one at ``as_of``. Raises if that snapshot has expired."""
        if as_of and self._is_expired(target, as_of):
            raise FileNotFoundError(
                f"{target} as of {as_of} has been expired from {self.root}"
            )
        return self.targets[target].read(run_version(as_of) if as_of else None)

    def tables_of(self, target: str) -> list[Table]:
        """Return the tables that a run writes for a target. The last is its run log, with a version for every run."""
        if target == MONTH_STORE:
            return [self.targets[target]]
        audit_tables = [self.rejects, self.fact_changes] if target == SALES.name else []
        return [self.targets[target], *audit_tables, self.findings[source_of(target)]]

    def logged_versions(self, target: str, up_to: int | None = None) -> list[int]:
        """Return the versions of all runs loaded into a target, including those since overwritten."""
        return self.tables_of(target)[-1].versions(up_to)

    def loaded_version(self, target: str) -> int:
        """Return the version of the latest run committed to a target and all of its audit tables."""
        return min(table.newest_version() for table in self.tables_of(target))

    def skipped_runs(
        self, runs: Sequence[datetime], targets: Iterable[str] = TARGETS
    ) -> list[datetime]:
        """Return the late-arriving runs: those missing from a target that has already loaded a newer run."""
        logs = [set(log) for log in map(self.logged_versions, targets) if log]
        skipped = {
            run
            for log in logs
            for run in runs
            if run_version(run) not in log and run_version(run) < max(log)
        }
        return sorted(skipped)

    def key_floor(self, target: str, run_ts: datetime) -> Column:
        """Return the exclusive lower bound of the surrogate keys that a run adds to a target."""
        return lit(
            len(self.logged_versions(target, run_version(run_ts) - 1)) * KEYS_PER_RUN
        )

    def has_reached(self, target: str, run_ts: datetime) -> bool:
        """Return whether a target has loaded this run or a later one. Runs load in chronological order."""
        return self.loaded_version(target) >= run_version(run_ts)

    def active(self, dimension: Entity, as_of: datetime | None = None) -> DataFrame:
        """Return a dimension's active versions. Partition pruning avoids scanning its history."""
        return self.read(dimension.name, as_of).filter("active_flag")

    def active_keys(
        self, dimension: Entity, as_of: datetime | None = None
    ) -> DataFrame:
        """Return the surrogate key of each member's active version."""
        return get_version_keys(self.active(dimension, as_of), dimension)

    def numbered_versions(self, dimension: Entity) -> DataFrame:
        """Return a dimension with a 1-based ``version_no`` per member. A run adds at most one version per member."""
        version_window = Window.partitionBy("source_id").orderBy("created_ts")
        return self.read(dimension.name).withColumn(
            "version_no", row_number().over(version_window)
        )

    def version_labels(self, dimension: Entity) -> DataFrame:
        """Return the attributes of each surrogate key, aliased for joining to a child dimension or the fact table."""
        return self.numbered_versions(dimension).selectExpr(
            f"id_sk AS {dimension.key_column}",
            f"source_id AS {dimension.id_column}",
            f"version_no AS {dimension.name}_version",
            f"active_flag AS {dimension.name}_active",
            *dimension.texts,
            *dimension.link_keys,
        )

    def _is_expired(self, target: str, as_of: datetime) -> bool:
        table = self.targets[target]
        version = run_version(as_of)
        if table.newest_version() <= version:
            return False
        if source_of(target).is_fact:
            return table.newest_version(version) < max(
                self.logged_versions(target, version), default=-1
            )
        if any(
            folder.endswith("active_flag=true")
            for folder in table.live_folders(version)
        ):
            return False
        # Either no version was active at as_of or the partition has expired. Use the current history to tell which.
        was_open = col("active_flag") | (col("close_date") > instant(as_of))
        return (
            not table.read()
            .filter((col("created_ts") <= instant(as_of)) & was_open)
            .isEmpty()
        )
