"""Landing zone readers for each run's full extracts, raw CSV records and legacy dimension tables."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starloom.files import is_file
from starloom.functions.clock import instant
from starloom.functions.runs import RunTimeline
from starloom.model import (
    INTEGER,
    SALES,
    TEXT,
    TIME,
    Entity,
    build_schema,
    version_schema,
)
from starloom.operators.joins import find_missing_keys
from starloom.operators.rows import get_latest_rows
from starloom.session import materialized

RUNS_TABLE = "load_runs"
RECORDS_TABLE = "export_records"
RUNS_SCHEMA = build_schema(run_ts=TIME)
RECORDS_SCHEMA = build_schema(
    record_id=INTEGER, source_table=TEXT, file_name=TEXT, record_text=TEXT
)

# By default a file stream ignores files over a week older than the newest, which could drop late-arriving data.
MAX_FILE_AGE = "36500d"


class LandingZone:
    """Typed access to the input tables, each a Parquet file or folder named ``<table>.parquet``.

    An entity's *extract* for a run consists of its rows with that ``run_ts``, which may be a partition
    column. Rows whose ``run_ts`` is not registered in ``load_runs`` are not part of any extract. If an
    extract contains duplicate ids, deduplication keeps the row with the highest ``row_id``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def runs(self) -> RunTimeline:
        """The registered load runs. Using their timestamps as literals lets scans prune data from other runs."""
        return RunTimeline(row.run_ts for row in self.run_table().collect())

    @property
    def now(self) -> Column:
        """The latest run's timestamp, which reports use as the current time."""
        return instant(self.runs.latest)

    def run_table(self) -> DataFrame:
        """Read the control table, which has one ``run_ts`` per run."""
        return self._read(RUNS_TABLE, RUNS_SCHEMA)

    def landed(self, entity: Entity) -> DataFrame:
        """Read all landed rows, including those from unregistered runs."""
        return self._read(entity.landed_table, entity.landed_schema)

    def extract(self, entity: Entity, run_ts: datetime | None) -> DataFrame:
        """Return one run's extract, including duplicates."""
        return self.landed(entity).filter(col("run_ts") == instant(run_ts))

    def extracts(self, entity: Entity) -> DataFrame:
        """Return the extracts of all registered runs, including duplicates."""
        return self.landed(entity).filter(self.runs.includes())

    def latest(self, entity: Entity) -> DataFrame:
        """Return the latest run's extract, including duplicates."""
        return self.extract(entity, self.runs.latest)

    def current(self, entity: Entity) -> DataFrame:
        """Return the current source snapshot: the latest extract deduplicated by id, excluding null ids."""
        return get_latest_rows(self.latest(entity), ["id"]).selectExpr(*entity.columns)

    def members(self, dimension: Entity) -> DataFrame:
        """Return a dimension's current rows, with ``id`` renamed to the foreign key name used by other tables."""
        return self.current(dimension).withColumnRenamed("id", dimension.id_column)

    def member_ids(self, dimension: Entity) -> DataFrame:
        """Return the distinct ids in a dimension's latest extract, with the column named as in ``members``."""
        return (
            self.latest(dimension).selectExpr(f"id AS {dimension.id_column}").distinct()
        )

    def member_ids_by_run(self, dimension: Entity) -> DataFrame:
        """Return the distinct (``run_ts``, id) pairs across a dimension's extracts."""
        return (
            self.extracts(dimension)
            .selectExpr("run_ts", f"id AS {dimension.id_column}")
            .distinct()
        )

    def missing_ids_by_run(self, dimension: Entity) -> DataFrame:
        """Return the (``run_ts``, id) pairs referenced by sales but missing from that run's dimension extract."""
        return materialized(
            find_missing_keys(self.extracts(SALES), self.member_ids_by_run(dimension))
        )

    def standing(self, dimension: Entity) -> DataFrame:
        """Read a versioned dimension from a legacy system. It may contain invalid data."""
        return self._read(f"dwh_{dimension.name}", version_schema(dimension))

    def records(self, entity: Entity) -> DataFrame:
        """Return an entity's raw CSV records pending in the exchange folder."""
        return _filter_entity_records(entity, self._read(RECORDS_TABLE, RECORDS_SCHEMA))

    def landed_stream(self, entity: Entity, files_per_batch: int) -> DataFrame:
        """Read the same rows as ``landed`` as a file stream."""
        return self._stream(entity.landed_table, entity.landed_schema, files_per_batch)

    def records_stream(self, entity: Entity, files_per_batch: int) -> DataFrame:
        """Read the same rows as ``records`` as a file stream."""
        return _filter_entity_records(
            entity, self._stream(RECORDS_TABLE, RECORDS_SCHEMA, files_per_batch)
        )

    def path_of(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self.path_of(table))
        # Spark moves partition columns to the end, so restore the schema's column order.
        return df if df.columns == schema.names else df.select(*schema.names)

    def _stream(
        self, table: str, schema: StructType, files_per_batch: int
    ) -> DataFrame:
        path = self.path_of(table)
        if is_file(self.spark, path):
            # The file stream source rejects a path to a single file, but accepts a glob that matches it.
            path = f"{self.folder}/{{{table}.parquet}}"
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
        )
        return reader.schema(schema).parquet(path)


def _filter_entity_records(entity: Entity, records: DataFrame) -> DataFrame:
    return records.filter(col("source_table") == entity.name.upper()).drop(
        "source_table"
    )
