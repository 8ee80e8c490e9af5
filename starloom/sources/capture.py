"""Ingestion of each run's full extracts from the operational tables into the landing zone."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from starloom.files import matching_paths
from starloom.functions.clock import instant
from starloom.model import ENTITIES, Entity
from starloom.operators.ordered import sum_before, with_running_aggregates
from starloom.session import run_concurrently, scratch_table
from starloom.sources.landing import RUNS_TABLE, LandingZone


def capture_run(
    spark: SparkSession, namespace: str, landing_dir: str, run_ts: datetime
) -> None:
    """Copy the eight source tables of a catalog namespace into the landing zone as a new run.

    Tables are named after their entities, and columns are mapped by position. The run is registered
    in ``load_runs`` only after every table has landed, so rows from a failed attempt are not part of
    any extract. Retry with a later ``run_ts``.
    """
    landing = LandingZone(spark, landing_dir)
    run_concurrently(
        spark,
        *(
            partial(_capture_entity, landing, namespace, entity, run_ts)
            for entity in ENTITIES
        ),
    )
    run_record = spark.range(1, numPartitions=1).select(instant(run_ts).alias("run_ts"))
    run_record.write.parquet(landing.path_of(RUNS_TABLE), mode="append")


def _capture_entity(
    landing: LandingZone, namespace: str, entity: Entity, run_ts: datetime
) -> None:
    path = landing.path_of(entity.landed_table)
    max_row_id, last_run_ts = None, None
    if matching_paths(landing.spark, path):
        max_row_id, last_run_ts = (
            landing.landed(entity).selectExpr("max(row_id)", "max(run_ts)").first()
        )
    if last_run_ts and last_run_ts >= run_ts:
        raise ValueError(
            f"{entity.landed_table} already holds rows of {last_run_ts}; a new run needs a later clock"
        )

    source = (
        landing.spark.table(f"{namespace}.{entity.name}")
        .toDF(*entity.columns)
        .to(entity.source_schema)
    )
    # The source can change at any time, so read it once and assign row ids from the snapshot.
    with scratch_table(
        source.withColumn("position", monotonically_increasing_id())
    ) as snapshot:
        numbered = with_running_aggregates(
            snapshot, [], ["position"], earlier=sum_before(lit(1))
        )
        metadata_cols = {
            "row_id": col("earlier") + 1 + (max_row_id or 0),
            "run_ts": instant(run_ts),
        }
        extract = numbered.withColumns(metadata_cols).select(
            *entity.landed_schema.names
        )
        extract.write.parquet(path, mode="append", partitionBy="run_ts")
