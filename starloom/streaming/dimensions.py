"""Streaming jobs that maintain tables from landed dimension rows, regardless of duplicates, order or batching.

Each job resumes from the checkpoint in its ``out_dir`` and returns the resulting table snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    explode,
    lag,
    lead,
    row_number,
    size,
)
from pyspark.sql.types import ArrayType

from starloom.model import CUSTOMER, INTEGER, ORDINAL, PRODUCT, TEXT, TIME, build_schema
from starloom.operators.rows import get_latest_rows
from starloom.session import resolve_output_folder
from starloom.sources.landing import LandingZone
from starloom.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream
from starloom.streaming.state import KeyedTable

CUSTOMER_SCHEMA = build_schema(
    id=INTEGER,
    run_ts=TIME,
    row_id=INTEGER,
    **dict.fromkeys(CUSTOMER.texts, TEXT),
    runs=ArrayType(TIME),
)
PRODUCT_ASSIGNMENT_SCHEMA = build_schema(
    source_id=INTEGER, run_ts=TIME, row_id=INTEGER, subcategory_id=INTEGER
)
HISTORY_SCHEMA = build_schema(
    source_id=INTEGER,
    version_no=ORDINAL,
    subcategory_id=INTEGER,
    start_date=TIME,
    close_date=TIME,
)


def stream_customer_current(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert each customer's latest name and address, and track the runs in which the customer appears.

    All attributes come from the customer's most recent row, including nulls. A customer is active if present
    in the latest run. Rows from unregistered runs are ignored.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/customer_stream"
    customers = KeyedTable(spark, f"{folder}/customers", CUSTOMER_SCHEMA, ["id"])

    def merge_customer_rows(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("runs", explode("runs"))
        return get_latest_rows(
            exploded, ["id"], ["run_ts", "row_id"], runs=collect_set("runs")
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # Reload the runs for each micro-batch, since new ones may be registered while the stream is running.
        registered_rows = batch.filter(LandingZone(spark, source_dir).runs.includes())
        customers.fold(
            batch_id,
            registered_rows.withColumn("runs", array("run_ts")),
            merge_customer_rows,
        )

    landing = LandingZone(spark, source_dir)
    run_stream(
        landing.landed_stream(CUSTOMER, pace.files_per_batch), apply_batch, folder, pace
    )
    return customers.read().select(
        col("id").alias("source_id"),
        *CUSTOMER.texts,
        array_min("runs").alias("first_seen"),
        col("run_ts").alias("last_seen"),
        size("runs").alias("runs_seen"),
        (col("run_ts") == landing.now).alias("active_flag"),
    )


def stream_product_parent_history(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the SCD Type 2 history of each product's subcategory, correcting it for late-arriving rows.

    Subcategory assignments are stored per product and run. Each micro-batch rebuilds the history of only
    the products it contains.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/product_parent_stream"
    assignments = KeyedTable(
        spark,
        f"{folder}/placements",
        PRODUCT_ASSIGNMENT_SCHEMA,
        ["source_id", "run_ts"],
    )
    history = KeyedTable(
        spark, f"{folder}/history", HISTORY_SCHEMA, ["source_id", "version_no"]
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumnRenamed("id", "source_id")
        assignments.fold(
            batch_id, updates, lambda df: get_latest_rows(df, assignments.key)
        )
        product_ids = updates.select("source_id")
        history.rebuild(
            batch_id,
            history.read(batch_id - 1, product_ids),
            _build_subcategory_history(assignments.read(batch_id, product_ids)),
        )

    run_stream(
        LandingZone(spark, source_dir).landed_stream(PRODUCT, pace.files_per_batch),
        apply_batch,
        folder,
        pace,
    )
    return history.read()


def _build_subcategory_history(assignments: DataFrame) -> DataFrame:
    """Build a version for each change in a product's non-null subcategory. Expects one row per product and run."""
    window = Window.partitionBy("source_id").orderBy("run_ts")
    lagged = assignments.filter("subcategory_id IS NOT NULL").withColumn(
        "before", lag("subcategory_id").over(window)
    )
    return lagged.filter("subcategory_id IS DISTINCT FROM before").select(
        "source_id",
        row_number().over(window).alias("version_no"),
        "subcategory_id",
        col("run_ts").alias("start_date"),
        lead("run_ts").over(window).alias("close_date"),
    )
