"""Ingestion jobs for CSV exchange files, raw CSV records, and the staging and temp layers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from starloom.functions.money import sum_or_zero
from starloom.model import CUSTOMER, ENTITIES, SALES, Entity
from starloom.operators.joins import lookup
from starloom.operators.rows import union_all
from starloom.plans.steps import reload_staging_and_temp
from starloom.plans.warehouse import Warehouse
from starloom.session import resolve_output_folder, run_concurrently, scratch_table
from starloom.sources.exchange import import_csv, replace_export
from starloom.sources.landing import LandingZone
from starloom.sources.records import (
    STATUS_OK,
    QUARANTINE_SCHEMA,
    parse_customer_records,
    parse_sales_records,
)
from starloom.sources.tables import Table, publish


def staging_layers_refresh(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload the sixteen staging and temp tables from each run's extracts and return their control totals.

    Totals are computed from the stored tables; an entity's staging and temp totals must match.
    """
    landing = LandingZone(spark, source_dir)
    warehouse = Warehouse(spark, out_dir)
    runs = landing.runs

    def refresh_entity(entity: Entity) -> None:
        for run_ts in runs:
            reload_staging_and_temp(warehouse, entity, landing.extract(entity, run_ts))

    warehouse.create(targets=())
    run_concurrently(spark, *(partial(refresh_entity, entity) for entity in ENTITIES))
    return compute_layer_totals(warehouse)


def sales_csv_export(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the latest sales extract as gzip CSV and read it back, preserving decimal and timestamp precision.

    The files have no header and overwrite the previous export. All extract rows are returned, including
    duplicates. The read fails if a record does not match the schema.
    """
    return _export_and_import(spark, source_dir, out_dir, SALES)


def customer_csv_export(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the latest customer extract as gzip CSV and read it back, preserving special characters.

    Commas, quotes, line breaks and surrounding spaces round-trip, and null stays distinct from any string.
    The files overwrite the previous export. The read fails if a record does not match the schema.
    """
    return _export_and_import(spark, source_dir, out_dir, CUSTOMER)


def sales_csv_staging(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage valid raw sales records and quarantine invalid ones with their rejection reason.

    Returns one row per record with its ``status`` and, if ``ok``, its parsed values. Invalid records are
    rejected individually, whereas ``csv_strict_load_gate`` rejects the entire file.
    """
    records = LandingZone(spark, source_dir).records(SALES)
    return stage_records(Warehouse(spark, out_dir), SALES, parse_sales_records(records))


def customer_csv_staging(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw, backslash-escaped customer records, staging valid ones and quarantining the rest.

    Returns one row per record with its ``status`` and, if ``ok``, its unescaped values. A valid record
    must have an integer id and strings within the declared maximum length.
    """
    records = LandingZone(spark, source_dir).records(CUSTOMER)
    return stage_records(
        Warehouse(spark, out_dir), CUSTOMER, parse_customer_records(records)
    )


def csv_strict_load_gate(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage only the sales files with no invalid records, and return the outcome for each file.

    A corrupt file may also be missing records, so the entire file is rejected and can be resent in full.
    """
    warehouse = Warehouse(spark, out_dir)
    is_invalid = col("status") != STATUS_OK
    with scratch_table(
        parse_sales_records(LandingZone(spark, source_dir).records(SALES)).drop(
            "record_text"
        )
    ) as parsed_records:
        is_accepted = count_if(is_invalid) == 0
        file_stats = parsed_records.groupBy("file_name").agg(
            count("*").alias("record_count"),
            count_if(is_invalid).alias("bad_records"),
            F.min(when(is_invalid, col("record_id"))).alias("first_bad_record_id"),
            is_accepted.alias("accepted"),
            when(is_accepted, sum_or_zero("amount")).alias("staged_amount"),
        )
        outcomes = publish(file_stats, warehouse.audit_folder, "SALES_FILE_OUTCOMES")
        accepted_records = lookup(
            parsed_records, outcomes.filter("accepted"), "file_name", "semi"
        )
        warehouse.staging[SALES].write(
            accepted_records.withColumnRenamed("record_id", "row_id")
        )
    return outcomes


def stage_records(
    warehouse: Warehouse, entity: Entity, parsed_records: DataFrame
) -> DataFrame:
    """Overwrite an entity's staging and quarantine tables with parsed records, and return the records in both."""
    staging = warehouse.staging[entity]
    quarantine = Table(
        warehouse.spark,
        f"{warehouse.audit_folder}/{entity.name.upper()}_QUARANTINE",
        QUARANTINE_SCHEMA,
    )
    is_valid = col("status") == STATUS_OK
    with scratch_table(
        parsed_records.withColumn("record_text", when(~is_valid, col("record_text")))
    ) as records:
        quarantine.write(records.filter(~is_valid).hint("rebalance"))
        staging.write(records.filter(is_valid).withColumnRenamed("record_id", "row_id"))
    staged = staging.read().selectExpr(
        "row_id AS record_id", f"'{STATUS_OK}' AS status", *entity.columns
    )
    return union_all([staged, quarantine.read().select("record_id", "status")])


def compute_layer_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row, distinct id, null and character counts and the total amount for each staging and temp table."""
    tables = [
        (layer[entity], entity)
        for entity in ENTITIES
        for layer in (warehouse.staging, warehouse.temp)
    ]
    table_names = warehouse.spark.range(1).select(
        explode(lit([table.name for table, _ in tables])).alias("table_name")
    )
    is_fact_table = col("table_name").isin(
        [table.name for table, entity in tables if entity.is_fact]
    )
    metrics = union_all(
        [table_names, *(_row_metrics(table, entity) for table, entity in tables)]
    )
    return metrics.groupBy("table_name").agg(
        count("nulls").alias("row_count"),
        count_distinct("id").alias("distinct_ids"),
        zeroifnull(F.sum("nulls")).alias("null_values"),
        zeroifnull(F.sum("chars")).alias("text_chars"),
        when(is_fact_table, sum_or_zero("amount")).alias("amount"),
    )


def _row_metrics(table: Table, entity: Entity) -> DataFrame:
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in entity.columns)
    char_count_expr = " + ".join(
        ["0L", *(f"zeroifnull(length({name}))" for name in entity.texts)]
    )
    amount_columns = ["amount"] if entity.is_fact else []
    metric_exprs = [
        "id",
        f"{null_count_expr} AS nulls",
        f"{char_count_expr} AS chars",
        *amount_columns,
    ]
    return table.read().selectExpr(f"'{table.name}' AS table_name", *metric_exprs)


def _export_and_import(
    spark: SparkSession, source_dir: str, out_dir: str | None, entity: Entity
) -> DataFrame:
    path = f"{resolve_output_folder(spark, out_dir)}/{entity.name.upper()}_export"
    replace_export(
        LandingZone(spark, source_dir).latest(entity).select(*entity.columns), path
    )
    return import_csv(spark, path, entity.source_schema, entity.not_null)
