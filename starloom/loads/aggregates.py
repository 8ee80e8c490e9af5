"""Append and overwrite loads of the month-by-store aggregate. Both sum every extract row with a known store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.clock import instant
from starloom.model import MONTH_STORE, SALES, STORE
from starloom.operators.dimension_merge import get_version_keys
from starloom.operators.fact_merge import month_store_totals
from starloom.operators.joins import lookup
from starloom.plans.load import load_warehouse
from starloom.plans.warehouse import Warehouse, run_version, runs_after
from starloom.sources.landing import LandingZone


def month_store_aggregate_load(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the stores and append each run's sales totals by month and store, in whole currency units.

    The table keeps a snapshot per run, so filter on ``run_ts`` before aggregating.
    """
    return appended_totals(load_warehouse(spark, source_dir, out_dir, [MONTH_STORE]))


def month_store_aggregate_replace(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain exact totals by month and store, with each run overwriting the months it has sales for.

    Unlike the appended aggregate, this table holds one row per month and store after any number of runs.
    """
    landing = LandingZone(spark, source_dir)
    table = Warehouse(spark, out_dir).exact_totals
    for run_ts in runs_after(landing.runs, table.newest_version()):
        stores = landing.extract(STORE, run_ts).selectExpr("id AS store_id").distinct()
        totals = lookup(
            month_store_totals(landing.extract(SALES, run_ts)),
            stores,
            "store_id",
            "inner",
        )
        table.write(totals.withColumn("run_ts", instant(run_ts)), run_version(run_ts))
    return table.read()


def appended_totals(warehouse: Warehouse) -> DataFrame:
    """Return the stored aggregate with each store surrogate key resolved to its source id."""
    totals = lookup(
        warehouse.read(MONTH_STORE),
        get_version_keys(warehouse.read(STORE.name), STORE),
        STORE.key_column,
    )
    return totals.select(
        "id_sk", "run_ts", "month", "store_id", "store_id_sk", "amount", "discount"
    )
