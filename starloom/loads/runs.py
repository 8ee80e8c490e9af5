"""Full warehouse load, SQL catalog publishing, and restart, rerun and backfill simulations."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from starloom.functions.compare import hash_columns
from starloom.functions.money import sum_or_zero
from starloom.loads.aggregates import appended_totals
from starloom.loads.dimensions import get_dimension_versions
from starloom.loads.facts import facts_by_source_ids
from starloom.model import DIMENSIONS, MONTH_STORE, PRODUCT, SALES, TARGETS, source_of
from starloom.operators.rows import multiset_diff_counts, union_all
from starloom.plans.catalog import list_layer_tables, publish_layers
from starloom.plans.gates import LoadStopped, stop_before
from starloom.plans.load import (
    load_run,
    load_runs,
    load_warehouse,
    roll_back_for_late_runs,
)
from starloom.plans.warehouse import Warehouse
from starloom.session import materialized, resolve_output_folder, run_concurrently
from starloom.sources.landing import LandingZone
from starloom.sources.tables import Table

log = logging.getLogger(__name__)

RERUN_DELAY = timedelta(hours=1)


def warehouse_full_load(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each run's eight extracts into the star schema via CSV export, staging and temp.

    Returns row counts per run and target. Later calls with the same ``out_dir`` are incremental
    and skip anything already loaded.
    """
    return summarize_loads(
        load_warehouse(spark, source_dir, out_dir), LandingZone(spark, source_dir)
    )


def warehouse_restart_after_stop(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate recovery: interrupt the latest run twice, resume from the stored tables, and return control totals.

    The first interruption is after products are staged but before their versions are written; the second
    is between the sales merge and the aggregate. The totals match those of an uninterrupted load.
    """
    landing = LandingZone(spark, source_dir)
    output_root = resolve_output_folder(spark, out_dir)
    for target in (PRODUCT.name, MONTH_STORE):
        try:
            load_warehouse(
                spark,
                source_dir,
                output_root,
                gates=[stop_before(target, landing.runs.latest)],
            )
        except LoadStopped as exc:
            log.info("%s; restarting", exc)
    return compute_control_totals(
        load_warehouse(spark, source_dir, output_root), landing.now
    )


def warehouse_repeated_run(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload the latest extracts with a run timestamp one hour later, and count the changes to each target.

    No rows are updated or deleted, but sales without an id and the aggregate rows are appended again.
    These duplicates remain in the warehouse, so run this on a copy.
    """
    landing = LandingZone(spark, source_dir)
    warehouse = load_warehouse(spark, source_dir, out_dir)
    latest_run_ts = landing.runs.latest
    if latest_run_ts:
        load_run(
            warehouse, landing, latest_run_ts + RERUN_DELAY, extract_ts=latest_run_ts
        )
    return _union_targets(
        lambda target: _compare_by_key(
            warehouse.read(target, latest_run_ts), warehouse.read(target)
        )
    )


def warehouse_catalog_publish(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all runs, publishing the layers as the SQL namespaces STG, TMP and TGT after each one.

    Returns one row of control totals per table, queried with SQL through the published names.
    """
    warehouse = Warehouse(spark, out_dir)
    landing = LandingZone(spark, source_dir)
    publish_layers(warehouse)
    load_runs(warehouse, landing, landing.runs.clocks, after_run=publish_layers)
    return spark.sql(
        " UNION ALL ".join(
            _table_totals_sql(*layer_table)
            for layer_table in list_layer_tables(warehouse)
        )
    )


def warehouse_late_run_backfill(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a late-arriving run: skip the second-to-last run, backfill it, and count the resulting changes.

    Returns one row per target. Rows are compared without surrogate keys, so a changed row counts as both
    removed and added. After the backfill, the warehouse matches an in-order load of all runs.
    """
    warehouse = Warehouse(spark, out_dir)
    landing = LandingZone(spark, source_dir)
    runs = landing.runs.clocks
    load_runs(warehouse, landing, runs[:-2] + runs[-1:])
    snapshots = run_concurrently(
        spark,
        *(
            partial(materialized, _with_natural_keys(warehouse, target))
            for target in TARGETS
        ),
    )
    before = dict(zip(TARGETS, snapshots, strict=True))
    roll_back_for_late_runs(warehouse, landing)
    load_runs(warehouse, landing, runs)
    return _union_targets(
        lambda target: multiset_diff_counts(
            before[target], _with_natural_keys(warehouse, target)
        )
    )


def summarize_loads(warehouse: Warehouse, landing: LandingZone) -> DataFrame:
    """Return the extracted, inserted, total and active row counts for each target after each run.

    Each stored row records the runs that inserted and closed it, so one scan per table covers all runs.
    """
    run_targets = landing.run_table().select(
        "run_ts", explode(lit(list(TARGETS))).alias("target")
    )
    extracted = _union_targets(
        lambda target: landing.extracts(source_of(target)).selectExpr(
            "run_ts", "1 AS extracted"
        )
    )
    events = _union_targets(lambda target: _row_events(warehouse.read(target), target))
    counts = (
        union_all([run_targets, extracted, events])
        .groupBy("run_ts", "target")
        .agg(*(count(name).alias(name) for name in ("extracted", "inserted", "closed")))
    )
    cumulative_window = Window.partitionBy("target").orderBy("run_ts")
    is_dimension = col("target").isin([dimension.name for dimension in DIMENSIONS])
    return counts.select(
        "run_ts",
        "target",
        col("extracted").alias("extract_rows"),
        col("inserted").alias("inserted_rows"),
        F.sum("inserted").over(cumulative_window).alias("total_rows"),
        when(
            is_dimension, F.sum(col("inserted") - col("closed")).over(cumulative_window)
        ).alias("active_rows"),
    )


def compute_control_totals(warehouse: Warehouse, last_run_ts: Column) -> DataFrame:
    """Return each target's row count, plus its total amount (facts) or active and newly closed counts (dimensions)."""

    def compute_target_totals(target: str) -> DataFrame:
        version_counts = [
            count_if("active_flag").alias("active_rows"),
            count_if(col("close_date") == last_run_ts).alias("closed_last_run"),
        ]
        measures = (
            [sum_or_zero("amount").alias("amount")]
            if source_of(target).is_fact
            else version_counts
        )
        return warehouse.read(target).agg(count("*").alias("total_rows"), *measures)

    return _union_targets(compute_target_totals)


def _union_targets(build_df: Callable[[str], DataFrame]) -> DataFrame:
    return union_all(
        build_df(target).selectExpr(f"'{target}' AS target", "*") for target in TARGETS
    )


def _table_totals_sql(layer: str, table: Table) -> str:
    columns = table.schema.names
    view = f"{layer}.{table.name}"
    distinct_ids = next(
        (
            _distinct_count_sql(view, name)
            for name in ("id", "source_id")
            if name in columns
        ),
        "NULL",
    )
    return f"""
        SELECT '{layer}' AS layer, '{table.name}' AS table_name, count(*) AS row_count, {distinct_ids} AS distinct_ids,
            {"count_if(active_flag)" if "active_flag" in columns else "NULL"} AS active_rows,
            CAST({"zeroifnull(sum(amount))" if "amount" in columns else "NULL"} AS decimal(38, 2)) AS amount
        FROM {view}
    """


def _distinct_count_sql(view: str, column: str) -> str:
    """Build an exact distinct count subquery for an integer column, using 64-bit bitmaps to reduce shuffle size."""
    bitmaps_sql = f"SELECT bit_or(shiftleft(1L, int({column} & 63))) AS bits FROM {view} GROUP BY shiftright({column}, 6)"
    return f"(SELECT zeroifnull(sum(bit_count(bits))) FROM ({bitmaps_sql}))"


def _with_natural_keys(warehouse: Warehouse, target: str) -> DataFrame:
    """Read a target with its surrogate keys replaced by natural keys."""
    view_builders = {SALES.name: facts_by_source_ids, MONTH_STORE: appended_totals}
    df = (
        view_builders[target](warehouse)
        if target in view_builders
        else get_dimension_versions(warehouse, source_of(target))
    )
    return df.drop(*(name for name in df.columns if name.endswith("_sk")))


def _row_events(target_df: DataFrame, target: str) -> DataFrame:
    if source_of(target).is_fact:
        return target_df.selectExpr(
            "load_date AS run_ts" if target == SALES.name else "run_ts", "1 AS inserted"
        )
    events = target_df.selectExpr(
        "stack(2, created_ts, 1, NULL, close_date, NULL, 1) AS (run_ts, inserted, closed)"
    )
    return events.filter("run_ts IS NOT NULL")


def _compare_by_key(before: DataFrame, after: DataFrame) -> DataFrame:
    row_hash = hash_columns(before.columns)
    old_hashes = before.select("id_sk", row_hash.alias("old"))
    new_hashes = after.select("id_sk", row_hash.alias("new"))
    return old_hashes.join(new_hashes, "id_sk", "full").selectExpr(
        "count(old) AS rows_before",
        "count_if(old IS NULL) AS inserted_rows",
        "count_if(old <> new) AS changed_rows",
        "count_if(new IS NULL) AS removed_rows",
    )
