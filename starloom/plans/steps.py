"""The individual steps of a load run. Each is idempotent and can be retried after a failure."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.clock import instant
from starloom.functions.compare import compute_checksum
from starloom.model import MONTH_STORE, SALES, STORE, Entity, source_of
from starloom.operators.constraints import (
    find_constraint_violations,
    find_duplicate_id_violations,
)
from starloom.operators.dimension_merge import merge_extract, resolve_parents
from starloom.operators.fact_merge import (
    build_aggregate_rows,
    count_changes,
    expand_null_id_duplicates,
    merge_facts,
    resolve_sales,
    split_merge_candidates,
    find_merge_candidate_ids,
)
from starloom.plans.warehouse import SALES_PARQUET_OPTIONS, Warehouse, run_version
from starloom.session import run_concurrently, scratch_table
from starloom.sources.tables import Table


def stage_extract(warehouse: Warehouse, entity: Entity, extract: DataFrame) -> None:
    """Export an extract as compressed CSV, and reload staging and temp from all exported files."""
    if (
        entity.is_fact
        and extract.rdd.getNumPartitions()
        < warehouse.spark.sparkContext.defaultParallelism
    ):
        # Gzip is not splittable, so a sales extract with few partitions would leave cores idle in every step.
        extract = extract.hint("rebalance")
    export = warehouse.exports[entity]
    export.write(extract)
    reload_staging_and_temp(warehouse, entity, export.read())


def is_staged(warehouse: Warehouse, entity: Entity, extract: DataFrame) -> bool:
    """Return whether staging and temp match the extract's checksum. Each is scanned once, without shuffling rows."""
    layers = warehouse.staging[entity], warehouse.temp[entity]
    if not all(layer.versions() for layer in layers):
        return False
    expected_checksum = compute_checksum(extract, entity.staging_schema.names)
    return all(
        compute_checksum(layer.read(), layer.schema.names) == expected_checksum
        for layer in layers
    )


def reload_staging_and_temp(
    warehouse: Warehouse, entity: Entity, df: DataFrame
) -> None:
    """Overwrite the staging table with ``df``, then overwrite the temp table from staging."""
    staging = warehouse.staging[entity]
    staging.write(df)
    warehouse.temp[entity].write(staging.read())


def load_target(warehouse: Warehouse, target: str, run_ts: datetime) -> None:
    """Load one of the nine targets from its temp table."""
    if target == MONTH_STORE:
        append_month_store_totals(warehouse, run_ts)
    elif target == SALES.name:
        load_facts(warehouse, run_ts)
    else:
        load_dimension(warehouse, source_of(target), run_ts)


def load_dimension(
    warehouse: Warehouse,
    dimension: Entity,
    run_ts: datetime,
    merge: Callable[..., DataFrame] = merge_extract,
) -> None:
    """Merge the temp table into its dimension, and record duplicate ids and text length violations.

    Closed versions and their replacements are committed atomically in a single write.
    """
    extract = warehouse.temp[dimension].read()
    key_offset = warehouse.key_floor(dimension.name, run_ts)
    parent_keys = (
        warehouse.active_keys(dimension.parent, run_ts) if dimension.parent else None
    )
    resolved = resolve_parents(extract, dimension, parent_keys)
    merged = merge(
        warehouse.active(dimension), resolved, dimension, instant(run_ts), key_offset
    )
    violations = find_constraint_violations(extract, dimension)
    _write_outputs(
        warehouse,
        run_ts,
        (warehouse.targets[dimension.name], merged),
        (warehouse.findings[dimension], violations),
    )


def load_facts(warehouse: Warehouse, run_ts: datetime) -> None:
    """Upsert the temp sales into the fact table, and record duplicate ids, rejected sales and change counts.

    Most rows in a full extract are unchanged. Those facts are copied to the new version without a shuffle.
    """
    table = warehouse.targets[SALES.name]
    existing_facts = table.read()
    extract = warehouse.temp[SALES].read()
    active_keys = {
        dimension: warehouse.active_keys(dimension, run_ts) for dimension in SALES.links
    }
    closed_versions = {
        dimension: warehouse.read(dimension.name, run_ts).filter("NOT active_flag")
        for dimension in SALES.links
    }
    with (
        scratch_table(
            find_merge_candidate_ids(existing_facts, extract, closed_versions)
        ) as candidate_ids,
        scratch_table(
            resolve_sales(
                split_merge_candidates(extract, "id", candidate_ids)[0], active_keys
            ),
            **SALES_PARQUET_OPTIONS,
        ) as sales,
    ):
        candidate_facts, unchanged_facts = split_merge_candidates(
            existing_facts, "source_id", candidate_ids
        )
        key_offset = warehouse.key_floor(SALES.name, run_ts)
        merged = merge_facts(
            candidate_facts,
            sales.filter("reason IS NULL"),
            instant(run_ts),
            key_offset,
            unchanged_facts,
        )
        # Each task produces only a few of these rows, so rebalance to avoid small files.
        rejects = expand_null_id_duplicates(sales.filter("reason IS NOT NULL")).hint(
            "rebalance"
        )
        violations = find_duplicate_id_violations(sales).hint("rebalance")
        _write_outputs(
            warehouse,
            run_ts,
            (table, merged),
            (warehouse.rejects, rejects),
            (warehouse.findings[SALES], violations),
        )
    change_counts = count_changes(warehouse.read(SALES.name, run_ts), instant(run_ts))
    _write_outputs(warehouse, run_ts, (warehouse.fact_changes, change_counts))


def append_month_store_totals(warehouse: Warehouse, run_ts: datetime) -> None:
    """Aggregate the temp sales by month and store version, and append the totals to the aggregate table."""
    sales = warehouse.temp[SALES].read()
    store_keys = warehouse.active_keys(STORE, run_ts)
    totals = build_aggregate_rows(
        sales, store_keys, warehouse.key_floor(MONTH_STORE, run_ts)
    )
    _write_outputs(warehouse, run_ts, (warehouse.targets[MONTH_STORE], totals))


def _write_outputs(
    warehouse: Warehouse, run_ts: datetime, *outputs: tuple[Table, DataFrame]
) -> None:
    """Write a step's tables concurrently at the run's version, skipping any that an earlier attempt completed."""
    version = run_version(run_ts)

    def write_if_pending(table: Table, df: DataFrame) -> None:
        if table.newest_version() < version:
            table.write(df.withColumn("run_ts", instant(run_ts)), version)

    run_concurrently(
        warehouse.spark, *(partial(write_if_pending, *output) for output in outputs)
    )
