"""Warehouse load that creates inferred members for late-arriving stores and products, so no sale is rejected."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.model import (
    CUSTOMER,
    PRODUCT,
    SALES,
    STORE,
    TIME,
    VALIDITY_FIELDS,
    Entity,
    build_schema,
)
from starloom.operators.dimension_merge import merge_with_placeholders, get_version_keys
from starloom.operators.joins import lookup
from starloom.operators.rows import union_by_entity, get_latest_rows
from starloom.plans import steps
from starloom.plans.load import load_run
from starloom.plans.warehouse import Warehouse, runs_after
from starloom.session import resolve_output_folder, run_concurrently, scratch_table
from starloom.sources.landing import LandingZone

INFERRED_DIMENSIONS = (STORE, PRODUCT)
INFERRED_MEMBER_FIELDS = {"inferred_ts": TIME, "filled_ts": TIME}


def sales_inferred_members(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all sales, creating placeholder versions for missing stores and products and filling them on arrival.

    Returns one row per store and product version, with the runs that inferred and filled it and the number of
    facts that reference it. A filled placeholder keeps its surrogate key. Writes to a separate warehouse.
    """
    landing = LandingZone(spark, source_dir)
    warehouse = build_inferred_member_warehouse(
        spark, resolve_output_folder(spark, out_dir)
    )
    for run_ts in runs_after(landing.runs, warehouse.loaded_version(SALES.name)):
        _load_run(warehouse, landing, run_ts)
    return union_by_entity(
        INFERRED_DIMENSIONS, partial(_versions_with_facts, warehouse)
    )


def build_inferred_member_warehouse(spark: SparkSession, out_dir: str) -> Warehouse:
    """Build a warehouse whose store and product schemas include the inferred member columns."""
    warehouse = Warehouse(spark, f"{out_dir}/inferred_members")
    for table in (
        warehouse.targets[dimension.name] for dimension in INFERRED_DIMENSIONS
    ):
        table.schema = StructType(
            [*table.schema, *build_schema(**INFERRED_MEMBER_FIELDS)]
        )
    return warehouse


def _load_run(warehouse: Warehouse, landing: LandingZone, run_ts: datetime) -> None:
    """Load one run, staging sales before the store and product merges so that missing members can be inferred."""
    load_other_dimensions = partial(
        load_run,
        warehouse,
        landing,
        run_ts,
        [CUSTOMER.name, *(d.parent.name for d in INFERRED_DIMENSIONS)],
    )
    staging_tasks = (
        partial(steps.stage_extract, warehouse, e, landing.extract(e, run_ts))
        for e in (*INFERRED_DIMENSIONS, SALES)
    )
    run_concurrently(warehouse.spark, load_other_dimensions, *staging_tasks)

    def load_with_placeholders(dimension: Entity, referenced_ids: DataFrame) -> None:
        merge = partial(
            merge_with_placeholders, named=referenced_ids.select(dimension.id_column)
        )
        steps.load_dimension(warehouse, dimension, run_ts, merge)

    sales = (
        warehouse.temp[SALES]
        .read()
        .select(
            "id", "row_id", *(dimension.id_column for dimension in INFERRED_DIMENSIONS)
        )
    )
    with scratch_table(
        get_latest_rows(sales, ["id"])
        .union(sales.filter("id IS NULL"))
        .drop("id", "row_id")
    ) as referenced_ids:
        run_concurrently(
            warehouse.spark,
            *(
                partial(load_with_placeholders, dimension, referenced_ids)
                for dimension in INFERRED_DIMENSIONS
            ),
        )
    steps.load_facts(warehouse, run_ts)


def _versions_with_facts(warehouse: Warehouse, dimension: Entity) -> DataFrame:
    parent = dimension.parent
    versions = warehouse.numbered_versions(dimension)
    fact_counts = (
        warehouse.read(SALES.name)
        .groupBy(dimension.key_column)
        .count()
        .toDF("id_sk", "fact_rows")
    )
    with_parents = lookup(
        versions,
        get_version_keys(warehouse.read(parent.name), parent),
        parent.key_column,
    )
    return with_parents.join(fact_counts, "id_sk", "left").selectExpr(
        "id_sk",
        "source_id",
        "version_no",
        f"{dimension.name}_desc AS description",
        f"{parent.id_column} AS parent_id",
        *VALIDITY_FIELDS,
        *INFERRED_MEMBER_FIELDS,
        "zeroifnull(fact_rows) AS fact_rows",
    )
