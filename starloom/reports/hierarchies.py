"""Flattened store and product hierarchies, and a denormalized sales table that includes both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starloom.functions.clock import month_label
from starloom.model import (
    COUNTRY,
    CUSTOMER,
    MONEY_TOTAL,
    PRODUCT,
    REGION,
    SALES,
    STORE,
    Entity,
)
from starloom.operators.joins import lookup, lookup_optional
from starloom.plans.load import load_warehouse
from starloom.plans.warehouse import Warehouse
from starloom.sources.landing import LandingZone
from starloom.sources.tables import publish


def store_hierarchy_history(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the stores and publish one row per store version, with its region and country versions.

    The published table also includes the store's surrogate key, so a single join resolves the hierarchy for
    any current or historical fact. Missing levels are null, and ``path_active`` indicates whether all three
    versions are current.
    """
    warehouse = load_warehouse(spark, source_dir, out_dir, [STORE.name])
    return publish(store_paths(warehouse), warehouse.root, "store_hierarchy").drop(
        STORE.key_column
    )


def product_hierarchy_flat(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one row per current product with its subcategory and category, where known.

    No product is dropped: if a parent is null or unknown, that level and its ancestors are null and
    ``complete`` is false.
    """
    products = current_paths(LandingZone(spark, source_dir), PRODUCT).selectExpr(
        "product_id",
        "product_desc",
        "subcategory_id",
        "subcategory_desc",
        "category_id",
        "category_desc",
        "category_id IS NOT NULL AS complete",
    )
    return publish(products, out_dir, "product_hierarchy")


def sales_wide_table(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized table of current sales for known stores and products, partitioned by month.

    Returns one row per sale, for tools that cannot join. Columns are null for an unknown customer or an
    unknown ancestor of the store or product. ``net_amount`` is the amount minus the discount.
    """
    landing = LandingZone(spark, source_dir)
    # Join the growing dimensions first so that as few description columns as possible are shuffled.
    sales = _join_known_members(
        landing.current(SALES), landing.members(CUSTOMER), CUSTOMER
    )
    for dimension in (PRODUCT, STORE):
        sales = lookup(
            sales, current_paths(landing, dimension), dimension.id_column, "inner"
        )
    wide_sales = sales.select(
        "id",
        month_label("transaction_time").alias("month"),
        "transaction_time",
        *(
            f"{level}_desc"
            for level in (
                "store",
                "region",
                "country",
                "product",
                "subcategory",
                "category",
            )
        ),
        "customer_id",
        "customer_last_name",
        "customer_address",
        "quantity",
        "amount",
        "discount",
        expr("amount - zeroifnull(discount)").cast(MONEY_TOTAL).alias("net_amount"),
    )
    return publish(wide_sales, out_dir, "sales_wide", partition_by="month")


def current_paths(landing: LandingZone, dimension: Entity) -> DataFrame:
    """Return a dimension's current members with each ancestor's id and text, null from an unknown level upward."""
    members = landing.members(dimension)
    parent = dimension.parent
    return (
        _join_known_members(members, current_paths(landing, parent), parent)
        if parent
        else members
    )


def store_paths(warehouse: Warehouse) -> DataFrame:
    """Return each store version with its surrogate key and the region and country versions it references."""
    paths = warehouse.version_labels(STORE)
    for level in (REGION, COUNTRY):
        paths = lookup(paths, warehouse.version_labels(level), level.key_column)
    labels = [
        f"{level.name}_{suffix}"
        for level in (STORE, REGION, COUNTRY)
        for suffix in ("id", "version", "desc")
    ]
    all_active = (
        "(store_active AND region_active AND country_active) IS TRUE AS path_active"
    )
    return paths.selectExpr(STORE.key_column, *labels, all_active)


def _join_known_members(
    df: DataFrame, members: DataFrame, dimension: Entity
) -> DataFrame:
    """Left join each row to its dimension member, setting unmatched ids to null."""
    join_key = dimension.id_column
    join_fn = lookup_optional if dimension is CUSTOMER else lookup
    joined = join_fn(df, members.withColumn("_known_id", col(join_key)), join_key)
    return joined.drop(join_key).withColumnRenamed("_known_id", join_key)
