"""Jobs that load one dimension and its ancestors in the hierarchy across all runs.

Each job returns the stored versions. ``version_no`` numbers a member's versions from 1, and child rows
include the parent's surrogate key, source id and version number. The merge rules are
in ``starloom.operators.dimension_merge``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.model import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    PRODUCT,
    REGION,
    STORE,
    SUBCATEGORY,
    VALIDITY_FIELDS,
    Entity,
)
from starloom.operators.joins import lookup
from starloom.plans.load import load_warehouse
from starloom.plans.warehouse import Warehouse


def country_dimension_load(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load countries: insert new members, overwrite changed names, and expire deleted members."""
    return _load(spark, source_dir, out_dir, COUNTRY)


def region_dimension_load(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load regions: SCD Type 1 for renames, Type 2 when the country's version changes."""
    return _load(spark, source_dir, out_dir, REGION)


def store_dimension_load(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load stores: SCD Type 1 for renames, Type 2 when the store or its region changes parent."""
    return _load(spark, source_dir, out_dir, STORE)


def category_dimension_load(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load categories: insert new members, overwrite changed descriptions, and expire deleted members."""
    return _load(spark, source_dir, out_dir, CATEGORY)


def subcategory_dimension_load(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load subcategories: SCD Type 1 for renames, Type 2 when the category's version changes."""
    return _load(spark, source_dir, out_dir, SUBCATEGORY)


def product_dimension_load(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load products: SCD Type 1 for renames, Type 2 when the product or its subcategory changes parent."""
    return _load(spark, source_dir, out_dir, PRODUCT)


def customer_dimension_load(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load customers: insert new members, overwrite changed names and addresses, and expire deleted members."""
    return _load(spark, source_dir, out_dir, CUSTOMER)


def get_dimension_versions(warehouse: Warehouse, dimension: Entity) -> DataFrame:
    """Return a dimension's numbered versions, with parent keys resolved to source id and version number."""
    versions = warehouse.numbered_versions(dimension)
    parent_columns = []
    if parent := dimension.parent:
        parent_columns = [parent.key_column, parent.id_column, f"{parent.name}_version"]
        versions = lookup(
            versions,
            warehouse.version_labels(parent).select(*parent_columns),
            parent.key_column,
        )
    return versions.select(
        "id_sk",
        "source_id",
        "version_no",
        *parent_columns,
        *dimension.texts,
        *VALIDITY_FIELDS,
    )


def _load(
    spark: SparkSession, source_dir: str, out_dir: str | None, dimension: Entity
) -> DataFrame:
    return get_dimension_versions(
        load_warehouse(spark, source_dir, out_dir, [dimension.name]), dimension
    )
