"""Migration of a legacy product dimension with existing history, surrogate keys and data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from starloom.model import PRODUCT, SUBCATEGORY
from starloom.operators.dimension_merge import (
    classify_versions,
    merge_into_damaged,
    get_latest_active_keys,
    resolve_parents,
)
from starloom.operators.keys import max_surrogate_key
from starloom.operators.rows import get_latest_rows, union_all
from starloom.sources.landing import LandingZone
from starloom.sources.tables import publish


def product_change_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry-run a merge of the latest product extract into the legacy dimension and return the planned actions.

    Each active version gets the action ``close``, ``overwrite``, ``version`` or ``keep``. An extracted product
    with no active version gets ``insert`` if it is new, or ``reopen`` if it has only inactive versions.
    """
    landing = LandingZone(spark, source_dir)
    legacy_versions = landing.standing(PRODUCT)
    extract = _get_latest_products(landing)
    active_actions = classify_versions(
        legacy_versions.filter("active_flag"), extract, PRODUCT
    ).selectExpr(
        "source_id",
        "old.id_sk",
        "action",
        "old.subcategory_id_sk AS old_parent_sk",
        "new.subcategory_id_sk AS new_parent_sk",
    )
    existing_members = legacy_versions.groupBy("source_id").agg(
        expr("bool_or(active_flag IS TRUE) AS has_active")
    )
    members_to_open = (
        get_latest_rows(extract, ["source_id"])
        .join(existing_members, "source_id", "left")
        .filter("has_active IS NOT TRUE")
    )
    open_actions = members_to_open.selectExpr(
        "source_id",
        "if(has_active IS NULL, 'insert', 'reopen') AS action",
        "new.subcategory_id_sk AS new_parent_sk",
    )
    return union_all([active_actions, open_actions])


def product_merge_into_standing(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest product extract into the legacy dimension, preserving its history and surrogate keys.

    The result goes to a separate table in a single write, so a failure leaves existing tables unchanged.
    New versions get keys above the previous maximum and a null ``old_id_sk``.
    """
    landing = LandingZone(spark, source_dir)
    legacy_versions = landing.standing(PRODUCT)
    active = legacy_versions.filter("active_flag")
    max_key = max_surrogate_key(legacy_versions)
    merged = merge_into_damaged(
        active, _get_latest_products(landing), PRODUCT, landing.now, max_key
    )
    published = publish(
        legacy_versions.filter("active_flag IS NOT TRUE").unionByName(merged),
        out_dir,
        "product_merged",
    )
    legacy_key = when(col("id_sk") <= max_key, col("id_sk"))
    return published.select(
        "id_sk", legacy_key.alias("old_id_sk"), *published.columns[1:]
    )


def _get_latest_products(landing: LandingZone) -> DataFrame:
    parent_keys = get_latest_active_keys(landing.standing(SUBCATEGORY), SUBCATEGORY)
    return resolve_parents(landing.latest(PRODUCT), PRODUCT, parent_keys)
