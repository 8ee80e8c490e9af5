"""Change data capture from full extracts. Unlike the load, these jobs detect changes from or to null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lead,
    struct,
    when,
)

from starloom.functions.compare import any_field_changed, differs
from starloom.model import CUSTOMER, DIMENSIONS, SALES, Entity
from starloom.operators.rows import union_by_entity
from starloom.operators.successive import deduplicate_by_run_and_key, detect_run_changes
from starloom.sources.landing import LandingZone
from starloom.sources.tables import publish


def dimension_extract_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the new, returned, missing and changed members of every dimension for each run.

    Each extract is compared with the previous one. For a changed member, ``text_changed`` and
    ``parent_changed`` distinguish a rename from a change of parent.
    """
    landing = LandingZone(spark, source_dir)

    def read_with_common_schema(dimension: Entity) -> DataFrame:
        parent_id_expr = (
            dimension.parent.id_column if dimension.parent else "CAST(NULL AS bigint)"
        )
        value_expr = f"struct(array({', '.join(dimension.texts)}) AS texts, {parent_id_expr} AS parent_id) AS value"
        return landing.extracts(dimension).selectExpr(
            "run_ts", "row_id", "id", value_expr
        )

    keys = ["id", "entity"]
    changes = detect_run_changes(
        deduplicate_by_run_and_key(
            union_by_entity(DIMENSIONS, read_with_common_schema), keys
        ),
        landing.runs,
        keys,
    )
    is_update = isnotnull("old") & isnotnull("new")
    change_type = (
        when(is_update, "changed")
        .when(isnull("new"), "missing")
        .when(col("seen_before"), "returned")
    )
    return changes.select(
        "run_ts",
        "entity",
        "id",
        change_type.otherwise("new").alias("change"),
        when(is_update, differs("old", "new", ["texts"])).alias("text_changed"),
        when(is_update, differs("old", "new", ["parent_id"])).alias("parent_changed"),
    )


def customer_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each change to a customer's names or address, and whether the load's comparison detects it.

    Returns one row per run, customer and changed column. ``detected`` is false when values only changed
    from or to null, which the dimension load ignores.
    """
    changes = _get_entity_changes(LandingZone(spark, source_dir), CUSTOMER).filter(
        "old IS NOT NULL AND new IS NOT NULL"
    )
    stack_args = ", ".join(
        f"'{column}', old.{column}, new.{column}" for column in CUSTOMER.texts
    )
    unpivoted = changes.withColumn(
        "detected", any_field_changed("old", "new", CUSTOMER.texts)
    ).selectExpr(
        "run_ts",
        "id",
        f"stack({len(CUSTOMER.texts)}, {stack_args}) AS (column_name, old_value, new_value)",
        "detected",
    )
    return unpivoted.filter("old_value IS DISTINCT FROM new_value")


def sales_change_feed(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert full sales extracts to inserts, updates and deletes, partitioned by run, for incremental consumers.

    Returns one row per run and changed id, with the new values or, for a delete, the last known values.
    Replaying the feed in run order reproduces the latest extract. Sales with a null id cannot be tracked
    and are excluded.
    """
    changes = _get_entity_changes(LandingZone(spark, source_dir), SALES)
    operation = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    feed = changes.withColumn("sale", coalesce("new", "old")).select(
        "run_ts", "id", operation.alias("operation"), "sale.*"
    )
    return publish(feed, out_dir, "sales_change_feed", partition_by="run_ts")


def customer_full_history(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of customer names and addresses, which the dimension itself overwrites.

    A version is valid from the run that introduced its values until the run in which they change or the
    customer is missing.
    """
    customer_window = Window.partitionBy("id").orderBy("run_ts")
    intervals = _get_entity_changes(
        LandingZone(spark, source_dir), CUSTOMER
    ).withColumns(
        {
            "close_date": lead("run_ts").over(customer_window),
            "version_no": count("new").over(customer_window).cast("int"),
        }
    )
    versions = intervals.filter("new IS NOT NULL").selectExpr(
        "id AS source_id",
        "version_no",
        "new.*",
        "run_ts AS start_date",
        "close_date",
        "close_date IS NULL AS active_flag",
    )
    return publish(versions, out_dir, "customer_history")


def _get_entity_changes(landing: LandingZone, entity: Entity) -> DataFrame:
    extracts = landing.extracts(entity).select(
        "run_ts", "row_id", "id", struct(*entity.values).alias("value")
    )
    return detect_run_changes(
        deduplicate_by_run_and_key(extracts, ["id"]), landing.runs, ["id"]
    )
