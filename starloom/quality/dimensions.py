"""Data quality checks for SCD Type 2 dimensions, both inherited from a legacy system and built by the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    sort_array,
    when,
)

from starloom.model import (
    CHILD_DIMENSIONS,
    PRODUCT,
    STORE,
    SUBCATEGORY,
    VALIDITY_FIELDS,
    Entity,
)
from starloom.operators.dimension_merge import get_latest_active_keys
from starloom.operators.intervals import with_span
from starloom.operators.joins import lookup
from starloom.operators.ordered import max_before, min_after, with_running_aggregates
from starloom.operators.rows import union_by_entity
from starloom.plans.load import load_warehouse
from starloom.plans.warehouse import Warehouse
from starloom.session import materialized
from starloom.sources.landing import LandingZone

# SQL predicates that detect invalid dates or an invalid active flag on a single version.
VERSION_VIOLATIONS = {
    "no_start": "start_date IS NULL",
    "no_flag": "active_flag IS NULL",
    "active_but_closed": "active_flag AND close_date IS NOT NULL",
    "inactive_but_open": "NOT active_flag AND close_date IS NULL",
    "ends_before_start": "close_date < start_date",
}


def dq_multiple_active(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find existing dimension members with multiple active versions, which would fan out every lookup.

    ``conflicting`` indicates whether those versions differ in description or parent. If not, any one of
    them can be kept.
    """
    active = _union_existing_dimensions(LandingZone(spark, source_dir)).filter(
        "active_flag"
    )
    key_cols = ["entity", "source_id"]
    # Count first so that surrogate keys are collected only for the members being reported.
    duplicate_keys = materialized(active.groupBy(*key_cols).count().filter("count > 1"))
    versions = lookup(active, duplicate_keys, key_cols, "semi").groupBy(*key_cols)
    return versions.agg(
        count("*").alias("active_count"),
        sort_array(collect_list("id_sk")).alias("active_keys"),
        (F.min("content") != F.max("content")).alias("conflicting"),
    )


def dq_validity_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """List existing versions whose dates and active flag are inconsistent, or that overlap another version.

    Returns one row per version and ``problem``. Both versions in an overlap are listed; gaps are allowed.
    These violations make point-in-time lookups unreliable. ``product_history_repair`` fixes them for products.
    """
    versions = _union_existing_dimensions(LandingZone(spark, source_dir)).drop(
        "content"
    )
    checks = array(
        *(
            when(expr(predicate), problem)
            for problem, predicate in VERSION_VIOLATIONS.items()
        )
    )
    check_results = versions.select(
        "entity", "id_sk", explode(checks).alias("problem"), "source_id"
    )
    # Ordered by start, a version overlaps if it starts before an earlier one ends or ends after the next starts.
    with_bounds = with_running_aggregates(
        with_span(versions),
        ["entity", "source_id"],
        ["span_start", "id_sk"],
        reach=max_before("span_end"),
        next_start=min_after("span_start"),
    )
    overlapping = with_bounds.filter("reach > span_start OR next_start < span_end")
    overlap_violations = overlapping.selectExpr(
        "entity", "id_sk", "'overlap' AS problem", "source_id"
    )
    return check_results.filter("problem IS NOT NULL").union(overlap_violations)


def dq_target_parent_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """List existing product versions with a null, orphaned or stale parent key, and the replacement key.

    All versions are checked for ``unknown_parent``; only active ones are checked for ``no_parent`` and
    ``inactive_parent``. For ``inactive_parent``, ``current_parent_sk`` is the key of the subcategory's
    latest active version.
    """
    landing = LandingZone(spark, source_dir)
    subcategories = landing.standing(SUBCATEGORY)
    latest_active_keys = get_latest_active_keys(subcategories, SUBCATEGORY).toDF(
        "source_id", "successor"
    )
    parents = lookup(subcategories, latest_active_keys, "source_id").selectExpr(
        "id_sk AS subcategory_id_sk",
        "active_flag IS TRUE AS parent_active",
        "successor",
    )
    problem = (
        when(
            expr("subcategory_id_sk IS NOT NULL AND parent_active IS NULL"),
            "unknown_parent",
        )
        .when(expr("active_flag AND subcategory_id_sk IS NULL"), "no_parent")
        .when(expr("active_flag AND NOT parent_active"), "inactive_parent")
    )
    classified = lookup(
        landing.standing(PRODUCT), parents, "subcategory_id_sk"
    ).withColumn("problem", problem)
    return classified.filter("problem IS NOT NULL").selectExpr(
        "id_sk",
        "source_id",
        "subcategory_id_sk",
        "problem",
        "successor AS current_parent_sk",
    )


def dimension_version_causes(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load both hierarchies and classify each version as ``new``, ``returned``, ``moved`` or ``cascade``.

    A ``cascade`` version was created only because the member's existing parent got a new version.
    """
    return get_version_change_reasons(
        load_warehouse(spark, source_dir, out_dir, [STORE.name, PRODUCT.name])
    )


def dimension_source_drift(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load both hierarchies and list the active stores and products that still differ from the source.

    The load ignores changes from or to null, so the drift persists until another change triggers an update.
    """
    warehouse = load_warehouse(spark, source_dir, out_dir, [STORE.name, PRODUCT.name])
    return detect_source_drift(warehouse, LandingZone(spark, source_dir))


def get_version_change_reasons(warehouse: Warehouse) -> DataFrame:
    """Return the change reason for every stored version of the child dimensions."""
    version_window = Window.partitionBy("source_id").orderBy("created_ts")
    change_reason = (
        when(col("version_no") == 1, "new")
        .when(col("last_close") < col("created_ts"), "returned")
        .when(col("last_parent_id") == col("created_parent_id"), "cascade")
        .otherwise("moved")
    )

    def classify_versions(dimension: Entity) -> DataFrame:
        versions = warehouse.numbered_versions(dimension).withColumns(
            {
                "last_close": lag("close_date").over(version_window),
                "last_parent_sk": lag(dimension.parent.key_column).over(version_window),
            }
        )
        for prefix in ("last_parent", "created_parent"):
            versions = _with_parent_id(
                versions, warehouse, dimension, f"{prefix}_sk", f"{prefix}_id"
            )
        return versions.select(
            "source_id", "version_no", "created_ts", change_reason.alias("cause")
        )

    return union_by_entity(CHILD_DIMENSIONS, classify_versions)


def detect_source_drift(warehouse: Warehouse, landing: LandingZone) -> DataFrame:
    """Return the active stores and products whose description or parent differs from the latest extract."""

    def join_to_source(dimension: Entity) -> DataFrame:
        parent, (desc_col,) = dimension.parent, dimension.texts
        active = warehouse.active(dimension)
        stored = _with_parent_id(
            active, warehouse, dimension, parent.key_column, "stored_parent_id"
        )
        source = landing.current(dimension).toDF(
            "source_id", "source_parent_id", "source_desc"
        )
        return stored.join(source, "source_id").selectExpr(
            "source_id",
            f"{desc_col} AS stored_desc",
            "source_desc",
            "stored_parent_id",
            "source_parent_id",
        )

    compared = union_by_entity((STORE, PRODUCT), join_to_source).selectExpr(
        "*",
        "stored_desc IS DISTINCT FROM source_desc AS desc_differs",
        "stored_parent_id IS DISTINCT FROM source_parent_id AS parent_differs",
    )
    return compared.filter("desc_differs OR parent_differs")


def _with_parent_id(
    df: DataFrame, warehouse: Warehouse, dimension: Entity, key_col: str, id_col: str
) -> DataFrame:
    parents = warehouse.read(dimension.parent.name).selectExpr(
        f"id_sk AS {key_col}", f"source_id AS {id_col}"
    )
    return lookup(df, parents, key_col)


def _union_existing_dimensions(landing: LandingZone) -> DataFrame:
    """Union both existing dimensions into one schema, with parent key and description in a ``content`` struct."""

    def select_versions(dimension: Entity) -> DataFrame:
        content_expr = f"struct({dimension.parent.key_column} AS parent, {dimension.texts[0]} AS text) AS content"
        return landing.standing(dimension).selectExpr(
            "id_sk", "source_id", content_expr, *VALIDITY_FIELDS
        )

    return union_by_entity((SUBCATEGORY, PRODUCT), select_versions)
