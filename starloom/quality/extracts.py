"""Data quality checks of landed extracts against the warehouse's key and length constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, length, lit, struct, when
from pyspark.sql.types import DataType

from starloom.functions.money import safe_divide, sum_or_null
from starloom.model import (
    CHILD_DIMENSIONS,
    DIMENSIONS,
    ENTITIES,
    INTEGER,
    MONEY,
    MONEY_TOTAL,
    SALES,
    TEXT,
    TIME,
    Entity,
)
from starloom.operators.constraints import find_orphans, find_length_violations
from starloom.operators.joins import lookup, flag_known_keys
from starloom.operators.rows import union_by_entity, union_all
from starloom.operators.successive import deduplicate_by_run_and_key, detect_run_changes
from starloom.session import materialized, run_concurrently
from starloom.sources.landing import LandingZone

ALERT_PERCENT = 5


def dq_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the nulls in every key column of every extract, and flag those where the key is required.

    Returns one row per run, entity and key column, including for empty extracts. Every ``id`` is required,
    as are a sale's store and product. Parent and customer keys are nullable and only counted.
    """
    landing = LandingZone(spark, source_dir)

    def count_null_keys(entity: Entity) -> DataFrame:
        keys = ["id", *entity.link_ids]
        # The run table adds a placeholder row (null row_id) per run so that empty extracts are reported too.
        by_run = union_all([landing.extracts(entity), landing.run_table()]).groupBy(
            "run_ts"
        )
        non_null_counts = by_run.agg(
            count("row_id").alias("row_count"), *(count(key).alias(key) for key in keys)
        )
        return non_null_counts.unpivot(
            ["run_ts", "row_count"], keys, "column_name", "filled"
        ).withColumns(
            {
                "null_rows": expr("row_count - filled"),
                "required": col("column_name").isin("id", *entity.not_null),
            }
        )

    counts = union_by_entity(ENTITIES, count_null_keys).withColumn(
        "violated", expr("required AND null_rows > 0")
    )
    return counts.select(
        "run_ts",
        "entity",
        "column_name",
        "row_count",
        "null_rows",
        "required",
        "violated",
    )


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the duplicate ids in each extract, distinguishing exact duplicates from conflicting rows.

    Returns one row per run, entity and id. ``kept_row_id`` identifies the row that the loads use, so a
    ``conflicting`` id shows where deduplication discards information.
    """
    landing = LandingZone(spark, source_dir)
    key_cols = ["id", "run_ts", "entity"]

    def pack_values(entity: Entity) -> DataFrame:
        return landing.extracts(entity).select(
            "id", "run_ts", "row_id", struct(*entity.values).alias(entity.name)
        )

    extracts = union_by_entity(ENTITIES, pack_values).filter("id IS NOT NULL")
    key_stats = extracts.groupBy(*key_cols).agg(
        count("*").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("kept_row_id"),
    )
    duplicates = materialized(key_stats.filter("row_count > 1"))
    # Only the few ids with multiple distinct row_ids can conflict, so compare values for those alone.
    candidates = lookup(
        extracts.drop("row_id"),
        duplicates.filter("first_row_id < kept_row_id"),
        key_cols,
        "semi",
    )
    variant_counts = candidates.distinct().groupBy(*key_cols).count()
    return duplicates.join(variant_counts, key_cols, "left").selectExpr(
        "run_ts",
        "entity",
        "id",
        "row_count",
        "coalesce(count, 1) AS variant_count",
        "coalesce(count, 1) > 1 AS conflicting",
        "kept_row_id",
    )


def dq_orphan_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List dimension rows whose parent is missing from the same run's extract, and whether it appeared earlier.

    Returns one row per run, entity, id and missing parent; a null parent is not a violation. A previously
    seen parent was deleted at the source, while one never seen is more likely an invalid id.
    """
    landing = LandingZone(spark, source_dir)
    children = union_by_entity(
        CHILD_DIMENSIONS,
        lambda child: landing.extracts(child).selectExpr(
            "run_ts", "id", f"{child.parent.id_column} AS parent_id"
        ),
    )
    parents = union_by_entity(
        CHILD_DIMENSIONS,
        lambda child: landing.extracts(child.parent).selectExpr(
            "run_ts", "id AS parent_id"
        ),
    ).distinct()
    first_seen = parents.groupBy("entity", "parent_id").agg(
        F.min("run_ts").alias("first_seen")
    )
    key_cols = ["run_ts", "entity", "id", "parent_id"]
    counts = (
        find_orphans(children, parents, parents.columns)
        .groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
    )
    return lookup(counts, first_seen, ["entity", "parent_id"]).selectExpr(
        *key_cols, "row_count", "(first_seen < run_ts) IS TRUE AS parent_seen_before"
    )


def dq_orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the store, product and customer ids that sales reference but that are missing from the run's extracts.

    Returns one row per run, column and missing id with the affected amount, computed over all extract rows.
    A missing store or product excludes a sale from the fact table; a missing customer only makes it anonymous.
    """
    landing = LandingZone(spark, source_dir)
    sales = landing.extracts(SALES)
    tasks = [
        partial(landing.missing_ids_by_run, dimension) for dimension in SALES.links
    ]
    for column, missing_ids in zip(
        SALES.link_ids, run_concurrently(spark, *tasks), strict=True
    ):
        flagged = flag_known_keys(sales, missing_ids, "is_missing")
        sales = flagged.withColumn(column, when(col("is_missing"), col(column))).drop(
            "is_missing"
        )
    unpivoted = sales.unpivot(
        ["run_ts", "amount", "transaction_time"],
        SALES.link_ids,
        "column_name",
        "missing_id",
    )
    orphans = unpivoted.filter("missing_id IS NOT NULL")
    return orphans.groupBy("run_ts", "column_name", "missing_id").agg(
        count("*").alias("row_count"),
        sum_or_null("amount").alias("amount"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
    )


def dq_text_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the text values that exceed their column's declared length, measured in code points.

    Returns one row per source row and column. The loads do not truncate these values, but a database that
    enforces the length would reject them.
    """
    landing = LandingZone(spark, source_dir)

    def check_lengths(dimension: Entity) -> DataFrame:
        return find_length_violations(
            landing.extracts(dimension), dimension
        ).selectExpr(
            "row_id",
            "column_name",
            "run_ts",
            "id",
            "char_count",
            f"{dimension.max_chars} AS max_chars",
        )

    return union_by_entity(DIMENSIONS, check_lengths).distinct()


def extract_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every source column of the latest extracts: null counts, exact distinct counts and min/max.

    Returns one row per entity and column, computed over all rows including duplicates. Use it to detect
    empty or out-of-range columns before the extract is loaded.
    """
    landing = LandingZone(spark, source_dir)

    def unpivot_columns(entity: Entity, dtype: DataType) -> DataFrame:
        # Add a placeholder row (null row_id) so that the columns of an empty extract stay in the profile.
        df = union_all(
            [landing.latest(entity), spark.range(1, numPartitions=1).drop("id")]
        )
        return df.unpivot("row_id", entity.columns_of(dtype), "column_name", "value")

    def profile_columns(dtype: DataType, *agg_exprs: Column) -> DataFrame:
        unpivoted = union_by_entity(
            [e for e in ENTITIES if e.columns_of(dtype)],
            partial(unpivot_columns, dtype=dtype),
        )
        value_counts = unpivoted.groupBy("value", "entity", "column_name").agg(
            count("row_id").alias("copies")
        )
        return value_counts.groupBy("entity", "column_name").agg(
            F.sum("copies").alias("row_count"),
            expr("sum(if(value IS NULL, copies, 0)) AS null_count"),
            count("value").alias("distinct_count"),
            *agg_exprs,
        )

    min_value = F.min("value")
    max_value = F.max("value")
    numeric_aggs = min_value.cast(MONEY_TOTAL).alias("min_number"), max_value.cast(
        MONEY_TOTAL
    ).alias("max_number")
    return union_all(
        [
            profile_columns(INTEGER, *numeric_aggs),
            profile_columns(MONEY, *numeric_aggs),
            profile_columns(
                TIME, min_value.alias("min_time"), max_value.alias("max_time")
            ),
            profile_columns(TEXT, F.max(length("value")).alias("max_chars")),
        ]
    )


def mass_close_guard(
    spark: SparkSession, source_dir: str, alert_percent: int = ALERT_PERCENT
) -> DataFrame:
    """Flag the runs whose extract is empty or would close a large share of a dimension's members.

    A truncated extract looks like a mass deletion. Use ``plans.gates.limit_close_percent``
    to stop a load when this happens.
    """
    landing = LandingZone(spark, source_dir)
    ids = union_by_entity(
        DIMENSIONS,
        lambda dimension: landing.extracts(dimension).select("run_ts", "row_id", "id"),
    )
    keys = ["id", "entity"]
    changes = detect_run_changes(
        deduplicate_by_run_and_key(ids, keys).withColumn("value", lit(True)),
        landing.runs,
        keys,
    )
    dimension_names = lit([dimension.name for dimension in DIMENSIONS])
    run_spine = landing.run_table().select(
        "run_ts", explode(dimension_names).alias("entity")
    )
    change_counts = (
        union_all([changes, run_spine])
        .groupBy("run_ts", "entity")
        .agg(count("old").alias("closing_ids"), count("new").alias("opening_ids"))
    )
    closing_count = col("closing_ids")
    net_change = col("opening_ids") - col("closing_ids")
    current_count = F.sum(net_change).over(
        Window.partitionBy("entity").orderBy("run_ts")
    )
    previous_count = current_count - net_change
    return change_counts.select(
        "run_ts",
        "entity",
        previous_count.alias("previous_ids"),
        current_count.alias("current_ids"),
        "closing_ids",
        "opening_ids",
        safe_divide(closing_count, previous_count).alias("closing_share"),
        (
            (current_count == 0)
            | (closing_count * 100 > previous_count * alert_percent)
        ).alias("alert"),
    )
