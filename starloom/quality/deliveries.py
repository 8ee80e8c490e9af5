"""Completeness checks for exports and for each store's daily sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    expr,
    lead,
    to_date,
    when,
    zeroifnull,
)

from starloom.model import ENTITIES, SALES, STORE
from starloom.operators.joins import lookup
from starloom.operators.rows import union_by_entity
from starloom.sources.landing import LandingZone

# If sales resume after a longer gap than this, the earlier sale probably has an incorrect date.
MAX_PLAUSIBLE_GAP_DAYS = 5 * 365


def extract_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each extract's row id sequence for duplicate and missing rows.

    Exports assign consecutive row ids that continue across runs. ``missing_rows`` counts rows lost within
    an extract. ``missing_before`` and ``missing_after`` are the gaps to the nearest landed rows, including
    those of unlisted runs. They indicate rows lost from the start or end of an extract or, for an empty
    extract, possibly all of it. Both adjacent extracts report such a gap, as either may have lost the rows.
    The gap is null where nothing has landed on one side, so the start of the first extract and the end of
    the latest cannot be checked.
    """
    landing = LandingZone(spark, source_dir)
    listed_runs = landing.run_table().selectExpr("run_ts", "NULL AS row_id")
    row_ids = union_by_entity(
        ENTITIES,
        lambda entity: landing.landed(entity)
        .select("run_ts", "row_id")
        .union(listed_runs),
    )
    extract_stats = row_ids.groupBy("run_ts", "entity").agg(
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.count("row_id").alias("row_count"),
        count_distinct("row_id").alias("different"),
    )
    entity_window = Window.partitionBy("entity").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_id = F.max("last_row_id").over(entity_window.orderBy("run_ts"))
    next_id = F.min("first_row_id").over(entity_window.orderBy(desc("run_ts")))
    first_id = col("first_row_id")
    last_id = col("last_row_id")

    def count_missing(
        low: Column, high: Column, present_count: Column | int = 2
    ) -> Column:
        count = (high.cast("decimal(20,0)") - low + 1 - present_count).cast(
            "decimal(20,0)"
        )
        return when(count < 0, 0).otherwise(count)

    return extract_stats.select(
        *extract_stats.columns[:-1],
        (col("row_count") - col("different")).alias("resent_rows"),
        zeroifnull(count_missing(first_id, last_id, col("different"))).alias(
            "missing_rows"
        ),
        count_missing(previous_id, coalesce(first_id, next_id)).alias("missing_before"),
        count_missing(coalesce(last_id, previous_id), next_id).alias("missing_after"),
    ).filter(landing.runs.includes())


def store_feed_gaps(
    spark: SparkSession, source_dir: str, max_chance: float = 0.001
) -> DataFrame:
    """Find gaps in each store's daily sales that are too long to be explained by chance.

    These suggest a POS terminal that stopped reporting, or a closed store. ``chance`` is the probability of
    that many consecutive days without sales, given the store's sales frequency over the rest of its history.
    A gap is ``ongoing`` if it reaches the day before the latest run. One that ends after more than five years is
    ``clock_suspect``, as a terminal's clock was probably reset, and does not lower the store's sales frequency.
    """
    landing = LandingZone(spark, source_dir)
    run_date = to_date(landing.now)
    day = col("day")
    sale_days = landing.current(SALES).select(
        "store_id", to_date("transaction_time").alias("day")
    )
    past_days = lookup(
        sale_days.filter(day < run_date).distinct(),
        landing.member_ids(STORE),
        "store_id",
        "semi",
    )
    # Each store has at most one row per day in these windows, regardless of sales volume.
    store_window = Window.partitionBy("store_id")
    next_day = coalesce(lead(day).over(store_window.orderBy(day)), run_date)
    gaps = past_days.select(
        "store_id",
        date_add(day, 1).alias("first_day"),
        date_sub(next_day, 1).alias("last_day"),
        (datediff(next_day, day) - 1).alias("silent_days"),
        (next_day == run_date).alias("ongoing"),
    ).withColumn(
        "clock_suspect", expr(f"NOT ongoing AND silent_days > {MAX_PLAUSIBLE_GAP_DAYS}")
    )

    plausible_gap_days = expr("if(clock_suspect, 0, silent_days)")
    # Smooth by adding one gap day, so that a short history with no gaps does not give every gap zero probability.
    other_gap_days = (
        F.sum(plausible_gap_days).over(store_window) - plausible_gap_days + 1
    )
    probability = F.pow(
        other_gap_days / (other_gap_days + F.count("*").over(store_window)),
        "silent_days",
    )
    return gaps.withColumn("chance", probability).filter(col("chance") < max_chance)
