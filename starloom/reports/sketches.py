"""Approximate reports based on fixed-size sketches that are built per task and merged by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from starloom.functions.clock import month_label, month_start
from starloom.functions.money import sum_or_null
from starloom.model import MONEY_TOTAL, SALES
from starloom.sources.landing import LandingZone
from starloom.sources.tables import publish

# 2^14 buckets give a standard error of 0.8%.
SKETCH_PRECISION_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500
# The quantile sketch stores doubles, which preserve cent precision for amounts below this limit.
EXACT_DOUBLE_LIMIT = 10**13

# A single task merges the frequent-items sketches, so their number must not grow with the table size.
MAX_SUMMARIES = 10_000


def approx_distinct_customers(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per store and month, per store, per month and overall.

    Distinct counts are not additive, so a HyperLogLog sketch is persisted per store and month. Coarser
    estimates union the persisted sketches without rescanning the sales.
    """
    sales = (
        LandingZone(spark, source_dir)
        .latest(SALES)
        .filter("customer_id IS NOT NULL AND transaction_time IS NOT NULL")
    )
    sketches = sales.groupBy(
        "store_id", month_start("transaction_time").alias("month")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("customer_id", SKETCH_PRECISION_BITS).alias("buyers"),
    )
    return roll_up_sketches(
        publish(
            sketches.withColumn("month", month_label("month")),
            out_dir,
            "buyer_sketches",
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge store-month sketches into distinct customer estimates at all four aggregation levels."""
    level = get(
        lit(["store_month", "store", "month", "all"]), grouping_id().cast("int")
    )
    estimates = sketches.cube("store_id", "month").agg(
        level.alias("level"),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"),
    )
    return estimates.select("level", "store_id", "month", "row_count", "customers")


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of receipt totals, per store and overall (null ``store_id``).

    A receipt groups the sales with the same store, transaction time and customer. Each estimate is the
    total of an actual receipt near the target rank. The ``receipts`` count is exact.
    """
    sales = (
        LandingZone(spark, source_dir)
        .current(SALES)
        .filter("amount IS NOT NULL AND transaction_time IS NOT NULL")
    )
    receipts = sales.groupBy("store_id", "transaction_time", "customer_id").agg(
        sum_or_null("amount").alias("value")
    )
    scoped_receipts = receipts.selectExpr(
        "explode(array(struct(store_id), struct(NULL AS store_id))) AS scope",
        "value",
        "double(value) AS estimate",
    )
    percentile_agg = percentile_approx(
        "estimate", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = (
        scoped_receipts.groupBy("scope")
        .agg(count("*").alias("receipts"), percentile_agg.alias("estimates"))
        .selectExpr(
            "scope", "receipts", "posexplode(estimates) AS (position, estimate)"
        )
    )
    large_receipts = scoped_receipts.filter(F.abs("value") >= EXACT_DOUBLE_LIMIT)
    exact_values = large_receipts.groupBy("scope", "estimate").agg(
        F.min("value").alias("value")
    )
    joined = estimates.join(exact_values, ["scope", "estimate"], "left")
    value = coalesce("value", col("estimate").cast(MONEY_TOTAL))
    quantiles = [
        F.max(when(col("position") == index, value)).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return joined.groupBy("scope.store_id", "receipts").agg(*quantiles)


def approx_hot_keys(
    spark: SparkSession, source_dir: str, min_percent: float = 1
) -> DataFrame:
    """Find the store, product and customer keys that account for a large share of all landed sales rows.

    A frequent-items sketch, whose size depends only on ``min_percent``, finds every candidate that could
    reach that share. A second scan computes exact counts for the candidates only, so no step shuffles all keys.
    """
    sales = LandingZone(spark, source_dir).landed(SALES).select(*SALES.link_ids)
    candidates = (
        sales.coalesce(MAX_SUMMARIES)
        .freqItems(SALES.link_ids, min_percent / 200)
        .first()
    )
    is_candidate = col("value").isin(
        sorted({key for keys in candidates for key in keys if key is not None})
    )
    unpivoted = sales.unpivot([], SALES.link_ids, "column_name", "value").filter(
        "value IS NOT NULL"
    )
    counts = unpivoted.groupBy(
        "column_name", when(is_candidate, col("value")).alias("key_value")
    ).agg(count("*").alias("estimated_rows"))
    stats = counts.withColumn(
        "total_rows", F.sum("estimated_rows").over(Window.partitionBy("column_name"))
    )
    return stats.filter(
        isnotnull("key_value")
        & (col("estimated_rows") * 100 >= col("total_rows") * min_percent)
    )
