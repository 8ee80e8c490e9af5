"""Point-in-time queries on the existing product dimension.

A version is valid from its start date (inclusive) to its close date (exclusive), regardless of its
active flag. If corrupt history contains overlapping versions, the one with the highest surrogate key is used.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, struct, when

from starloom.functions.clock import instant, month_label
from starloom.functions.money import sum_or_zero
from starloom.model import PRODUCT, SALES, SUBCATEGORY
from starloom.operators.intervals import is_valid_at, with_version_as_of
from starloom.operators.joins import lookup
from starloom.sources.landing import LandingZone
from starloom.sources.tables import publish


def sales_point_in_time_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each current sale to the product version valid at transaction time, or report why none matches.

    The fact table links past sales to current versions; this job gives the view as of the sale. ``status`` is
    ``no_time``, ``unknown_product``, ``no_version`` or ``matched``.
    """
    landing = LandingZone(spark, source_dir)
    status = (
        when(isnull("transaction_time"), "no_time")
        .when(~col("has_versions"), "unknown_product")
        .when(isnull("version"), "no_version")
        .otherwise("matched")
    )
    return _with_product_version(landing, landing.current(SALES)).select(
        "id",
        "product_id",
        "transaction_time",
        col("version.id_sk").alias("product_id_sk"),
        "version.subcategory_id",
        status.alias("status"),
    )


def subcategory_sales_as_was_as_is(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by subcategory at the time of sale and today, to show the impact of a restatement.

    Returns one row per (as-was, as-is) subcategory pair; either is null when unknown. Every current sale
    with a transaction time is counted exactly once.
    """
    landing = LandingZone(spark, source_dir)
    sales = _with_product_version(
        landing, landing.current(SALES).filter("transaction_time IS NOT NULL")
    )
    product_totals = sales.groupBy(
        "product_id", col("version.subcategory_id").alias("was_subcategory_id")
    ).agg(count("*").alias("sale_count"), F.sum("amount").alias("amount"))
    current_products = landing.members(PRODUCT).selectExpr(
        "product_id", "subcategory_id AS is_subcategory_id"
    )
    by_subcategory_pair = lookup(
        product_totals, current_products, "product_id"
    ).groupBy("was_subcategory_id", "is_subcategory_id")
    return by_subcategory_pair.agg(
        F.sum("sale_count").alias("sale_count"),
        count("*").alias("product_count"),
        sum_or_zero("amount").alias("amount"),
    )


def product_month_end_snapshots(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, year: int = 2023
) -> DataFrame:
    """Write product snapshots as of the last instant of each month in a year, partitioned by month.

    Returns one row per month and product with a valid version, so that reports can join on the month
    instead of on a date range.
    """
    month_ends = [
        datetime.combine(date(year, month, monthrange(year, month)[1]), time.max)
        for month in range(1, 13)
    ]
    landing = LandingZone(spark, source_dir)
    # Select a product's twelve month-end versions in one aggregation, so rows are exploded only after the shuffle.
    month_end_aggs = [
        struct(
            month_label(end).alias("month"),
            F.max(when(is_valid_at(end), col("id_sk"))).alias("id_sk"),
        )
        for end in map(instant, month_ends)
    ]
    month_end_keys = (
        landing.standing(PRODUCT)
        .groupBy("source_id")
        .agg(array(*month_end_aggs).alias("winners"))
    )
    enriched = month_end_keys.select(inline("winners")).join(
        products_with_subcategory(landing), "id_sk"
    )
    snapshots = enriched.select(
        "month",
        "source_id",
        "id_sk",
        "product_desc",
        "subcategory_id",
        "subcategory_desc",
    )
    return publish(snapshots, out_dir, "product_month_end", partition_by="month")


def products_with_subcategory(landing: LandingZone) -> DataFrame:
    """Return the existing product versions with the id and description of the subcategory version they reference."""
    subcategories = landing.standing(SUBCATEGORY).selectExpr(
        "id_sk AS subcategory_id_sk", "source_id AS subcategory_id", "subcategory_desc"
    )
    return lookup(landing.standing(PRODUCT), subcategories, "subcategory_id_sk")


def _with_product_version(landing: LandingZone, sales: DataFrame) -> DataFrame:
    versions = products_with_subcategory(landing)
    return with_version_as_of(
        sales, versions, "product_id", "transaction_time", ["subcategory_id"]
    )
