"""Sales reports by location, product and month. Each aggregates current sales before joining small dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping,
    grouping_id,
    lit,
    rank,
    row_number,
    when,
    year,
    zeroifnull,
)

from starloom.functions.clock import month_label, month_number, month_start
from starloom.functions.money import quantity_sum, safe_divide, sum_or_null, sum_or_zero
from starloom.model import MONEY_TOTAL, PRODUCT, REGION, SALES, STORE
from starloom.operators.joins import lookup
from starloom.operators.ordered import sum_before, with_running_aggregates
from starloom.operators.rows import union_all
from starloom.reports.hierarchies import current_paths
from starloom.session import materialized
from starloom.sources.landing import LandingZone

# A product qualifies for a class if higher-ranked products account for less than this percentage of total sales.
ABC_LIMITS = {"A": 80, "B": 95}


def location_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up monthly sales to the store, region, country and overall levels in a single result.

    Stores with an unknown region or country are grouped under a null id, so every level sums to the
    same totals. The ``level`` column distinguishes these groups from subtotals.
    """
    landing = LandingZone(spark, source_dir)
    measures = [
        quantity_sum("quantity").alias("quantity"),
        sum_or_null("amount").alias("amount"),
        sum_or_null("discount").alias("discount"),
    ]
    by_store = landing.current(SALES).groupBy(
        month_start("transaction_time").alias("month"), "store_id"
    )
    totals = by_store.agg(count("*").alias("sale_count"), *measures)
    enriched = lookup(totals, current_paths(landing, STORE), "store_id", "inner")
    location_cols = ["country_id", "region_id", "store_id"]
    grouped = enriched.groupingSets(
        [["month", *location_cols[:depth]] for depth in range(4)],
        "month",
        *location_cols,
    )
    level = get(lit(["store", "region", "country", "all"]), bit_count(grouping_id()))
    rollup = grouped.agg(
        level.alias("level"), F.sum("sale_count").alias("sale_count"), *measures
    )
    return rollup.select(
        month_label("month").alias("month"),
        "level",
        *location_cols,
        "sale_count",
        "quantity",
        "amount",
        "discount",
    )


def country_category_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute sales, distinct customers and discount rate for every combination of year, country and category.

    Only sales with a known store and product are included. The ``by_`` flags identify each row's grouping
    columns, because a null in those columns can also mean an unknown value.
    """
    landing = LandingZone(spark, source_dir)
    sales = landing.current(SALES).withColumn("year", year("transaction_time"))
    for dimension in (STORE, PRODUCT):
        sales = lookup(
            sales, current_paths(landing, dimension), dimension.id_column, "inner"
        )
    cube_cols = {
        "by_year": "year",
        "by_country": "country_id",
        "by_category": "category_id",
    }
    measures = [
        sum_or_zero("amount").alias("amount"),
        sum_or_zero("discount").alias("discount"),
    ]
    # The cube expands each input row into eight, so pre-aggregate to one row per customer and cell.
    customer_totals = sales.groupBy(*cube_cols.values(), "customer_id").agg(
        count("*").alias("sale_count"), *measures
    )
    cube = customer_totals.cube(*cube_cols.values()).agg(
        *((grouping(column) == 0).alias(flag) for flag, column in cube_cols.items()),
        F.sum("sale_count").alias("sale_count"),
        count_distinct("customer_id").alias("customers"),
        *measures,
    )
    discount_rate = safe_divide(col("discount"), col("amount")).alias("discount_rate")
    return cube.select(
        *cube_cols,
        *cube_cols.values(),
        "sale_count",
        "customers",
        "amount",
        "discount",
        discount_rate,
    )


def store_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly store sales with prior-month and prior-year comparisons, year-to-date total and rank.

    Returns one row per known store and month with sales. Comparisons use calendar months and are null
    if the store had no sales in the comparison month. Stores with equal amounts share a rank.
    """
    landing = LandingZone(spark, source_dir)
    sales = landing.current(SALES).filter("transaction_time IS NOT NULL")
    totals = sales.groupBy(
        "store_id", month_start("transaction_time").alias("first_day")
    ).agg(sum_or_zero("amount").alias("amount"))
    # The windows run over aggregated totals, with only one row per store and month.
    store_totals = lookup(totals, landing.member_ids(STORE), "store_id", "inner")
    store_window = Window.partitionBy("store_id").orderBy(month_number("first_day"))
    ytd_window = Window.partitionBy("store_id", year("first_day")).orderBy("first_day")
    prior_month, prior_year = (
        F.max("amount").over(store_window.rangeBetween(-offset, -offset))
        for offset in (1, 12)
    )
    return store_totals.select(
        "store_id",
        month_label("first_day").alias("month"),
        "amount",
        prior_month.alias("previous_amount"),
        prior_year.alias("year_ago_amount"),
        when(
            prior_month > 0, safe_divide(col("amount") - prior_month, prior_month)
        ).alias("growth"),
        F.sum("amount").over(ytd_window).alias("year_to_date"),
        rank()
        .over(Window.partitionBy("first_day").orderBy(desc("amount")))
        .alias("month_rank"),
    )


def top_products_by_region(
    spark: SparkSession, source_dir: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` products by sales amount for each region and month.

    Product returns are included as signed amounts. Ties are broken by the lowest product id.
    """
    landing = LandingZone(spark, source_dir)
    stores = lookup(
        landing.members(STORE), landing.member_ids(REGION), "region_id", "semi"
    )
    sales = lookup(
        landing.current(SALES).filter("transaction_time IS NOT NULL"),
        stores,
        "store_id",
        "inner",
    )
    totals = sales.groupBy(
        "region_id", month_start("transaction_time").alias("month"), "product_id"
    ).agg(
        sum_or_zero("amount").alias("amount"),
        zeroifnull(quantity_sum("quantity")).alias("quantity"),
    )
    enriched = lookup(totals, landing.members(PRODUCT), "product_id", "inner")
    # Spark applies the rank limit in each task before the shuffle, so large regions add no extra cost.
    rank_window = Window.partitionBy("region_id", "month").orderBy(
        desc("amount"), "product_id"
    )
    top_products = enriched.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= places)
    return top_products.select(
        "region_id",
        month_label("month").alias("month"),
        "position",
        "product_id",
        "product_desc",
        "amount",
        "quantity",
    )


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify all products by cumulative share of sales: A up to 80%, B up to 95% and C for the rest.

    The few class A products warrant the tightest inventory control. A product that crosses a threshold stays
    in the higher class. Products with zero or negative sales are classified as ``none``.
    """
    landing = LandingZone(spark, source_dir)
    totals = (
        landing.current(SALES)
        .groupBy("product_id")
        .agg(F.sum("amount").alias("amount"))
    )
    joined = landing.member_ids(PRODUCT).join(totals, "product_id", "left")
    products = materialized(
        joined.withColumn("amount", zeroifnull("amount").cast(MONEY_TOTAL))
    )

    positive_totals = products.filter("amount > 0")
    grand_total = positive_totals.selectExpr("sum(amount)").scalar()
    ranked = with_running_aggregates(
        positive_totals.withColumn("shortfall", -col("amount")),
        [],
        ["shortfall", "product_id"],
        products_ahead=sum_before(lit(1)),
        amount_ahead=sum_before("amount"),
    )
    class_exprs = [
        when(col("amount_ahead") * 100 < grand_total * limit, name)
        for name, limit in ABC_LIMITS.items()
    ]
    classified = ranked.select(
        "product_id",
        "amount",
        (col("products_ahead") + 1).alias("position"),
        safe_divide(col("amount_ahead") + col("amount"), grand_total).alias(
            "cumulative_share"
        ),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )
    return union_all(
        [
            classified,
            products.filter("amount <= 0").withColumn("abc_class", lit("none")),
        ]
    )
