"""Data quality checks for sales: late arrivals, restatements, and missing or stale fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lead,
    row_number,
    struct,
    when,
)

from starloom.functions.clock import days_between, month_label, month_start
from starloom.functions.money import sum_or_zero
from starloom.model import MONEY, MONEY_TOTAL, PRODUCT, SALES, STORE
from starloom.operators.fact_merge import month_store_totals, with_reject_reason
from starloom.operators.joins import lookup, flag_known_keys
from starloom.operators.ordered import count_below
from starloom.operators.rows import union_all
from starloom.operators.successive import deduplicate_by_run_and_key
from starloom.session import materialized
from starloom.sources.landing import LandingZone

MIN_PRICES = 5
OUTLIER_FACTOR = 10


def month_store_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find runs that restate a store's totals for a month that had already ended by the previous run.

    Returns one row per run, month and store whose row count or amount differs from the previous run. These
    are previously reported figures changed by late, corrected or voided sales.
    """
    landing = LandingZone(spark, source_dir)
    totals = month_store_totals(
        landing.extracts(SALES).filter("transaction_time IS NOT NULL"), "run_ts"
    )
    known_store_totals = lookup(
        totals, landing.member_ids_by_run(STORE), ["run_ts", "store_id"], "semi"
    )
    # Emit each run's totals twice: as the new values for that run and as the old values for the next.
    stacked = known_store_totals.withColumn(
        "next_run", landing.runs.after()
    ).selectExpr(
        "stack(2, run_ts, true, next_run, false) AS (run_ts, is_new)",
        "month",
        "store_id",
        "sale_count",
        "amount",
    )
    closed_months = stacked.filter(col("month") < month_label(landing.runs.before()))
    is_new = col("is_new")
    sale_count = col("sale_count")
    amount = col("amount")
    compared = closed_months.groupBy("run_ts", "month", "store_id").agg(
        F.sum(when(~is_new, sale_count).otherwise(0)).alias("old_rows"),
        F.sum(when(is_new, sale_count).otherwise(0)).alias("new_rows"),
        sum_or_zero(when(~is_new, amount)).alias("old_amount"),
        sum_or_zero(when(is_new, amount)).alias("new_amount"),
    )
    restated = compared.filter("old_rows <> new_rows OR old_amount <> new_amount")
    return restated.withColumn(
        "amount_change", expr("new_amount - old_amount").cast(MONEY_TOTAL)
    )


def late_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count late-arriving sales per run and transaction month.

    A sale is late if it predates the run before the one in which it first appears. ``max_days_late``
    shows how long a month must stay open before its totals are reliable.
    """
    landing = LandingZone(spark, source_dir)
    # Bitwise NOT reverses the row_id order, so min_by picks the row that deduplication keeps in the first run.
    first_row = "min_by(struct(run_ts, store_id, transaction_time, amount), struct(run_ts, ~row_id)) AS sale"
    arrivals = (
        landing.extracts(SALES)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(expr(first_row))
        .select("sale.*")
    )
    late_sales = arrivals.filter(col("transaction_time") < landing.runs.before())
    monthly_totals = late_sales.groupBy(
        "run_ts", month_start("transaction_time").alias("month")
    ).agg(
        count("*").alias("late_sales"),
        sum_or_zero("amount").alias("late_amount"),
        count_distinct("store_id").alias("store_count"),
        F.max(days_between("transaction_time", "run_ts")).alias("max_days_late"),
    )
    return monthly_totals.withColumn("month", month_label("month"))


def fact_aggregate_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the latest run's aggregate with the fact rows it loads, per month and store.

    Unlike the fact table, the aggregate includes sales of unknown products and the extra rows of duplicate ids.
    """
    landing = LandingZone(spark, source_dir)
    extract = landing.latest(SALES).select(*SALES.columns)
    deduped = landing.current(SALES).union(extract.filter("id IS NULL"))
    deduped_totals = month_store_totals(
        flag_known_keys(deduped, landing.member_ids(PRODUCT), "loads"), "loads"
    )
    amount = col("amount")
    is_loadable = col("loads")
    totals = (
        union_all([month_store_totals(extract), deduped_totals])
        .groupBy("month", "store_id")
        .agg(
            sum_or_zero(when(is_loadable.isNull(), amount)).alias("aggregate_amount"),
            sum_or_zero(when(is_loadable, amount)).alias("fact_amount"),
            sum_or_zero(when(~is_loadable, amount)).alias("no_product_amount"),
        )
    )
    return lookup(totals, landing.member_ids(STORE), "store_id", "inner").select(
        *totals.columns,
        expr("aggregate_amount - fact_amount - no_product_amount")
        .cast(MONEY_TOTAL)
        .alias("surplus_amount"),
        expr("aggregate_amount = fact_amount AS balanced"),
    )


def fact_stale_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the fact rows that the latest run no longer refreshes, and why. The merge never deletes them.

    Returns one row per sale with its last loaded values. ``reason`` is ``deleted`` if the sale was removed
    from the source, and the latest run's reject reason otherwise.
    """
    landing = LandingZone(spark, source_dir)
    is_latest = col("run_ts") == landing.now
    loaded_or_latest = _sales_with_reject_reason(landing).filter(
        isnull("reason") | is_latest
    )
    # A loaded row is followed by another load (null reason), a rejection in the latest run, or no row (deleted).
    next_reason = lead("reason", default="deleted").over(
        Window.partitionBy("id").orderBy("run_ts")
    )
    stale = loaded_or_latest.withColumn("reason", next_reason).filter(
        ~is_latest & isnotnull("reason")
    )
    return stale.selectExpr(
        "id AS source_id",
        "run_ts AS last_loaded",
        "store_id",
        "product_id",
        "transaction_time",
        "amount",
        "reason",
    )


def late_dimension_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether initially rejected sales were recovered by a late-arriving dimension or a correction.

    Returns one row per such sale, with the run that first loaded it and the number of runs that rejected it
    until then. ``outcome`` is ``dimension_arrived``, ``sale_corrected`` or ``waiting``.
    """
    # Deduplication leaves one row per sale and run, which bounds the window size.
    sale_window = Window.partitionBy("id").orderBy("run_ts")
    unbounded = sale_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attempts = _sales_with_reject_reason(LandingZone(spark, source_dir)).withColumn(
        "attempt", row_number().over(sale_window)
    )
    success = when(
        isnull("reason"), struct("attempt", "run_ts", "store_id", "product_id")
    )
    history = attempts.withColumns(
        {
            "loaded": F.min(success).over(unbounded),
            "attempts": F.max("attempt").over(unbounded),
        }
    )
    outcome = (
        when(isnull("loaded"), "waiting")
        .when(
            expr("loaded.store_id = store_id AND loaded.product_id = product_id"),
            "dimension_arrived",
        )
        .otherwise("sale_corrected")
    )
    return history.filter("attempt = 1 AND reason IS NOT NULL").select(
        col("id").alias("source_id"),
        col("run_ts").alias("first_seen"),
        "store_id",
        "product_id",
        col("loaded.run_ts").alias("first_loaded"),
        expr("coalesce(loaded.attempt - 1, attempts) AS rejected_runs"),
        outcome.alias("outcome"),
    )


def sales_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag the sales whose unit price is over ten times, or under a tenth of, the product's exact median.

    These outliers are usually amounts entered with a misplaced decimal point. Uses the lower median and
    excludes products with fewer than five priced sales.
    """
    sales = (
        LandingZone(spark, source_dir)
        .current(SALES)
        .filter("quantity > 0 AND amount > 0")
    )
    prices = materialized(
        sales.select(
            "id",
            "product_id",
            expr("amount / quantity").cast(MONEY).alias("unit_price"),
        )
    )
    sale_counts = prices.groupBy("product_id").agg(count("*").alias("product_sales"))
    eligible_products = sale_counts.filter(col("product_sales") >= MIN_PRICES)
    medians = (
        lookup(
            count_below(prices, ["product_id"], "unit_price"),
            eligible_products,
            "product_id",
            "inner",
        )
        .filter("2 * below < product_sales AND product_sales <= 2 * (below + equal)")
        .selectExpr("product_id", "unit_price AS median_price", "product_sales")
    )
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * OUTLIER_FACTOR, "high").when(
        price * OUTLIER_FACTOR < median, "low"
    )
    compared = lookup(prices, medians, "product_id", "inner").select(
        "id",
        "product_id",
        "unit_price",
        "median_price",
        "product_sales",
        direction.alias("direction"),
    )
    return compared.filter("direction IS NOT NULL")


def _sales_with_reject_reason(landing: LandingZone) -> DataFrame:
    """Return each run's deduplicated sales with a non-null id, adding that run's reject ``reason``, if any."""
    deduped = deduplicate_by_run_and_key(landing.extracts(SALES), ["id"])
    return with_reject_reason(
        deduped, landing.member_ids_by_run(STORE), landing.missing_ids_by_run(PRODUCT)
    )
