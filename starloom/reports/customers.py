"""RFM (recency, frequency, monetary) scoring and cohort retention for known customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from starloom.functions.clock import (
    days_between,
    month_label,
    month_number,
    month_start,
)
from starloom.functions.money import safe_divide, sum_or_zero
from starloom.model import CUSTOMER, MONEY_TOTAL, SALES
from starloom.operators.joins import lookup
from starloom.operators.ordered import count_below
from starloom.session import materialized
from starloom.sources.landing import LandingZone

NUM_RFM_BUCKETS = 5

# The metric behind each score. Recency is negated so that higher is always better.
RFM_SCORE_EXPRS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every customer with purchases from 1 to 5 on recency, frequency and monetary value.

    Scores are based on the exact share of customers who rank lower, so ties get the same score.
    """
    customers = materialized(compute_rfm_metrics(LandingZone(spark, source_dir)))
    total_customers = customers.selectExpr("count(*)").scalar()
    metrics = customers.withColumns(
        {
            score: F.expr(expr).cast(MONEY_TOTAL)
            for score, expr in RFM_SCORE_EXPRS.items()
        }
    )
    unpivoted = metrics.unpivot(
        customers.columns, list(RFM_SCORE_EXPRS), "score", "merit"
    )
    ranks = count_below(unpivoted, ["score"], "merit").withColumn(
        "everyone", total_customers
    )
    buckets = ranks.selectExpr(
        "score", "merit", f"int(1 + {NUM_RFM_BUCKETS} * below div everyone) AS grade"
    )
    scored = lookup(unpivoted, buckets, ["score", "merit"])
    score_cols = [
        F.max(when(col("score") == score, col("grade"))).alias(score)
        for score in RFM_SCORE_EXPRS
    ]
    return scored.groupBy(*customers.columns).agg(*score_cols)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention and spend for each customer cohort.

    A known customer's cohort is the month of their first purchase. Returns one row per cohort and month
    with any purchases. ``retention`` is the share of the cohort that purchased in that month.
    """
    landing = LandingZone(spark, source_dir)
    sales = landing.current(SALES).filter("transaction_time IS NOT NULL")
    monthly_spend = sales.groupBy(
        "customer_id", month_start("transaction_time").alias("month")
    ).agg(F.sum("amount").alias("amount"))
    # Both windows have one row per month in each partition, regardless of purchase volume or cohort size.
    known_customer_spend = lookup(
        monthly_spend, landing.member_ids(CUSTOMER), "customer_id", "inner"
    )
    with_cohort = known_customer_spend.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_totals = with_cohort.groupBy("cohort", "month").agg(
        count("*").alias("customers"), sum_or_zero("amount").alias("amount")
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return cohort_totals.select(
        month_label("cohort").alias("cohort"),
        (month_number("month") - month_number("cohort")).alias("months_since"),
        "customers",
        cohort_size.alias("cohort_size"),
        safe_divide(col("customers"), cohort_size).alias("retention"),
        "amount",
    )


def customer_receipts(landing: LandingZone) -> DataFrame:
    """Return the total ``amount`` of each receipt with a non-null customer and transaction time."""
    sales = landing.current(SALES).filter(
        "customer_id IS NOT NULL AND transaction_time IS NOT NULL"
    )
    return sales.groupBy("customer_id", "store_id", "transaction_time").agg(
        F.sum("amount").alias("amount")
    )


def compute_rfm_metrics(landing: LandingZone) -> DataFrame:
    """Compute days since the last receipt, receipt count and total spend per known customer, as of the latest run."""
    receipts = customer_receipts(landing).filter(col("transaction_time") <= landing.now)
    metrics = receipts.groupBy("customer_id").agg(
        days_between(F.max("transaction_time"), landing.now).alias("recency_days"),
        count("*").alias("frequency"),
        sum_or_zero("amount").alias("monetary"),
    )
    return metrics.join(landing.member_ids(CUSTOMER), "customer_id")
