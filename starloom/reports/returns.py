"""Net sales with each return attributed to the month and store of its original sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from starloom.functions.clock import month_label
from starloom.functions.money import sum_or_zero
from starloom.model import MONEY_TOTAL, SALES
from starloom.operators.joins import lookup
from starloom.operators.matching import match_returns
from starloom.session import materialized
from starloom.sources.landing import LandingZone
from starloom.sources.tables import publish


def sales_return_matching(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each return to its original sale and attribute it to that sale's month and store.

    A return matches the customer's latest prior purchase of the product with enough remaining units. An
    unmatched return keeps its own month and store. The result has one row per return, with the net sales of
    its attributed month and store. The net sales of all months and stores are published as ``net_sales``.
    """
    lines = (
        LandingZone(spark, source_dir)
        .current(SALES)
        .withColumnRenamed("transaction_time", "time")
    )
    net_amount = expr("zeroifnull(amount) - zeroifnull(discount)").cast(MONEY_TOTAL)
    lines = materialized(
        lines.withColumn("net_amount", net_amount).drop("amount", "discount")
    )

    returns = lines.filter("quantity < 0").join(
        match_returns(lines, ["customer_id", "product_id"]), "id", "left"
    )
    returns = returns.selectExpr(
        "id AS return_id",
        "sale_id",
        "quantity",
        "net_amount",
        "coalesce(sale_id, id) AS id",
    )
    with_month = lines.withColumn("month", month_label("time"))
    attributed = materialized(
        lookup(
            returns, with_month.select("id", "store_id", "month"), "id", "inner"
        ).drop("id")
    )

    entry_cols = ["store_id", "month", "net_amount"]
    entries = (
        with_month.filter("(quantity < 0) IS NOT TRUE")
        .select(*entry_cols)
        .union(attributed.select(*entry_cols))
    )
    totals = entries.groupBy("store_id", "month").agg(
        sum_or_zero("net_amount").alias("month_net_sales")
    )
    # Use a struct as a null-safe join key: unlike plain columns, it matches even when month is null.
    join_key = struct("store_id", "month").alias("place")
    totals = publish(totals, out_dir, "net_sales").select(join_key, "month_net_sales")
    return lookup(attributed.select("*", join_key), totals, "place").drop("place")
