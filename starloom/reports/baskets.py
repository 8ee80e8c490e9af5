"""Market basket analysis. A basket is the set of products sold on one receipt, excluding returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from starloom.model import SALES
from starloom.operators.itemsets import find_frequent_itemsets, find_pair_occurrences
from starloom.operators.joins import lookup
from starloom.session import materialized
from starloom.sources.landing import LandingZone


def basket_product_pairs(
    spark: SparkSession, source_dir: str, min_baskets: int = 3
) -> DataFrame:
    """List the product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift.

    ``confidence`` is the share of the first product's baskets that also contain the second. A ``lift``
    above 1 means that the two co-occur more often than expected if they were independent.
    """
    basket_items = _get_basket_items(LandingZone(spark, source_dir))
    total_baskets = basket_items.selectExpr("double(count(DISTINCT group))").scalar()
    products = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    occurrences = find_pair_occurrences(
        lookup(basket_items, products, "item", "semi"), min_baskets
    )
    pair_counts = (
        occurrences.groupBy("item_a", "item_b")
        .count()
        .toDF("product_a", "product_b", "pair_baskets")
    )
    pairs = pair_counts.filter(col("pair_baskets") >= min_baskets)
    for side in "ab":
        pairs = lookup(
            pairs,
            products.toDF(f"product_{side}", f"{side}_baskets"),
            f"product_{side}",
        )
    confidence = col("pair_baskets") / col("a_baskets")
    return pairs.select(
        *pair_counts.columns,
        "a_baskets",
        "b_baskets",
        confidence.alias("confidence"),
        (
            col("pair_baskets") * total_baskets / expr("double(a_baskets) * b_baskets")
        ).alias("lift"),
    )


def basket_frequent_itemsets(
    spark: SparkSession,
    source_dir: str,
    min_baskets: int = 5,
    support_denominator: int = 5000,
) -> DataFrame:
    """List the frequent product itemsets of any size.

    An itemset must appear in at least ``min_baskets`` baskets and have support of at least
    ``1 / support_denominator``.
    """
    basket_items = _get_basket_items(LandingZone(spark, source_dir))
    total_baskets = basket_items.select("group").distinct().count()
    threshold = max(
        min_baskets, (total_baskets + support_denominator - 1) // support_denominator
    )
    return find_frequent_itemsets(basket_items, threshold).selectExpr(
        "items AS products",
        "size(items) AS set_size",
        "group_count AS baskets",
        f"group_count / {total_baskets} AS support",
    )


def _get_basket_items(landing: LandingZone) -> DataFrame:
    """Return one row per distinct basket (``group``) and product (``item``)."""
    sales = landing.current(SALES).filter(
        "quantity > 0 AND transaction_time IS NOT NULL"
    )
    line_items = sales.selectExpr(
        "struct(transaction_time, store_id, customer_id) AS group", "product_id AS item"
    )
    return materialized(line_items.distinct())
