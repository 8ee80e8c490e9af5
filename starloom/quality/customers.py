"""Entity resolution: find and merge customers that appear under more than one id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, zeroifnull

from starloom.functions.money import sum_or_zero
from starloom.functions.text import normalize_for_matching
from starloom.model import CUSTOMER, MONEY_TOTAL, SALES
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup, lookup_optional
from starloom.operators.similarity import find_similar_pairs
from starloom.session import materialized, resolve_output_folder
from starloom.sources.landing import LandingZone
from starloom.sources.tables import publish

MATCH_KEY_COLUMNS = ["customer_first_name", "customer_last_name", "customer_address"]


def customer_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customer ids that have ever shared a name and address, directly or transitively.

    Matching uses the landed rows of all runs. Each cluster is identified by its smallest customer id.
    """
    customers = LandingZone(spark, source_dir).landed(CUSTOMER)
    match_keys = materialized(_build_match_keys(customers).distinct())
    # Linking each id to the smallest id with the same match key gives the same components as linking all pairs.
    min_ids = (
        match_keys.groupBy(*MATCH_KEY_COLUMNS)
        .agg(F.min("id").alias("a"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    components = connected_components(
        lookup(match_keys, min_ids, MATCH_KEY_COLUMNS, "inner").selectExpr(
            "a", "id AS b"
        )
    )
    memberships = materialized(components.toDF("customer_id", "component"))
    clusters = memberships.groupBy("component").agg(
        F.min("customer_id").alias("smallest"), count("*").alias("size")
    )
    customer_ids = customers.selectExpr("id AS customer_id").distinct()
    return customer_ids.join(
        lookup(memberships, clusters, "component"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(smallest, customer_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def customer_master_merge(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each cluster of duplicate customers into one master record, and reassign their sales to it.

    Each name and address column takes the latest non-blank value in the cluster. A master is
    active if any of its ids is in the latest extract. Three tables are published: ``customer_master``, the
    ``customer_master_map`` from ids to masters, and the current sales as ``sales_by_master``.
    """
    landing = LandingZone(spark, source_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    clusters = customer_duplicate_clusters(spark, source_dir).toDF(
        "customer_id", "master_id", "member_count"
    )
    master_map = publish(clusters, out_dir, "customer_master_map")
    sales = lookup_optional(
        landing.current(SALES), master_map.drop("member_count"), "customer_id"
    )
    totals = publish(sales, out_dir, "sales_by_master").groupBy("master_id")
    totals = totals.agg(
        count("*").alias("sale_count"), sum_or_zero("amount").alias("amount")
    )

    customers = lookup(
        landing.landed(CUSTOMER).withColumnRenamed("id", "customer_id"),
        master_map,
        "customer_id",
        "inner",
    )
    latest_non_blank_sql = (
        "max_by({0}, struct(run_ts, row_id)) FILTER (WHERE trim({0}) <> '') AS {0}"
    )
    master_records = customers.groupBy("master_id").agg(
        F.max("member_count").alias("member_count"),
        *(expr(latest_non_blank_sql.format(column)) for column in CUSTOMER.texts),
        bool_or(col("run_ts").eqNullSafe(landing.now)).alias("active_flag"),
    )
    merged = master_records.join(totals, "master_id", "left").withColumns(
        {
            "sale_count": zeroifnull("sale_count"),
            "amount": zeroifnull("amount").cast(MONEY_TOTAL),
        }
    )
    return publish(merged, out_dir, "customer_master")


def customer_fuzzy_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find current customers at the same address whose names are within an edit distance of two.

    Returns one row per pair for manual review before ids are merged. First and last names are trimmed
    and lowercased (ASCII only) for comparison. No pair is missed, however many customers share an address.
    """
    customers = _build_match_keys(
        LandingZone(spark, source_dir).current(CUSTOMER)
    ).selectExpr(
        "id",
        "customer_address AS block",
        "concat(customer_first_name, ' ', customer_last_name) AS text",
    )
    return find_similar_pairs(materialized(customers)).toDF(
        "customer_a", "customer_b", "distance"
    )


def _build_match_keys(customers: DataFrame) -> DataFrame:
    """Return each row's id and normalized match key. Keys with a blank field cannot identify anyone and are dropped."""
    complete_df = customers.filter(
        " AND ".join(f"trim({name}) <> ''" for name in MATCH_KEY_COLUMNS)
    )
    return complete_df.select(
        "id", *(normalize_for_matching(name).alias(name) for name in MATCH_KEY_COLUMNS)
    )
