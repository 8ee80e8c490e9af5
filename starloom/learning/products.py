"""Count-based models for product classification and recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    isnotnull,
    lit,
    make_dt_interval,
    row_number,
    struct,
    when,
    xxhash64,
)

from starloom.functions.text import distinct_words
from starloom.model import CUSTOMER, PRODUCT, SALES, SUBCATEGORY
from starloom.operators.joins import lookup, lookup_exploded, flag_known_keys
from starloom.operators.ordered import sum_before, with_running_aggregates
from starloom.operators.rows import explode_range, get_latest_rows
from starloom.session import materialized
from starloom.sources.landing import LandingZone

# Pseudo-count added to each word's total, which lowers the confidence of rules based on rare words.
WORD_SMOOTHING = 2

HOLDOUT_DAYS = 90
# Each segment is smoothed with this many average customers, so small segments shrink toward global popularity.
PRIOR_CUSTOMERS = 70


def product_subcategory_suggestion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest a subcategory, from the description alone, for products that are new or have no valid one.

    The model is trained only on the first run's products, so new products with a
    ``known_subcategory_id`` can be used to measure its accuracy.
    """
    landing = LandingZone(spark, source_dir)
    valid_ids = landing.member_ids(SUBCATEGORY)
    initial_load = get_latest_rows(landing.extract(PRODUCT, landing.runs.first), ["id"])
    train_df = lookup(
        initial_load.filter("product_desc IS NOT NULL"),
        valid_ids,
        "subcategory_id",
        "semi",
    )
    flagged = flag_known_keys(
        flag_known_keys(landing.current(PRODUCT), valid_ids, "is_placed"),
        initial_load.select("id"),
        "is_original",
    )
    to_classify = flagged.filter("NOT (is_placed AND is_original)").selectExpr(
        "id AS product_id",
        "if(is_placed, subcategory_id, NULL) AS known_subcategory_id",
        "product_desc AS text",
    )
    predictions = label_by_words(
        to_classify,
        train_df.selectExpr("product_desc AS text", "subcategory_id AS label"),
    )
    return predictions.withColumnRenamed("label", "suggested_subcategory_id")


def product_recommendations(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    """Recommend products that are popular in each customer's segment and that the customer has not bought.

    Purchases from the last 90 days are held out for evaluation.
    """
    landing = LandingZone(spark, source_dir)
    cutoff = landing.now - make_dt_interval(lit(HOLDOUT_DAYS))
    sales = landing.current(SALES).filter(
        (col("quantity") > 0) & (col("transaction_time") < cutoff)
    )
    purchases = sales.select("customer_id", "product_id").dropna().distinct()
    valid_purchases = lookup(
        purchases, landing.member_ids(CUSTOMER), "customer_id", "semi"
    )
    products = landing.members(PRODUCT).select("product_id", "subcategory_id")
    return recommend(
        materialized(lookup(valid_purchases, products, "product_id", "inner")), places
    )


def label_by_words(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Replace each row's ``text`` with a ``label`` predicted by a decision list trained on ``train_df``.

    Each word maps to its most frequent label, and a text takes the label of its most reliable word.
    Text with no known words falls back to the majority label, and null text gets a null label. The
    remaining columns must uniquely identify each row.
    """
    word = explode_outer(distinct_words("text")).alias("word")
    counts = train_df.select("label", word).groupBy("word", "label").count()
    rules = get_latest_rows(
        counts,
        ["word"],
        ["count", "label"],
        reliability=F.max("count") / (F.sum("count") + WORD_SMOOTHING),
    )
    majority_label = (
        train_df.groupBy("label")
        .count()
        .selectExpr("max_by(label, (count, label))")
        .scalar()
    )
    key_cols = df.drop("text").columns
    matched_rules = lookup(
        df.select(*key_cols, isnotnull("text").alias("has_text"), word), rules, "word"
    )
    best_rules = matched_rules.groupBy(*key_cols, "has_text").agg(
        F.max(struct("reliability", "label")).alias("rule")
    )
    return best_rules.select(
        *key_cols,
        when(col("has_text"), coalesce("rule.label", majority_label)).alias("label"),
    )


def recommend(purchases: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` products that each customer has not yet bought.

    ``purchases`` has one row per customer and product, with the product's subcategory. A customer's
    segment (``taste``) is the subcategory from which they bought the most products. Products are ranked
    once per segment, and a customer who bought n products only needs the top n + ``places`` as
    candidates. The result is therefore exact without scoring every customer-product pair.
    """
    # Products without a subcategory also form a segment; hashing gives it a non-null join key.
    segment_counts = purchases.groupBy(
        "customer_id", xxhash64("subcategory_id").alias("taste")
    ).count()
    profiles = get_latest_rows(
        segment_counts,
        ["customer_id"],
        ["count", "taste"],
        depth=F.sum("count") + places,
    )
    customers = materialized(profiles.drop("count"))
    candidate_ranks = explode_range(customers, "depth", "rank")
    candidates = lookup_exploded(
        candidate_ranks,
        _rank_products_by_segment(purchases, customers),
        ["taste", "rank"],
    )
    unpurchased = candidates.join(purchases, ["customer_id", "product_id"], "anti")
    position = row_number().over(Window.partitionBy("customer_id").orderBy("rank"))
    return unpurchased.select(
        "customer_id", position.alias("position"), "product_id"
    ).filter(col("position") <= places)


def _rank_products_by_segment(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank products within each segment, to at least the maximum ``depth`` of its customers.

    A product's score is its buyer count in the segment plus ``PRIOR_CUSTOMERS`` times its global purchase
    rate. A product with no buyers in the segment can thus rank within that depth only if it does so globally.
    """
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    global_ranking = materialized(_with_rank(buyer_counts, [], "buyers"))
    max_depths = customers.groupBy("taste").agg(F.max("depth").alias("depth"))
    best_sellers = lookup_exploded(
        explode_range(max_depths, "depth", "rank"), global_ranking, "rank"
    )
    segment_purchases = lookup(purchases, customers, "customer_id").selectExpr(
        "taste", "product_id", "1 AS fans"
    )
    candidates = segment_purchases.union(
        best_sellers.selectExpr("taste", "product_id", "0")
    )
    segment_buyers = candidates.groupBy("taste", "product_id").agg(
        F.sum("fans").alias("fans")
    )
    score = (
        col("fans")
        + col("buyers") * PRIOR_CUSTOMERS / customers.selectExpr("count(*)").scalar()
    )
    scored = lookup(segment_buyers, global_ranking, "product_id").select(
        "taste", "product_id", score.alias("score")
    )
    return _with_rank(materialized(scored), ["taste"], "score")


def _with_rank(products: DataFrame, keys: list[str], score_col: str) -> DataFrame:
    negated = products.withColumn("_demerit", -col(score_col))
    ranked = with_running_aggregates(
        negated, keys, ["_demerit", "product_id"], _ahead=sum_before(lit(1))
    )
    return ranked.selectExpr(*products.columns, "_ahead + 1 AS rank")
