"""Exact item co-occurrence counts for groups of any size.

Generating pairs is quadratic in the group size, so large groups get two optimizations. First, each
item's largest groups are deferred (prefix filtering, Chaudhuri, Ganti and Kaushik, ICDE 2006): a frequent
pair must also co-occur in some other group, and only pairs that do are looked up in the deferred groups.
Second, the remaining rows of large groups are paired with a tiled join, which spreads them across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number

from starloom.operators.groups import split_large_groups
from starloom.operators.joins import lookup, tiled_join
from starloom.operators.rows import union_all
from starloom.session import materialized

SMALL_GROUP = 64
MAX_DEFERRED_ITEMS = 8


def find_pair_occurrences(group_items: DataFrame, min_support: int) -> DataFrame:
    """Return each ``group`` containing ``item_a`` < ``item_b``, for all pairs in at least ``min_support`` groups.

    ``group_items`` has one row per ``group`` and ``item``. Infrequent pairs may also appear; filter them by count.
    """
    small, large = split_large_groups(group_items, ["group"], SMALL_GROUP, "group_size")
    pairs = (
        _alias_item(small, "item_a")
        .join(_alias_item(small, "item_b"), "group")
        .filter("item_a < item_b")
    )
    if large is None:
        return pairs

    # All items rank groups in the same order, so a pair misses no more groups than a single item defers.
    largest_first = Window.partitionBy("item").orderBy(desc("group_size"), "group")
    ranked = large.withColumn("rank", row_number().over(largest_first))
    deferred = materialized(
        ranked.filter(col("rank") <= min(min_support - 1, MAX_DEFERRED_ITEMS)).select(
            "group", "item"
        )
    )
    remaining = materialized(
        large.join(deferred, ["group", "item"], "anti").select("group", "item")
    )
    tiled_pairs = tiled_join(
        _alias_item(remaining, "item_a"), _alias_item(remaining, "item_b"), ["group"]
    )
    pairs = materialized(pairs.union(tiled_pairs.filter("item_a < item_b")))

    counts = pairs.groupBy("item_a", "item_b").count()
    candidates = counts.filter(col("count") >= min_support - MAX_DEFERRED_ITEMS).drop(
        "count"
    )

    def lookup_deferred(
        item_column: str, other_column: str, other_items: DataFrame
    ) -> DataFrame:
        candidate_groups = lookup(
            candidates, _alias_item(deferred, item_column), item_column, "inner"
        )
        return lookup(
            candidate_groups,
            _alias_item(other_items, other_column),
            ["group", other_column],
            "semi",
        )

    return union_all(
        [
            pairs,
            lookup_deferred("item_a", "item_b", remaining.union(deferred)),
            lookup_deferred("item_b", "item_a", remaining),
        ]
    )


def find_frequent_itemsets(group_items: DataFrame, min_support: int) -> DataFrame:
    """Return each sorted array of ``items`` found in at least ``min_support`` groups, with its ``group_count``.

    ``group_items`` has one row per ``group`` and ``item``. Itemsets grow by one item per pass: two frequent
    itemsets in the same group that differ only in their last item yield an occurrence of their union.
    """
    results = []
    occurrences = group_items.selectExpr("group", "array(item) AS items")
    while True:
        counts = occurrences.groupBy("items").agg(count("*").alias("group_count"))
        frequent = materialized(counts.filter(col("group_count") >= min_support))
        results.append(frequent)
        if frequent.isEmpty():
            return union_all(results)
        prefix_groups = lookup(occurrences, frequent, "items", "semi").selectExpr(
            "struct(group AS owner, slice(items, 1, size(items) - 1) AS stem) AS group",
            "items AS item",
        )
        occurrences = find_pair_occurrences(
            materialized(prefix_groups), min_support
        ).selectExpr(
            "group.owner AS group",
            "array_append(item_a, element_at(item_b, -1)) AS items",
        )


def _alias_item(group_items: DataFrame, alias: str) -> DataFrame:
    return group_items.selectExpr("group", f"item AS {alias}")
