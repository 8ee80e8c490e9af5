"""Resolve sales to dimension versions, upsert them into the fact table, and compute monthly totals."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    getbit,
    isnotnull,
    isnull,
    lead,
    lit,
    when,
)

from starloom.functions.clock import month_label, month_start
from starloom.functions.compare import differs, hash_columns
from starloom.functions.money import sum_or_null
from starloom.model import (
    CUSTOMER,
    FACT_CHANGES,
    FACT_SCHEMA,
    PRODUCT,
    SALES,
    STORE,
    INTEGER_TOTAL,
    Entity,
)
from starloom.operators.joins import lookup, lookup_optional, flag_known_keys
from starloom.operators.keys import (
    compute_surrogate_key,
    assign_key_bucket,
    with_surrogate_keys,
)
from starloom.operators.rows import explode_range, get_latest_rows, union_all
from starloom.operators.sieves import flag_bloom_matches, build_bloom_filter

_UPDATE_COLUMNS = [*SALES.link_keys, *SALES.values]


def resolve_sales(
    extract: DataFrame, dimension_keys: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Deduplicate sales and add their active store, product and customer keys and a reject ``reason``.

    Returns the latest row per id, plus each distinct row with a null id. ``row_count`` is the
    number of extract rows that each output row represents.
    """
    # Deduplicate first: duplicates compress so well that a join would not detect the skew they cause.
    return with_version_keys(deduplicate_sales(extract), dimension_keys)


def deduplicate_sales(extract: DataFrame) -> DataFrame:
    """Return the latest row per id and each distinct null-id row, with the ``row_count`` each represents.

    Duplicates are detected from the ids alone, so only possible duplicates are shuffled as full rows.
    """
    dedup_keys = ["_number", "_is_row"]
    keyed = extract.selectExpr(
        "*", "coalesce(id, row_id) AS _number", "id IS NULL AS _is_row"
    )
    duplicate_ids = keyed.groupBy("_number").count().filter("count > 1")
    flagged = flag_bloom_matches(
        keyed, "_number", build_bloom_filter(duplicate_ids, "_number"), "_may_repeat"
    )
    deduplicated = get_latest_rows(
        flagged.filter("_may_repeat"), dedup_keys, row_count=count("*")
    )
    unique_rows = flagged.filter("NOT _may_repeat AND _number IS NOT NULL").withColumn(
        "row_count", lit(1)
    )
    return deduplicated.unionByName(unique_rows).drop(*dedup_keys, "_may_repeat")


def find_merge_candidate_ids(
    target: DataFrame, extract: DataFrame, closed_versions: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Build a Bloom filter of the ids that a run must resolve and merge, shuffling only ids and hashes.

    All other ids are unchanged, so merging them would be a no-op: each has exactly one extract row, equal
    to its fact, and that fact references none of the ``closed_versions`` and has no unresolved customer.
    """
    facts = target.selectExpr(
        "*", "customer_id IS NULL OR customer_id_sk IS NOT NULL AS is_current"
    )
    for link in SALES.links:
        flagged = flag_bloom_matches(
            facts,
            link.key_column,
            build_bloom_filter(closed_versions[link], "id_sk"),
            "is_closed",
        )
        facts = flagged.withColumn(
            "is_current", expr("is_current AND NOT is_closed")
        ).drop("is_closed")
    row_hash = hash_columns(SALES.values)
    # A sale whose id exceeds all existing ids, as in an initial load, has no fact to compare against.
    may_exist = coalesce(
        col("id") <= target.agg(F.max("source_id")).scalar(), lit(False)
    )
    source_hashes = extract.filter(may_exist).select(
        "id", row_hash.alias("content"), lit(1).alias("weight")
    )
    # An id has at most one fact, so the weights sum to zero only for a current fact and a single sale.
    all_hashes = source_hashes.union(
        facts.select(
            "source_id",
            when(col("is_current"), row_hash).otherwise(0),
            expr("if(is_current, -1, 1)"),
        )
    )
    id_status = all_hashes.groupBy("id").agg(
        expr("sum(weight) = 0 AND bit_xor(content) = 0 AS is_settled")
    )
    return build_bloom_filter(
        union_all([id_status.filter("NOT is_settled"), extract.filter(~may_exist)]),
        "id",
    )


def split_merge_candidates(
    df: DataFrame, id_column: str, candidate_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split sales or facts into merge candidates and unchanged rows.

    Candidates match the Bloom filter from ``find_merge_candidate_ids`` or have a null id.
    """
    flagged = flag_bloom_matches(df, id_column, candidate_filter, "_caught")
    is_candidate = col("_caught") | isnull(id_column)
    return flagged.filter(is_candidate).drop("_caught"), flagged.filter(
        ~is_candidate
    ).drop("_caught")


def with_version_keys(
    sales: DataFrame, dimension_keys: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Add each sale's store, product and customer surrogate keys, and its reject ``reason``, if any."""
    sales = lookup_optional(sales, dimension_keys[CUSTOMER], CUSTOMER.id_column)
    # The store dimension is small and needs no shuffle, so join it last to avoid carrying its key through one.
    for dimension in (PRODUCT, STORE):
        sales = lookup(sales, dimension_keys[dimension], dimension.id_column)
    return sales.withColumn(
        "reason", _reject_reason(isnotnull("store_id_sk"), isnotnull("product_id_sk"))
    )


def expand_null_id_duplicates(resolved: DataFrame) -> DataFrame:
    """Restore the duplicates of null-id sales, numbered by ``copy_no``. Sales with an id stay deduplicated."""
    needs_expansion = expr("id IS NULL AND row_count > 1")
    return union_all(
        [
            resolved.filter(~needs_expansion),
            explode_range(resolved.filter(needs_expansion), "row_count", "copy_no"),
        ]
    )


def with_reject_reason(
    sales: DataFrame, store_ids: DataFrame, missing_products: DataFrame
) -> DataFrame:
    """Add the same reject ``reason`` as ``resolve_sales``, using known store ids and missing product ids."""
    flagged = flag_known_keys(
        flag_known_keys(sales, store_ids, "_has_store"),
        missing_products,
        "_lacks_product",
    )
    reason = _reject_reason(col("_has_store"), ~col("_lacks_product"))
    return flagged.select(*sales.columns, reason.alias("reason"))


def merge_facts(
    target: DataFrame,
    valid_sales: DataFrame,
    load_ts: Column,
    key_offset: Column,
    unchanged: DataFrame | None = None,
) -> DataFrame:
    """Upsert resolved sales into the fact table.

    A matched fact takes its sale's dimension keys and measures, including nulls, and keeps its surrogate
    key and load date. Facts whose sale is missing or rejected are left as is; nothing is ever deleted.
    Sales with a null id never match, so every run inserts them.

    The fact table is scanned once and shuffled once. Facts and sales are partitioned by surrogate key bucket
    and sorted so that each fact directly precedes its sale; one pass then matches, compares and assigns keys.

    Args:
        target: The fact table, excluding the ``unchanged`` facts.
        valid_sales: The rows from ``resolve_sales`` that have no reject reason.
        load_ts: The load date of new facts.
        key_offset: An upper bound on the surrogate keys in the fact table.
        unchanged: Facts known to equal their sale, which ``valid_sales`` may then omit. They are returned as is.
            Only their ids are shuffled, to hold their bucket positions, so that new keys are the same either way.
    """
    unchanged = target.limit(0) if unchanged is None else unchanged
    # Null-id rows are distributed by a fallback number; copy_no stops them sorting between a fact and its sale.
    values_struct = f"struct({', '.join(_UPDATE_COLUMNS)})"
    facts = target.selectExpr(
        *(
            name
            for name in FACT_SCHEMA.names
            if name not in ("source_id", *_UPDATE_COLUMNS)
        ),
        "coalesce(source_id, id_sk) AS number",
        "if(source_id IS NULL, -1L, 0L) AS copy_no",
        f"{values_struct} AS old",
    )
    sales = expand_null_id_duplicates(valid_sales).selectExpr(
        "coalesce(id, row_id) AS number",
        "coalesce(copy_no, if(id IS NULL, 1L, 0L)) AS copy_no",
        f"{values_struct} AS new",
    )
    placeholders = unchanged.selectExpr("source_id AS number", "0L AS copy_no")
    window = Window.partitionBy("lane").orderBy("number", "copy_no", desc("id_sk"))

    def has_same_id(offset: int) -> Column:
        return coalesce(
            col("source_id") == lead("source_id", offset).over(window), lit(False)
        )

    # The bucket and id can be derived from the number, so compute them after the shuffle to reduce its size.
    bucket = assign_key_bucket(["number", "copy_no"])
    sale_id = expr("if(copy_no = 0, number, NULL)")
    combined = (
        union_all([facts, sales, placeholders])
        .repartition(bucket)
        .withColumns({"lane": bucket, "source_id": sale_id})
    )
    sale = when(has_same_id(1), lead("new").over(window)).otherwise(col("new"))
    is_placeholder = isnull("old") & isnull("new")
    position = F.sum(when(is_placeholder, 2).otherwise(1)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    new_key = compute_surrogate_key(col("lane"), position, key_offset)
    paired = combined.withColumns(
        {"new": sale, "taken": has_same_id(-1) | is_placeholder, "new_key": new_key}
    ).filter("NOT taken")
    flagged = paired.withColumns({"flags": _change_flags(), "now": load_ts})
    updates = {
        "id_sk": "coalesce(id_sk, new_key)",
        **{
            name: f"if(new IS NULL, old.{name}, new.{name})" for name in _UPDATE_COLUMNS
        },
        "load_date": "if(old IS NULL, now, load_date)",
        "updated_ts": "if(flags > 0, now, updated_ts)",
        "change_flags": "if(flags > 0, flags, change_flags)",
    }
    merged = flagged.selectExpr(
        *(f"{updates.get(name, name)} AS {name}" for name in FACT_SCHEMA.names)
    )
    return merged.unionByName(unchanged)


def count_changes(merged: DataFrame, load_ts: Column) -> DataFrame:
    """Return one row with the number of facts per change type for the merge at ``load_ts``."""
    flags = {
        name: getbit("change_flags", lit(bit)) == 1
        for bit, name in enumerate(FACT_CHANGES)
    }
    return merged.filter(col("updated_ts") == load_ts).agg(
        *(count_if(flags[name]).alias(name) for name in flags)
    )


def month_store_totals(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute exact ``amount``, ``discount`` and ``sale_count`` totals per month and store id.

    Null transaction times are grouped under a null month. Callers join stores to these totals instead of
    to the sales, so a high-volume store contributes only one row per month to the join.
    """
    totals = sales.groupBy(
        *extra_keys, month_start("transaction_time").alias("month"), "store_id"
    ).agg(
        count("*").alias("sale_count"),
        sum_or_null("amount").alias("amount"),
        sum_or_null("discount").alias("discount"),
    )
    return totals.withColumn("month", month_label("month"))


def build_aggregate_rows(
    sales: DataFrame, store_keys: DataFrame, key_offset: Column
) -> DataFrame:
    """Build the rows a run appends to the aggregate table: totals for active stores, in whole currency units.

    Totals come from the extract rather than the fact table, so they include duplicates and unknown products.
    """
    totals = lookup(month_store_totals(sales), store_keys, "store_id", "inner")
    integer_totals = {
        name: col(name).cast(INTEGER_TOTAL) for name in ("amount", "discount")
    }
    return with_surrogate_keys(totals, ["month", "store_id"], key_offset).withColumns(
        integer_totals
    )


def _reject_reason(store_known: Column, product_known: Column) -> Column:
    """Return a sale's reject reason, or null if it is valid. An unknown customer never causes a rejection."""
    return (
        when(~store_known & ~product_known, "unknown_both")
        .when(~store_known, "unknown_store")
        .when(~product_known, "unknown_product")
    )


def _change_flags() -> Column:
    """Build the change bitmask: inserted, corrected at the source, or re-keyed to another version of the same id."""
    matched = isnotnull("old") & isnotnull("new")
    has_changed = partial(differs, "old", "new")
    version_changes = (
        has_changed([link.key_column]) & ~has_changed([link.id_column])
        for link in SALES.links
    )
    flags = [
        isnull("old"),
        *(matched & change for change in (has_changed(SALES.values), *version_changes)),
    ]
    return sum(flag.cast("int") * (1 << bit) for bit, flag in enumerate(flags))
