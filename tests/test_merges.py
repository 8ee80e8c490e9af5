"""Unit tests for the dimension merge, fact merge and aggregation rules."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from itertools import product

from pyspark.sql.functions import lit

from starloom.functions.clock import instant
from starloom.model import (
    COUNTRY,
    CUSTOMER,
    FACT_SCHEMA,
    REGION,
    SALES,
    STORE,
    version_schema,
)
from starloom.operators.dimension_merge import (
    merge_extract,
    merge_into_damaged,
    resolve_parents,
)
from starloom.operators.fact_merge import (
    build_aggregate_rows,
    expand_null_id_duplicates,
    merge_facts,
    resolve_sales,
)
from starloom.operators.keys import with_surrogate_keys
from tests.support import FEB, JAN, assert_same_rows, collect_tuples

LAST_KEY = 10_000
COUNTRY_KEYS = {1: 101, 2: 102}


def make_key_lookup(spark, dimension, keys: dict):
    return spark.createDataFrame(
        list(keys.items()),
        f"{dimension.id_column} bigint, {dimension.key_column} bigint",
    )


def run_merge(
    spark, merge_fn, dimension, active: list[tuple], extract: list[tuple]
) -> list[tuple]:
    """Run the February merge and return the versions, with each new surrogate key replaced by None."""
    target_df = spark.createDataFrame(
        [(*row, JAN, None, True) for row in active], version_schema(dimension)
    )
    source_df = spark.createDataFrame(
        [(row_id, *row) for row_id, row in enumerate(extract)], dimension.staging_schema
    )
    resolved_df = resolve_parents(
        source_df, dimension, make_key_lookup(spark, COUNTRY, COUNTRY_KEYS)
    )
    merged = collect_tuples(
        merge_fn(target_df, resolved_df, dimension, instant(FEB), lit(LAST_KEY))
    )
    assert len({key for key, *_ in merged}) == len(merged)
    return [(key if key <= LAST_KEY else None, *rest) for key, *rest in merged]


def reference_merge(active: list[tuple], extract: list[tuple]) -> list[tuple]:
    """Merge regions in four plain Python passes: close missing, update renamed, close reparented, insert the rest."""
    source = {
        source_id: (COUNTRY_KEYS.get(country_id), description)
        for source_id, country_id, description in extract
    }
    rows = [[*row, JAN, None, True] for row in active]

    def sql_not_equal(left, right) -> bool:
        return None not in (left, right) and left != right

    for row in rows:
        if row[1] not in source:
            row[5:] = FEB, False
    for row in rows:
        if row[6] and sql_not_equal(row[3], source[row[1]][1]):
            row[2:5] = *source[row[1]], FEB
    for row in rows:
        if row[6] and sql_not_equal(row[2], source[row[1]][0]):
            row[5:] = FEB, False
    active_ids = {row[1] for row in rows if row[6]}
    inserted = [
        (None, source_id, *source[source_id], FEB, None, True)
        for source_id in source.keys() - active_ids
    ]
    return [*map(tuple, rows), *inserted]


STORED_STATES = list(product([101, 102, None], ["North", "north", None]))
EXTRACTED_STATES = [None, *product([1, 2, 99, None], ["North", "north", None])]


def test_parent_change_creates_version_unless_also_renamed(spark):
    merged = run_merge(
        spark,
        merge_extract,
        REGION,
        [(1, 7, 101, "a"), (2, 8, 101, "a")],
        [(7, 2, "a"), (8, 2, "b")],
    )
    assert_same_rows(
        merged,
        [
            (1, 7, 101, "a", JAN, FEB, False),
            (None, 7, 102, "a", FEB, None, True),
            (2, 8, 102, "b", FEB, None, True),
        ],
    )


def test_single_pass_merge_matches_reference_for_all_states(spark):
    cases = list(enumerate(product([None, *STORED_STATES], EXTRACTED_STATES)))
    active = [
        (source_id, source_id, *stored) for source_id, (stored, _) in cases if stored
    ]
    extract = [
        (source_id, *extracted) for source_id, (_, extracted) in cases if extracted
    ]
    superseded = [(source_id, 2, "superseded") for source_id, *_ in extract]
    assert_same_rows(
        run_merge(spark, merge_extract, REGION, active, superseded + extract),
        reference_merge(active, extract),
    )


def test_duplicate_active_versions_merge_independently_for_all_states(spark):
    cases = list(enumerate(product(STORED_STATES, STORED_STATES, EXTRACTED_STATES)))
    active = [
        (2 * source_id + version, source_id, *case[version])
        for source_id, case in cases
        for version in (0, 1)
    ]
    extract = [(source_id, *case[2]) for source_id, case in cases if case[2]]
    assert_same_rows(
        run_merge(spark, merge_into_damaged, REGION, active, extract),
        reference_merge(active, extract),
    )


def test_change_from_or_to_null_is_applied_only_with_another_change(spark):
    # Names and addresses are fictional.
    active = [
        (1, 1, "Ana", None, "Berg", "Low Road"),
        (2, 2, "Ana", None, "Berg", "Low Road"),
    ]
    extract = [
        (1, None, "Jo", "Berg", "Low Road"),
        (2, None, "Jo", "Berg", "High Road"),
    ]
    assert_same_rows(
        run_merge(spark, merge_extract, CUSTOMER, active, extract),
        [(*active[0], JAN, None, True), (2, *extract[1], FEB, None, True)],
    )


def test_surrogate_keys_are_unique_above_last_key_and_independent_of_partitioning(
    spark,
):
    df = spark.range(200_000)
    baseline, repartitioned = (
        with_surrogate_keys(input_df, ["id"], lit(LAST_KEY))
        for input_df in (df, df.repartition(3))
    )
    assert baseline.selectExpr(
        "count(DISTINCT id_sk)", f"min(id_sk) > {LAST_KEY}"
    ).first() == (200_000, True)
    assert baseline.exceptAll(repartitioned).isEmpty()


def resolve_fact_keys(spark, extract: list[tuple]):
    """Resolve dimension keys for (row_id, id, store, product, customer, quantity) rows, mapping id 1 to key 11."""
    df = spark.createDataFrame(
        [(*row[:5], None, row[5], None, None) for row in extract], SALES.staging_schema
    )
    return resolve_sales(
        df, {dim: make_key_lookup(spark, dim, {1: 11}) for dim in SALES.links}
    )


def test_fact_merge_upserts_and_preserves_unmatched_rows(spark):
    fact_keys = [(1, 1), (2, 2), (3, 3), (7, None)]
    stored = [
        (key, sale_id, 5, 5, 5, None, 1, None, None, JAN, 1, 1, 1, JAN, 1)
        for key, sale_id in fact_keys
    ]
    extract = [
        (1, 1, 1, 1, 1, 8),
        (2, 1, 1, 1, 99, None),
        (3, 2, 1, 1, 1, 8),
        (4, 2, 1, 99, 1, 8),
        (5, 7, 1, 1, 1, 9),
        (7, None, 1, 1, None, 6),
        (7, None, 1, 1, None, 6),
    ]
    valid_df = resolve_fact_keys(spark, extract).filter("reason IS NULL")
    merged = collect_tuples(
        merge_facts(
            spark.createDataFrame(stored, FACT_SCHEMA),
            valid_df,
            instant(FEB),
            lit(LAST_KEY),
        )
    )
    assert len({key for key, *_ in merged}) == 7
    assert_same_rows(
        [(key if key <= LAST_KEY else None, *rest) for key, *rest in merged],
        [
            (1, 1, 11, 11, None, None, None, None, None, JAN, 1, 1, 99, FEB, 0b01110),
            *stored[1:],
            (None, 7, 11, 11, 11, None, 9, None, None, FEB, 1, 1, 1, FEB, 0b00001),
            *[
                (
                    None,
                    None,
                    11,
                    11,
                    None,
                    None,
                    6,
                    None,
                    None,
                    FEB,
                    1,
                    1,
                    None,
                    FEB,
                    0b00001,
                )
            ]
            * 2,
        ],
    )


def test_rejects_are_deduplicated_unless_id_is_null(spark):
    extract = (
        [(1, 1, 99, 1, 1, 0)] * 2
        + [(2, None, 1, 99, 1, 0)] * 3
        + [(3, None, 99, 99, 1, 0)]
    )
    assert_same_rows(
        expand_null_id_duplicates(resolve_fact_keys(spark, extract)).select(
            "row_id", "reason"
        ),
        [(1, "unknown_store"), *[(2, "unknown_product")] * 3, (3, "unknown_both")],
    )


def test_aggregate_rounds_half_away_from_zero_after_summing(spark):
    amounts = {
        datetime(2023, 1, 31, 23, 59): ["1.25", "1.25"],
        datetime(2023, 2, 1): ["-2.5"],
        None: ["0.49"],
    }
    rows = [
        (0, None, store, 1, None, sale_ts, 1, Decimal(amount), None)
        for sale_ts, values in amounts.items()
        for amount in values
        for store in (1, 99)
    ]
    totals = build_aggregate_rows(
        spark.createDataFrame(rows, SALES.staging_schema),
        make_key_lookup(spark, STORE, {1: 11}),
        lit(0),
    )
    assert_same_rows(
        totals.select("month", "store_id_sk", "amount", "discount"),
        [("2023-01", 11, 3, None), ("2023-02", 11, -3, None), (None, 11, 0, None)],
    )
