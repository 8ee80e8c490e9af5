"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from starloom.reports import (
    approx_amount_quantiles,
    approx_distinct_customers,
    approx_hot_keys,
)
from starloom.reports.sketches import QUANTILES
from tests.support import (
    JAN,
    query_duckdb,
    assert_matches_sql_definition,
    assert_same_rows,
    landed,
    write_landing,
)

EXACT_BUYERS_SQL = """
    SELECT ['store_month', 'store', 'month', 'all'][grouping(store_id, month) + 1], store_id, month,
        count(*), count(DISTINCT customer_id)
    FROM (SELECT *, strftime(transaction_time, '%Y-%m') AS month FROM latest_sales)
    WHERE customer_id IS NOT NULL AND month IS NOT NULL
    GROUP BY CUBE (store_id, month)
"""
SORTED_RECEIPTS_SQL = """
    SELECT store_id, list(total ORDER BY total)
    FROM (
        SELECT store_id, sum(amount) AS total
        FROM current_sales
        WHERE amount IS NOT NULL AND transaction_time IS NOT NULL
        GROUP BY store_id, transaction_time, customer_id
    )
    GROUP BY ROLLUP (store_id)
"""


@pytest.mark.parametrize("landing", ["large", "dirty"])
def test_approx_distinct_customers_is_within_five_percent(spark, landings, landing):
    exact_counts = {
        row[:4]: row[4] for row in query_duckdb(landings[landing], EXACT_BUYERS_SQL)
    }
    estimates = {
        row[:4]: row[4]
        for row in approx_distinct_customers(spark, landings[landing]).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[group] - exact_count) <= max(exact_count * 0.05, 1)
        for group, exact_count in exact_counts.items()
    )


@pytest.mark.parametrize("landing", ["large", "dirty"])
def test_approx_quantiles_are_receipt_totals_within_one_percent_rank_error(
    spark, landings, landing
):
    receipt_totals = dict(query_duckdb(landings[landing], SORTED_RECEIPTS_SQL))
    quantile_rows = approx_amount_quantiles(spark, landings[landing]).collect()
    assert_same_rows(
        [row[:2] for row in quantile_rows],
        [(store_id, len(totals)) for store_id, totals in receipt_totals.items()],
    )
    for row in quantile_rows:
        totals = receipt_totals[row.store_id]
        for name, quantile in QUANTILES.items():
            assert row[name] in totals
            assert bisect_left(totals, row[name]) <= (quantile + 0.01) * len(totals) + 1
            assert (
                bisect_right(totals, row[name]) >= (quantile - 0.01) * len(totals) - 1
            )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, landings):
    assert_matches_sql_definition(
        approx_hot_keys(spark, landings["large"]), approx_hot_keys, landings["large"]
    )


def test_finds_hot_key_when_most_customer_ids_are_null(spark, tmp_path):
    customer_ids = [7] * 10 + list(range(100, 1090)) + [None] * 50_000
    sales = landed(
        {
            JAN: [
                (None, 1, 1, customer_id, None, 1, Decimal(1), None)
                for customer_id in customer_ids
            ]
        }
    )
    hot_keys_df = approx_hot_keys(spark, write_landing(tmp_path, src_sales=sales))
    assert_same_rows(
        hot_keys_df.filter("column_name = 'customer_id'"),
        [("customer_id", 7, 10, 1000)],
    )
