"""Test each report against hand-calculated results for a small retail dataset. All names are fictional."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from starloom import reports
from tests.support import APR, assert_same_rows, landed, write_landing

# Each receipt is (store id, customer id, timestamp, {product id: amount}).
RECEIPTS = [
    (1, 1, datetime(2023, 2, 10), {1: 10, 2: 10}),
    (1, 1, datetime(2024, 1, 10), {1: 35, 2: 5}),
    (1, 2, datetime(2024, 2, 10), {1: 25, 2: 2, 3: 3}),
    (2, None, datetime(2024, 2, 20), {1: 10}),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    line_items = [
        (store, product, customer, sale_ts, 1, Decimal(amount), Decimal(1))
        for store, customer, sale_ts, amounts in RECEIPTS
        for product, amount in amounts.items()
    ]
    tables = {
        "src_country": [(7, "Upland")],
        "src_region": [(5, 7, "North")],
        "src_store": [(1, 5, "Corner"), (2, 99, "Stray")],
        "src_category": [(8, "Drinks")],
        "src_subcategory": [(6, 8, "Tea")],
        "src_product": [
            (1, 6, "Mint"),
            (2, 6, "Sage"),
            (3, None, "Cup"),
            (4, 6, "Nettle"),
        ],
        "src_customer": [
            (1, "Ana", None, "Berg", "1 Low Road"),
            (2, "Jo", None, "Li", None),
        ],
        "src_sales": [
            (sale_id, *line_item) for sale_id, line_item in enumerate(line_items, 1)
        ],
    }
    extracts = {name: landed({APR: rows}) for name, rows in tables.items()}
    return write_landing(tmp_path_factory.mktemp("shop"), [APR], **extracts)


def test_rollup_totals_reconcile_at_every_level_with_unknown_region(spark, shop):
    february = reports.location_sales_rollup(spark, shop).filter("month = '2024-02'")
    assert_same_rows(
        february.select("level", "country_id", "region_id", "store_id", "amount"),
        [
            ("store", 7, 5, 1, 30),
            ("store", None, None, 2, 10),
            ("region", 7, 5, None, 30),
            ("region", None, None, None, 10),
            ("country", 7, None, None, 30),
            ("country", None, None, None, 10),
            ("all", None, None, None, 40),
        ],
    )


def test_cube_counts_distinct_customers_per_cell(spark, shop):
    by_year = reports.country_category_cube(spark, shop).filter(
        "NOT by_country AND NOT by_category"
    )
    assert_same_rows(
        by_year.select("year", "sale_count", "customers", "amount", "discount_rate"),
        [(2023, 2, 1, 20, 0.1), (2024, 6, 2, 80, 0.075), (None, 8, 2, 100, 0.08)],
    )


def test_growth_compares_calendar_months(spark, shop):
    assert_same_rows(
        reports.store_month_growth(spark, shop),
        [
            (1, "2023-02", 20, None, None, None, 20, 1),
            (1, "2024-01", 40, None, None, None, 40, 1),
            (1, "2024-02", 30, 40, 20, -0.25, 70, 1),
            (2, "2024-02", 10, None, None, None, 10, 2),
        ],
    )


def test_top_products_breaks_ties_by_lowest_id(spark, shop):
    top_products = reports.top_products_by_region(spark, shop, places=1).select(
        "month", "product_desc", "amount"
    )
    assert_same_rows(
        top_products,
        [("2023-02", "Mint", 10), ("2024-01", "Mint", 35), ("2024-02", "Mint", 25)],
    )


def test_abc_class_ends_exactly_at_threshold(spark, shop):
    assert_same_rows(
        reports.product_abc_classes(spark, shop),
        [
            (1, 80, 1, 0.8, "A"),
            (2, 17, 2, 0.97, "B"),
            (3, 3, 3, 1.0, "C"),
            (4, 0, None, None, "none"),
        ],
    )


def test_customer_rfm_scores_and_cohort_retention(spark, shop):
    assert_same_rows(
        reports.customer_rfm_scores(spark, shop),
        [(1, 82, 2, 60, 1, 3, 3), (2, 51, 1, 30, 3, 1, 1)],
    )
    assert_same_rows(
        reports.customer_cohort_retention(spark, shop),
        [
            ("2023-02", 0, 1, 1, 1.0, 20),
            ("2023-02", 11, 1, 1, 1.0, 40),
            ("2024-02", 0, 1, 1, 1.0, 30),
        ],
    )


def test_basket_reports_compute_pair_and_itemset_support(spark, shop):
    assert_same_rows(
        reports.basket_product_pairs(spark, shop), [(1, 2, 3, 4, 3, 0.75, 1.0)]
    )
    assert_same_rows(
        reports.basket_frequent_itemsets(spark, shop, min_baskets=2),
        [([1], 1, 4, 1.0), ([2], 1, 3, 0.75), ([1, 2], 2, 3, 0.75)],
    )


def test_unknown_hierarchy_level_and_its_ancestors_are_null(spark, shop):
    assert_same_rows(
        reports.product_hierarchy_flat(spark, shop).filter("product_id > 2"),
        [
            (3, "Cup", None, None, None, None, False),
            (4, "Nettle", 6, "Tea", 8, "Drinks", True),
        ],
    )
    wide_df = reports.sales_wide_table(spark, shop).filter("id >= 7")
    assert_same_rows(
        wide_df.select(
            "store_desc",
            "country_desc",
            "category_desc",
            "customer_last_name",
            "net_amount",
        ),
        [("Corner", "Upland", None, "Li", 2), ("Stray", None, "Drinks", None, 9)],
    )
    paths = reports.store_hierarchy_history(spark, shop).select(
        "store_desc", "country_desc", "path_active"
    )
    assert_same_rows(paths, [("Corner", "Upland", True), ("Stray", None, False)])
