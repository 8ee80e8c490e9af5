"""Tests for the side output tables that jobs publish and the invariants of job results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starloom import history, loads, reports
from starloom.history.maintenance import repair_validity
from starloom.model import ENTITIES, PRODUCT, SALES, version_schema
from starloom.plans.warehouse import Warehouse
from starloom.quality import (
    customer_master_merge,
    dq_multiple_active,
    dq_validity_intervals,
)
from starloom.reports.sketches import roll_up_sketches
from starloom.sources.tables import read_published
from tests.dirty import RUN_TIMESTAMPS, generate_dirty_tables
from tests.support import (
    FEB,
    JAN,
    query_duckdb,
    assert_same_rows,
    landed,
    collect_tuples,
    write_landing,
)


@pytest.fixture
def source(landings) -> str:
    return landings["dirty"]


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


def test_history_repair_passes_audits_and_is_idempotent(
    spark, source, out_dir, tmp_path
):
    history.product_history_repair(spark, source, out_dir)
    quarantined = read_published(spark, out_dir, "product_without_start")
    assert_same_rows(
        quarantined, query_duckdb(source, "FROM dwh_product WHERE start_date IS NULL")
    )

    repaired = read_published(spark, out_dir, "product_repaired").select(
        *version_schema(PRODUCT).names
    )
    assert repair_validity(repaired).filter("repaired").isEmpty()
    repaired_dir = write_landing(
        tmp_path / "mended", dwh_product=collect_tuples(repaired)
    )
    assert (
        dq_validity_intervals(spark, repaired_dir).isEmpty()
        and dq_multiple_active(spark, repaired_dir).isEmpty()
    )


def test_compacted_interval_spans_first_to_last_version(spark, out_dir, tmp_path):
    source = write_landing(
        tmp_path,
        dwh_subcategory=[
            (10, 5, None, "Tea", JAN, FEB, False),
            (11, 5, None, "Tea", FEB, None, True),
        ],
        dwh_product=[
            (1, 7, 10, "Mint", JAN, FEB, False),
            (2, 7, 11, "Mint", FEB, None, True),
        ],
    )
    history.product_history_compaction(spark, source, out_dir)
    assert_same_rows(
        read_published(spark, out_dir, "product_compacted"),
        [(1, 7, 11, "Mint", JAN, None, True, 2)],
    )
    assert_same_rows(
        read_published(spark, out_dir, "product_key_map"), [(1, 7, 1), (2, 7, 1)]
    )


def test_replaying_change_feed_reproduces_latest_extract(spark, source):
    snapshot = {}
    for _, sale_id, operation, *values in collect_tuples(
        history.sales_change_feed(spark, source).orderBy("run_ts")
    ):
        assert (snapshot.pop(sale_id, None) is None) == (operation == "insert")
        if operation != "delete":
            snapshot[sale_id] = (sale_id, *values)
    assert_same_rows(
        snapshot.values(),
        query_duckdb(source, "SELECT * EXCLUDE (row_id, run_ts) FROM current_sales"),
    )


def test_sales_surrogate_keys_are_contiguous_and_stable_across_runs(
    spark, source, tmp_path
):
    keys = collect_tuples(loads.surrogate_key_assignment(spark, source))
    assert sorted(key for _, key, _ in keys) == list(range(1, len(keys) + 1))
    earlier_source = write_landing(
        tmp_path, **{**generate_dirty_tables(seed=1), "runs": RUN_TIMESTAMPS[:2]}
    )
    assert set(
        collect_tuples(loads.surrogate_key_assignment(spark, earlier_source))
    ) < set(keys)


def test_month_overwrite_preserves_other_months_and_is_idempotent(
    spark, out_dir, tmp_path
):
    def make_sale(store_id: int, sale_ts, amount: int) -> tuple:
        return None, store_id, 1, None, sale_ts, 1, Decimal(amount), None

    source = write_landing(
        tmp_path,
        [JAN, FEB],
        src_store=landed({run: [(1, None, "A"), (2, None, "B")] for run in (JAN, FEB)}),
        src_sales=landed(
            {
                JAN: [
                    make_sale(1, None, 3),
                    make_sale(1, JAN, 4),
                    make_sale(2, JAN, 5),
                ],
                FEB: [make_sale(1, JAN, 6)],
            }
        ),
    )
    for _ in range(2):
        totals = loads.month_store_aggregate_replace(spark, source, out_dir)
        assert_same_rows(
            totals, [(None, 1, 3, None, JAN), ("2024-01", 1, 6, None, FEB)]
        )


def test_staging_and_temp_contain_only_latest_extract(spark, source, out_dir):
    loads.staging_layers_refresh(spark, source, out_dir)
    warehouse = Warehouse(spark, out_dir)
    assert all(len(table.versions()) == 1 for table in warehouse.tables(targets=()))
    for entity in ENTITIES:
        extract = query_duckdb(
            source, f"SELECT * EXCLUDE (run_ts) FROM latest_{entity.name}"
        )
        assert_same_rows(warehouse.temp[entity].read(), extract)


def test_rejects_are_partitioned_by_run_with_all_source_columns(
    spark, source, out_dir, tmp_path
):
    loads.sales_rejects(spark, source, out_dir)
    assert set(read_published(spark, out_dir, "sales_rejects").columns) == {
        *SALES.landed_schema.names,
        "reason",
    }
    assert len(list(tmp_path.glob("out/sales_rejects/*/run_ts=*"))) == len(
        RUN_TIMESTAMPS
    )


def test_wide_table_is_partitioned_by_month(spark, source, out_dir, tmp_path):
    month_count = (
        reports.sales_wide_table(spark, source, out_dir)
        .select("month")
        .distinct()
        .count()
    )
    assert len(list(tmp_path.glob("out/sales_wide/*/month=*"))) == month_count


def test_stored_sketches_reproduce_estimates_without_sales_data(spark, source, out_dir):
    estimates = collect_tuples(
        reports.approx_distinct_customers(spark, source, out_dir)
    )
    assert_same_rows(
        roll_up_sketches(read_published(spark, out_dir, "buyer_sketches")), estimates
    )


def test_master_record_uses_latest_non_blank_values_and_sales_of_all_merged_ids(
    spark, out_dir, tmp_path
):
    # Customers are fictional. Id 2 shares its match key with id 1 in January and with id 3 in February.
    customers = {
        JAN: [
            (1, "Ana", "M", "Berg", "Low Road"),
            (2, " ANA", None, "berg", "low road"),
            (4, "Jo", None, "Li", None),
        ],
        FEB: [
            (2, "Ana", " ", "Berg", "High Road"),
            (3, "ana", "", "Berg", "High Road"),
        ],
    }
    sales = [
        (sale_id, 1, 1, customer, JAN, 1, Decimal(5), None)
        for sale_id, customer in enumerate([1, 3, 99, None])
    ]
    source = write_landing(
        tmp_path,
        [JAN, FEB],
        src_customer=landed(customers),
        src_sales=landed({FEB: sales}),
    )
    assert_same_rows(
        customer_master_merge(spark, source, out_dir),
        [
            (1, 3, "ana", "M", "Berg", "High Road", True, 2, 10),
            (4, 1, "Jo", None, "Li", None, False, 0, 0),
        ],
    )
    master_map = read_published(spark, out_dir, "customer_master_map").select(
        "customer_id", "master_id"
    )
    assert_same_rows(master_map, [(1, 1), (2, 1), (3, 1), (4, 4)])
    remapped_sales = read_published(spark, out_dir, "sales_by_master").select(
        "id", "master_id"
    )
    assert_same_rows(remapped_sales, enumerate([1, 1, None, None]))


def test_reading_unpublished_table_raises(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        read_published(spark, out_dir, "sales_wide")
