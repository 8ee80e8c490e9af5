"""End-to-end warehouse load tests: load order, restarts, quality gates and audit tables."""

from __future__ import annotations

import logging
import shutil
from collections import Counter
from decimal import Decimal

import pytest

from starloom.definitions import get_sql_definition
from starloom.jobs import JOBS
from starloom.loads import (
    store_dimension_load,
    warehouse_catalog_publish,
    warehouse_late_run_backfill,
    warehouse_repeated_run,
    warehouse_restart_after_stop,
)
from starloom.model import (
    COUNTRY,
    CUSTOMER,
    MONTH_STORE,
    REGION,
    SALES,
    STORE,
    TARGETS,
    resolve_dependencies,
)
from starloom.plans.catalog import list_layer_tables
from starloom.plans.gates import (
    LoadStopped,
    refuse_findings,
    limit_close_percent,
    stop_before,
)
from starloom.plans.load import load_warehouse, roll_back_for_late_runs
from starloom.plans.warehouse import Warehouse
from starloom.quality.warehouse import (
    fact_changes_by_run,
    find_key_violations,
    warehouse_key_audit,
)
from starloom.sources.landing import LandingZone
from tests.support import (
    FEB,
    JAN,
    MAR,
    query_duckdb,
    assert_matches_sql_definition,
    assert_same_rows,
    connect,
    failing_write,
    landed,
    collect_tuples,
    collect_validated_rows,
    write_landing,
)

SALE = (1, 1, None, JAN, 1, Decimal(5), None)

# In February the region changes country, which cascades to its store, and the product changes subcategory.
TWO_RUNS = {
    "src_country": landed({run: [(1, "A"), (2, "B")] for run in (JAN, FEB)}),
    "src_region": landed({JAN: [(1, 1, "North")], FEB: [(1, 2, "North")]}),
    "src_store": landed({run: [(1, 1, "Corner")] for run in (JAN, FEB)}),
    "src_subcategory": landed(
        {run: [(1, None, "Tea"), (2, None, "Herbs")] for run in (JAN, FEB)}
    ),
    "src_product": landed({JAN: [(1, 1, "Mint")], FEB: [(1, 2, "Mint")]}),
    "src_sales": landed(
        {run: [(1, *SALE), (None, *SALE), (2, 99, *SALE[1:])] for run in (JAN, FEB)}
    ),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_landing(tmp_path_factory.mktemp("landing"), [JAN, FEB], **TWO_RUNS)


@pytest.fixture(scope="module")
def unbroken(spark, source) -> Warehouse:
    return load_warehouse(spark, source)


def collect_warehouse_rows(warehouse: Warehouse) -> list[tuple]:
    tables = [*warehouse.targets.values(), warehouse.rejects, warehouse.fact_changes]
    return [
        (table.name, *row) for table in tables for row in collect_tuples(table.read())
    ]


def copy_without_expirable_folders(warehouse: Warehouse, dest) -> Warehouse:
    """Copy a warehouse, excluding the folders that a retention policy may expire."""
    expired = {path.removeprefix("file:") for path in warehouse.superseded_folders()}
    root = warehouse.root.removeprefix("file:")
    shutil.copytree(
        root,
        dest,
        ignore=lambda parent, names: [
            name for name in names if f"{parent}/{name}" in expired
        ],
    )
    return Warehouse(warehouse.spark, str(dest))


def test_resolve_dependencies_returns_only_target_and_ancestors():
    assert resolve_dependencies([MONTH_STORE]) == [
        "country",
        "region",
        "store",
        MONTH_STORE,
    ]
    assert resolve_dependencies(["sales"]) == list(TARGETS[:-1])
    with pytest.raises(ValueError, match="unknown targets"):
        resolve_dependencies(["shop"])


def test_parent_change_cascades_to_child_dimensions_and_existing_facts(unbroken):
    stores = unbroken.numbered_versions(STORE)
    assert_same_rows(
        stores.select("version_no", "start_date", "close_date"),
        [(1, JAN, FEB), (2, FEB, None)],
    )
    facts = unbroken.read("sales").join(unbroken.version_labels(STORE), "store_id_sk")
    assert_same_rows(
        facts.select("source_id", "store_version", "load_date"),
        [(1, 2, JAN), (None, 1, JAN), (None, 2, FEB)],
    )


def test_restarted_load_matches_uninterrupted_load_including_keys(
    spark, source, unbroken, tmp_path
):
    root = str(tmp_path / "warehouse")
    warehouse = load_warehouse(
        spark, write_landing(tmp_path / "january", [JAN], **TWO_RUNS), root
    )

    with pytest.raises(LoadStopped):
        load_warehouse(spark, source, root, gates=[stop_before("product", FEB)])
    assert warehouse.has_reached("subcategory", FEB)
    assert not warehouse.has_reached("product", FEB) and not warehouse.has_reached(
        "sales", FEB
    )
    assert_same_rows(
        warehouse.read("product"), collect_tuples(unbroken.read("product", as_of=JAN))
    )

    for table in (
        "DWH_D_PRODUCT_LU",
        "SALES_REJECTS",
        "SALES_CHANGES",
        "DWH_F_AGG_SLS_PLC_MONTH_T",
    ):
        with failing_write(table), pytest.raises(OSError, match=table):
            load_warehouse(spark, source, root)
        assert not warehouse.has_reached(MONTH_STORE, FEB)

    assert_same_rows(
        collect_warehouse_rows(load_warehouse(spark, source, root)),
        collect_warehouse_rows(unbroken),
    )


def test_restart_restages_only_changed_extracts(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    tables = {"src_country": landed({JAN: [(1, "A")]})}
    for attempt, (name, version) in enumerate(
        [("North", 0), ("North", 0), ("South", 1)]
    ):
        source = write_landing(
            tmp_path / str(attempt),
            [JAN],
            **tables,
            src_region=landed({JAN: [(1, 1, name)]}) * 2,
        )
        with pytest.raises(LoadStopped):
            load_warehouse(
                spark, source, root, ["region"], [stop_before("region", JAN)]
            )
        warehouse = Warehouse(spark, root)
        for layer in (warehouse.exports, warehouse.staging, warehouse.temp):
            assert layer[REGION].newest_version() == version
            assert collect_tuples(layer[REGION].read()) == [(1, 1, 1, name)] * 2


def test_retains_dimension_versions_needed_by_lagging_target(
    spark, source, unbroken, tmp_path
):
    with pytest.raises(LoadStopped):
        load_warehouse(
            spark, source, str(tmp_path), ["region"], [stop_before("region", FEB)]
        )
    assert not [
        folder
        for folder in Warehouse(spark, str(tmp_path)).superseded_folders()
        if "/TGT/" in folder
    ]
    assert [
        folder
        for folder in unbroken.superseded_folders()
        if "DWH_D_COUNTRY_LU" in folder
    ]


def test_restart_and_rerun_jobs_match_sql_definitions(spark, source, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "starloom"):
        restarted = warehouse_restart_after_stop(spark, source, str(tmp_path))
    assert_matches_sql_definition(restarted, warehouse_restart_after_stop, source)
    assert [
        message.split()[5] for message in caplog.messages if "stopped" in message
    ] == ["product", MONTH_STORE]
    assert_matches_sql_definition(
        warehouse_repeated_run(spark, source, str(tmp_path)),
        warehouse_repeated_run,
        source,
    )


def test_dimension_load_writes_only_its_own_hierarchy(spark, source, tmp_path):
    assert_matches_sql_definition(
        store_dimension_load(spark, source, str(tmp_path)), store_dimension_load, source
    )
    assert {path.name for path in tmp_path.glob("TGT/*")} == {
        "DWH_D_COUNTRY_LU",
        "DWH_D_REGION_LU",
        "DWH_D_STORE_LU",
    }
    assert len(list(tmp_path.glob("exchange/STORE_export/*/*.csv.gz"))) == 1


def test_truncated_extract_is_rejected_until_redelivered(spark, tmp_path):
    countries = [(country_id, "A") for country_id in range(4)]
    root = str(tmp_path / "warehouse")

    def load(february_rows: list[tuple]) -> Warehouse:
        folder = tmp_path / f"landing_{len(february_rows)}"
        source = write_landing(
            folder, [JAN, FEB], src_country=landed({JAN: countries, FEB: february_rows})
        )
        return load_warehouse(
            spark, source, root, ["country"], [limit_close_percent(25)]
        )

    with pytest.raises(LoadStopped, match="would close 2 versions"):
        load(countries[:2])
    assert load(countries[:3]).active(COUNTRY).count() == 3


@pytest.mark.parametrize(
    ("rows", "problem"),
    [([(1, "A"), (1, "B")], "repeated_id"), ([(1, "x" * 257)], "too_long")],
)
def test_strict_load_stops_on_data_quality_finding(spark, tmp_path, rows, problem):
    source = write_landing(tmp_path, [JAN], src_country=landed({JAN: rows}))
    with pytest.raises(LoadStopped, match=problem):
        load_warehouse(spark, source, targets=["country"], gates=[refuse_findings])


def test_every_run_records_its_findings_and_rejects(landings, loaded):
    warehouse = loaded("dirty")
    source = landings["dirty"]
    for entity in (CUSTOMER, SALES):
        duplicates = (
            warehouse.findings[entity]
            .read()
            .filter("problem = 'repeated_id'")
            .select("run_ts", "id", "extent")
        )
        duplicates_sql = f"SELECT run_ts, id, count(id) AS n FROM extracted_{entity.name} GROUP BY ALL HAVING n > 1"
        assert_same_rows(duplicates, query_duckdb(source, duplicates_sql))
    too_long = (
        warehouse.findings[COUNTRY]
        .read()
        .filter("problem = 'too_long'")
        .select("run_ts", "id", "extent")
    )
    too_long_sql = "SELECT run_ts, id, length(country_desc) AS n FROM extracted_country WHERE n > 256"
    assert_same_rows(too_long, query_duckdb(source, too_long_sql))
    rejects_sql = (
        "SELECT run_ts, * EXCLUDE (run_ts) FROM screened_sales WHERE reason IS NOT NULL"
    )
    assert_same_rows(warehouse.rejects.read(), query_duckdb(source, rejects_sql))


@pytest.mark.parametrize("landing", ["small", "dirty"])
def test_loaded_warehouse_satisfies_all_key_constraints(
    spark, landings, loaded, landing
):
    checks = collect_validated_rows(
        warehouse_key_audit(spark, landings[landing], loaded(landing).root),
        warehouse_key_audit,
    )
    assert {check.target for check in checks} == set(TARGETS)
    assert all(check.checked_rows > 0 and check.broken_rows == 0 for check in checks)


def test_key_audit_detects_each_violation_type(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    invalid_rows = {
        "country": [
            (key, source_id, "A", JAN, None, True, JAN)
            for key, source_id in [(1, 1), (1, 2), (2, 2), (3, None)]
        ],
        MONTH_STORE: [(1, JAN, None, 77, None, None), (2, JAN, None, None, None, None)],
    }
    for target, rows in invalid_rows.items():
        warehouse.targets[target].write(
            spark.createDataFrame(rows, warehouse.targets[target].schema)
        )
    assert_same_rows(
        find_key_violations(warehouse).filter("broken_rows > 0"),
        [
            ("country", "primary_key", "id_sk", 4, 2),
            ("country", "one_active", "source_id", 4, 2),
            ("country", "not_null", "source_id", 4, 1),
            (MONTH_STORE, "foreign_key", "store_id_sk", 2, 1),
            (MONTH_STORE, "not_null", "store_id_sk", 2, 1),
        ],
    )


def test_fact_changes_distinguish_corrected_id_from_new_version_and_survive_retention(
    spark, tmp_path
):
    # Store 1 gets a new version. Sale 1 is rekeyed to it, sale 2 is corrected to store 2, and sale 3 is new.
    stores = landed({run: [(1, 1, "Corner"), (2, None, "Mall")] for run in (JAN, FEB)})
    sales = landed(
        {
            JAN: [(1, *SALE), (2, *SALE)],
            FEB: [(1, *SALE), (2, 2, *SALE[1:]), (3, *SALE)],
        }
    )
    source = write_landing(
        tmp_path / "landing",
        [JAN, FEB],
        **{**TWO_RUNS, "src_store": stores, "src_sales": sales},
    )
    vacuumed = copy_without_expirable_folders(
        load_warehouse(spark, source), tmp_path / "tidied"
    )
    assert_same_rows(
        fact_changes_by_run(spark, source, vacuumed.root),
        [(JAN, 2, 0, 0, 0, 0), (FEB, 1, 1, 1, 2, 0)],
    )

    for target in ("sales", "store"):
        with pytest.raises(FileNotFoundError, match="expired"):
            vacuumed.read(target, as_of=JAN)
    assert (
        vacuumed.read("customer", as_of=JAN).isEmpty()
        and vacuumed.read(MONTH_STORE, as_of=JAN).count() == 1
    )


def test_catalog_views_return_current_rows_after_each_load(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr("starloom.plans.catalog.MAX_NAMED_FOLDERS", 1)
    warehouse = Warehouse(spark, str(tmp_path / "ware house"))
    for landing, fact_count in (
        (write_landing(tmp_path / "january", [JAN], **TWO_RUNS), 2),
        (source, 3),
    ):
        warehouse_catalog_publish(spark, landing, warehouse.root)
        assert spark.sql("SELECT * FROM TGT.DWH_F_SALES_TRXN_B").count() == fact_count
    for layer, table in list_layer_tables(warehouse):
        view = spark.newSession().table(f"{layer}.{table.name}")
        assert view.dtypes == table.read().dtypes
        assert_same_rows(view, collect_tuples(table.read()))


def test_late_run_is_logged_and_backfill_matches_in_order_load(spark, tmp_path, caplog):
    # March repeats January's extracts, so new versions appear only when the February run is included.
    tables = {
        name: rows
        + [(row_id + 99, MAR, *values) for row_id, run, *values in rows if run == JAN]
        for name, rows in TWO_RUNS.items()
    }
    source_without_feb = write_landing(tmp_path / "without", [JAN, MAR], **tables)
    source = write_landing(tmp_path / "all", [JAN, FEB, MAR], **tables)
    warehouse = load_warehouse(
        spark, source, load_warehouse(spark, source_without_feb).root
    )
    assert f"run {FEB} was listed after a newer one" in caplog.text
    with pytest.raises(FileNotFoundError, match="expired"):
        roll_back_for_late_runs(
            copy_without_expirable_folders(warehouse, tmp_path / "tidied"),
            LandingZone(spark, source),
        )

    def get_expected_counts(target: str) -> tuple:
        job = {
            "sales": "sales_fact_load",
            MONTH_STORE: "month_store_aggregate_load",
        }.get(target)
        query = get_sql_definition(JOBS[job or f"{target}_dimension_load"])
        old, new = (
            Counter(connect(landing).sql(query).fetchall())
            for landing in (source_without_feb, source)
        )
        return (
            target,
            old.total(),
            new.total(),
            (old - new).total(),
            (new - old).total(),
        )

    january_folders = [
        table.live_folders(table.versions()[0]) for table in warehouse.targets.values()
    ]
    summary = warehouse_late_run_backfill(spark, source, warehouse.root)
    assert_same_rows(
        collect_validated_rows(summary, warehouse_late_run_backfill),
        map(get_expected_counts, TARGETS),
    )
    assert get_expected_counts("store") == ("store", 1, 3, 1, 3)
    assert january_folders == [
        table.live_folders(table.versions()[0]) for table in warehouse.targets.values()
    ]
    assert find_key_violations(warehouse).filter("broken_rows > 0").isEmpty()
    assert warehouse.skipped_runs([JAN, FEB, MAR]) == []
