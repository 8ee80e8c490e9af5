"""Tests that every job with an exact result matches its SQL definition."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from starloom.definitions import get_sql_definition
from starloom.jobs import JOBS, run_job
from starloom.model import TARGETS
from tests.support import (
    OUTPUT_CONTRACTS,
    as_if_large,
    assert_matches_sql_definition,
    assert_same_rows,
    collect_validated_rows,
)

SQL_DEFINED_JOBS = [name for name, job in JOBS.items() if get_sql_definition(job)]
RECOVERY_JOBS = [
    "warehouse_restart_after_stop",
    "warehouse_repeated_run",
    "warehouse_late_run_backfill",
]
WAREHOUSE_JOBS = [
    *(name for name in SQL_DEFINED_JOBS if name.endswith("_dimension_load")),
    "warehouse_full_load",
    "warehouse_key_audit",
    "warehouse_catalog_publish",
    "sales_fact_incremental_load",
    "sales_fact_load",
    "sales_fact_key_versions",
    "fact_changes_by_run",
    "month_store_aggregate_load",
    "dimension_version_causes",
    "dimension_source_drift",
    "store_hierarchy_history",
]
LANDING_JOBS = [
    name for name in SQL_DEFINED_JOBS if name not in RECOVERY_JOBS + WAREHOUSE_JOBS
]


@pytest.fixture(scope="module", params=["small", "dirty", "empty"])
def comparisons(request, spark, landings) -> dict[str, Future]:
    """Run the SQL comparisons for one landing zone concurrently, since a single job leaves most cores idle."""
    landing_dir = landings[request.param]

    def check_job(name: str) -> None:
        assert_matches_sql_definition(
            run_job(spark, name, landing_dir), JOBS[name], landing_dir
        )

    with (
        as_if_large(spark) if request.param == "dirty" else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check_job, name) for name in LANDING_JOBS}


@pytest.mark.parametrize("name", LANDING_JOBS)
def test_landing_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", [name for name in WAREHOUSE_JOBS if name in SQL_DEFINED_JOBS]
)
@pytest.mark.parametrize("landing", ["small", "dirty", "empty", "no_runs"])
def test_warehouse_job_matches_sql_definition(spark, landings, loaded, landing, name):
    assert_matches_sql_definition(
        run_job(spark, name, landings[landing], loaded(landing).root),
        JOBS[name],
        landings[landing],
    )


@pytest.mark.parametrize(
    "name",
    [
        "sales_change_feed",
        "sales_wide_table",
        "mass_close_guard",
        "stream_customer_current",
    ],
)
def test_rows_from_unregistered_runs_are_ignored(spark, landings, name):
    assert run_job(spark, name, landings["no_runs"]).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in JOBS
        if name not in SQL_DEFINED_JOBS + RECOVERY_JOBS + WAREHOUSE_JOBS
    ],
)
def test_approximate_and_ml_jobs_return_no_rows_for_empty_input(spark, landings, name):
    assert (
        collect_validated_rows(run_job(spark, name, landings["empty"]), JOBS[name])
        == []
    )


def test_backfill_without_runs_reports_all_targets_unchanged(spark, landings):
    corrections_df = run_job(spark, "warehouse_late_run_backfill", landings["no_runs"])
    assert_same_rows(corrections_df, [(target, 0, 0, 0, 0) for target in TARGETS])


def test_every_job_has_output_contract():
    assert set(OUTPUT_CONTRACTS.sections()) == set(JOBS)
