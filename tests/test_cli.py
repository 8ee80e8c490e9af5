"""Tests for the CLI, using the shared test Spark session."""

from __future__ import annotations

import pytest

from starloom.cli import main
from starloom.jobs import JOBS
from tests.support import FEB, JAN, landed, write_landing

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(tmp_path) -> str:
    countries = landed(
        {JAN: [(1, "Northland"), (2, "Southland")], FEB: [(1, "Upland")]}
    )
    return write_landing(tmp_path / "landing", [JAN, FEB], src_country=countries)


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(JOBS)
    assert all(line.endswith((".", "?")) for line in lines)


def test_aborted_load_can_be_resumed_queried_and_checked_for_superseded_versions(
    source, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    load_args = ["load", "--source", source, *warehouse_args, "--targets", "country"]
    assert main([*load_args, "--strict", "--max-close-percent", "10"]) == 1
    assert main(load_args) == 0

    main(
        [
            "sql",
            *warehouse_args,
            "SELECT country_desc FROM DWH_D_COUNTRY_LU WHERE active_flag",
        ]
    )
    output = capsys.readouterr().out
    assert "Upland" in output and "Southland" not in output

    main(["superseded", *warehouse_args])
    superseded_paths = capsys.readouterr().out.splitlines()
    tables = [
        path.partition("/version=")[0].rpartition("/")[2] for path in superseded_paths
    ]
    assert tables == [
        "COUNTRY_export",
        "STG_D_COUNTRY_LU",
        "TMP_D_COUNTRY_LU",
        "DWH_D_COUNTRY_LU",
    ]
    assert "version=20240101" in superseded_paths[-1]


def test_run_command_prints_and_writes_job_result(source, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                "dimension_extract_delta",
                "--source",
                source,
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert "missing" in capsys.readouterr().out
    assert list(tmp_path.glob("out/results/dimension_extract_delta/*/*.parquet"))


def test_sql_command_fails_on_nonexistent_warehouse(tmp_path, caplog):
    assert main(["sql", "--warehouse", str(tmp_path / "typo"), "SELECT 1"]) == 1
    assert "no warehouse" in caplog.text
