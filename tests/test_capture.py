"""Tests for capturing source tables into the landing zone and loading them into the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from starloom.cli import main
from starloom.loads import country_dimension_load
from starloom.model import COUNTRY, ENTITIES
from starloom.quality import extract_completeness
from starloom.sources.capture import capture_run
from starloom.sources.landing import LandingZone
from tests.support import FEB, JAN, MAR, assert_same_rows

NAMESPACE = "global_temp"


@pytest.fixture
def set_countries(spark) -> Iterator[Callable]:
    """Create empty source views and yield a function that populates `country` using source-database names and types."""
    for entity in ENTITIES:
        spark.createDataFrame([], entity.source_schema).limit(
            0
        ).createOrReplaceGlobalTempView(entity.name)

    def replace_country_view(*countries: tuple) -> None:
        rows = [(Decimal(country_id), name) for country_id, name in countries]
        spark.createDataFrame(
            rows, "CODE decimal(38,0), NAME string"
        ).createOrReplaceGlobalTempView("country")

    yield replace_country_view
    for entity in ENTITIES:
        spark.catalog.dropGlobalTempView(entity.name)


def test_captured_runs_have_contiguous_row_ids_and_can_be_loaded(
    spark, tmp_path, set_countries
):
    landing_dir = str(tmp_path)
    set_countries((1, "Northland"), (2, "Southland"), (2, "Southland"))
    capture_run(spark, NAMESPACE, landing_dir, JAN)
    set_countries((1, "Upland"))
    assert (
        main(
            [
                "capture",
                "--tables",
                NAMESPACE,
                "--source",
                landing_dir,
                "--clock",
                FEB.isoformat(),
            ]
        )
        == 0
    )

    assert_same_rows(
        extract_completeness(spark, landing_dir).filter("row_count > 0"),
        [
            (JAN, "country", 1, 3, 3, 0, 0, None, 0),
            (FEB, "country", 4, 4, 1, 0, 0, 0, None),
        ],
    )
    assert_same_rows(
        country_dimension_load(spark, landing_dir).drop("id_sk"),
        [(1, 1, "Upland", FEB, None, True), (2, 1, "Southland", JAN, FEB, False)],
    )


def test_failed_capture_registers_no_run_and_its_timestamp_cannot_be_reused(
    spark, tmp_path, set_countries
):
    landing_dir = str(tmp_path)
    sales_df = spark.table(f"{NAMESPACE}.sales")
    set_countries((1, "Northland"))
    spark.catalog.dropGlobalTempView("sales")
    with pytest.raises(AnalysisException):
        capture_run(spark, NAMESPACE, landing_dir, FEB)

    spark.createDataFrame([], sales_df.schema).createOrReplaceGlobalTempView("sales")
    with pytest.raises(ValueError, match="later clock"):
        capture_run(spark, NAMESPACE, landing_dir, FEB)
    capture_run(spark, NAMESPACE, landing_dir, MAR)
    assert_same_rows(
        LandingZone(spark, landing_dir).extracts(COUNTRY), [(2, MAR, 1, "Northland")]
    )
