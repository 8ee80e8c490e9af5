from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import pytest
from pyspark.sql import SparkSession

from starloom.plans.load import load_warehouse
from starloom.plans.warehouse import Warehouse
from starloom.session import build_session
from tests.dirty import generate_dirty_tables
from tests.support import FEB, JAN, as_if_large, write_landing

TEST_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    # Use a time zone with daylight saving time to expose expressions that shift wall-clock times.
    "spark.sql.session.timeZone": "America/Asuncion",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def spread_out(spark: SparkSession) -> Iterator[None]:
    with as_if_large(spark):
        yield


@pytest.fixture(scope="session")
def landings(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the shared landing folder paths, keyed by dataset name."""
    data_dir = os.environ["TEST_DATA_DIR"]
    generated_dir = tmp_path_factory.mktemp("landings")
    return {
        "small": f"{data_dir}/sf0.001",
        "medium": f"{data_dir}/sf0.01",
        "large": f"{data_dir}/sf0.1",
        "dirty": write_landing(
            generated_dir / "dirty", **generate_dirty_tables(seed=1)
        ),
        "empty": write_landing(generated_dir / "empty", [JAN, FEB]),
        "no_runs": write_landing(
            generated_dir / "no_runs", **{**generate_dirty_tables(seed=2), "runs": []}
        ),
    }


@pytest.fixture(scope="session")
def loaded(
    spark: SparkSession, landings: dict, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[str], Warehouse]:
    """Return a function that loads and caches the warehouse for a named landing folder."""
    return cache(
        lambda name: load_warehouse(
            spark, landings[name], str(tmp_path_factory.mktemp(name))
        )
    )
