"""Test helpers for building small landing directories and comparing job results with their SQL definitions."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from configparser import ConfigParser
from contextlib import ExitStack, contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.definitions import get_sql_definition, with_shared_subqueries
from starloom.model import ENTITIES, PRODUCT, SUBCATEGORY, version_schema
from starloom.operators import groups
from starloom.sources.landing import RECORDS_SCHEMA, RUNS_SCHEMA
from starloom.sources.tables import Table

SCHEMAS = {
    "load_runs": RUNS_SCHEMA,
    "export_records": RECORDS_SCHEMA,
    **{entity.landed_table: entity.landed_schema for entity in ENTITIES},
    **{
        f"dwh_{dimension.name}": version_schema(dimension)
        for dimension in (SUBCATEGORY, PRODUCT)
    },
}

OUTPUT_CONTRACTS = ConfigParser()
OUTPUT_CONTRACTS.read(Path(__file__).with_name("result_shapes.ini"))

JAN, FEB, MAR, APR = (datetime(2024, month, 1, 2) for month in range(1, 5))


def to_arrow_table(table: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_landing(
    landing_dir: Path, runs: Iterable[datetime] = (), **tables: Iterable[tuple]
) -> str:
    """Write the given rows to a landing directory and return its path. Omitted tables are written empty."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    tables["load_runs"] = [(run,) for run in runs]
    for table in SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, ())),
            landing_dir / f"{table}.parquet",
        )
    return str(landing_dir)


def landed(extracts: dict[datetime, list[tuple]]) -> list[tuple]:
    """Flatten per-run extracts into landing rows, each prefixed with a row ID and its run timestamp."""
    rows = [(run, *row) for run, extract in extracts.items() for row in extract]
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def query_duckdb(source_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may use the SQL definitions' shared subqueries."""
    return connect(source_dir).execute(with_shared_subqueries(query)).fetchall()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to 12 significant digits."""
    actual_counts = Counter(
        map(
            _comparable,
            collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        )
    )
    expected_counts = Counter(map(_comparable, expected))
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if unexpected or missing:
        raise AssertionError(
            f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
            f"{missing.total()} of {expected_counts.total()} missing, such as {list(missing)[:3]}"
        )


def collect_validated_rows(result_df: DataFrame, job: Callable) -> list[Row]:
    """Collect a job's rows, validating the schema and key uniqueness against its output contract."""
    contract = OUTPUT_CONTRACTS[job.__name__]
    rows = result_df.collect()
    assert [f"{name} {dtype}" for name, dtype in result_df.dtypes] == re.split(
        r",\s", contract["columns"]
    )
    if "key" in contract:
        assert len(
            {repr([row[name] for name in contract["key"].split(", ")]) for row in rows}
        ) == len(rows)
    return rows


def assert_matches_sql_definition(
    result_df: DataFrame, job: Callable, source_dir: str
) -> None:
    """Assert that the rows and columns match the job's SQL definition, allowing extra surrogate key columns."""
    expected = connect(source_dir).sql(get_sql_definition(job))
    columns = [
        name
        for name in result_df.columns
        if name in expected.columns or not name.endswith("id_sk")
    ]
    assert columns == expected.columns
    assert_same_rows(
        [
            [row[name] for name in columns]
            for row in collect_validated_rows(result_df, job)
        ],
        expected.fetchall(),
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def rows_scanned(executed_df: DataFrame) -> int:
    """Return the number of rows output by Parquet scans. The query must have been collected with AQE disabled."""
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "Scan parquet" in scan.nodeName()
    )


def rows_shuffled(executed_df: DataFrame) -> int:
    """Return the number of shuffle records written. The query must have been collected with AQE disabled."""
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths: disable auto-broadcast and partition coalescing, and split windows into slices."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings), mock.patch.object(groups, "MAX_WINDOW_ROWS", 10):
        yield


@contextmanager
def failing_write(
    path_end: str, version: int | None = None, after_writing: bool = False
) -> Iterator[None]:
    """Simulate a process crash by failing writes to a table, or to one specific version of it."""
    original_write = Table.write

    def write_or_fail(
        table: Table, df: DataFrame, write_version: int | None = None
    ) -> None:
        should_fail = table.path.endswith(path_end) and version in (None, write_version)
        if after_writing or not should_fail:
            original_write(table, df, write_version)
        if should_fail:
            raise OSError(f"{path_end} was made to fail")

    with mock.patch.object(Table, "write", write_or_fail):
        yield


def _comparable(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return tuple(map(_comparable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
