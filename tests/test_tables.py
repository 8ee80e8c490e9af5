"""Tests that table writes are atomic and never delete files the table does not own."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starloom.model import FLAG, INTEGER, TEXT, build_schema
from starloom.sources.tables import (
    AppendTable,
    DimensionTable,
    PartitionedTable,
    Table,
    WorkTable,
    publish,
)
from tests.support import assert_same_rows

SCHEMA = build_schema(month=TEXT, n=INTEGER)


@pytest.fixture
def frame(spark):
    return lambda *rows, schema=SCHEMA: spark.createDataFrame(rows, schema)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_create_initializes_empty_table_with_schema_and_is_idempotent(
    spark, tmp_path, frame
):
    table = Table(spark, str(tmp_path / "t"), SCHEMA)
    table.create()
    assert (table.read().dtypes, table.read().count()) == (
        [("month", "string"), ("n", "bigint")],
        0,
    )

    table.write(frame(("a", 1)))
    mtimes_before = get_file_mtimes(tmp_path)
    table.create()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_table_supports_self_overwrite_and_time_travel(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.write(frame(("a", 1)), 9)
    table.write(table.read().selectExpr("month", "n + 1 AS n"))
    assert table.versions() == [9, 10]
    assert_same_rows(table.read(), [("a", 2)])
    assert_same_rows(table.read(up_to=9), [("a", 1)])
    assert table.superseded_folders() == table.live_folders(up_to=9)


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.write(frame(("a", 1)), 1)
    with pytest.raises(PySparkException, match="lost"):
        table.write(
            spark.range(100).selectExpr(
                "'b' AS month", "if(id = 99, raise_error('lost'), id) AS n"
            ),
            2,
        )
    assert_same_rows(table.read(), [("a", 1)])

    table.write(frame(("c", 3)), 2)
    assert_same_rows(table.read(), [("c", 3)])
    assert len(table.superseded_folders()) == 2


def test_append_is_idempotent_and_rejects_out_of_order_versions(spark, tmp_path, frame):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for version in (1, 2, 2):
        table.write(frame(("a", version)), version)
    assert_same_rows(table.read(), [("a", 1), ("a", 2)])
    assert_same_rows(table.read_after(1), [("a", 2)])
    assert table.superseded_folders() == []
    with pytest.raises(ValueError, match="cannot go back"):
        table.write(frame(("a", 0)), 1)


def test_partitioned_table_overwrites_only_written_partitions(spark, tmp_path, frame):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "month")
    table.write(frame(("2024-01", 1), ("2024-02", 1), ("2024-02", 2), (None, 1)))
    table.write(frame(("2024-02", 3), (None, 3)))
    table.write(frame())
    assert_same_rows(table.read(), [("2024-01", 1), ("2024-02", 3), (None, 3)])
    assert len(table.superseded_folders()) == 2


def test_closed_dimension_versions_are_written_once_and_retained(
    spark, tmp_path, frame
):
    schema = build_schema(n=INTEGER, active_flag=FLAG)
    table = DimensionTable(spark, str(tmp_path), schema)
    table.write(frame((1, False), (2, True), schema=schema))
    table.write(frame((2, False), (3, True), schema=schema))
    assert_same_rows(table.read(), [(1, False), (2, False), (3, True)])

    table.write(frame((3, False), schema=schema))
    assert_same_rows(table.read(), [(1, False), (2, False), (3, False)])
    assert all(
        folder.endswith("active_flag=true") for folder in table.superseded_folders()
    )


def test_work_table_deletes_only_its_own_versions(spark, tmp_path, frame):
    WorkTable(spark, str(tmp_path), SCHEMA).write(frame(("earlier process", 0)))
    table = WorkTable(spark, str(tmp_path), SCHEMA)
    for n in (1, 2, 3):
        table.write(frame(("a", n)))
    assert table.versions() == [0, 3]
    assert_same_rows(table.read(), [("a", 3)])


def test_publish_overwrites_table_and_preserves_sibling_files(tmp_path, frame):
    folder = tmp_path / "my reports"
    folder.mkdir()
    (folder / "notes.txt").write_text("keep")
    publish(frame(("a", 1)), str(folder), "report", "month")
    assert_same_rows(
        publish(frame(("b", 2)), str(folder), "report", "month"), [("b", 2)]
    )
    assert (folder / "notes.txt").read_text() == "keep"


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Table(spark, str(tmp_path / "sales[1]"), SCHEMA)
