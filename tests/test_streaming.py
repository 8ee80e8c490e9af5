"""Tests that streaming jobs produce the expected results regardless of batch boundaries and restarts."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import timedelta
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.files import matching_paths
from starloom.jobs import JOBS
from starloom.model import INTEGER, TEXT, build_schema
from starloom.session import get_shared_folder
from starloom.sources.records import QUARANTINE_SCHEMA
from starloom.sources.tables import AppendTable
from starloom.streaming import (
    sales,
    state,
    stream_customer_visits,
    stream_month_store_totals,
)
from starloom.streaming.runner import TriggerConfig
from tests.dirty import generate_dirty_tables
from tests.support import (
    FEB,
    JAN,
    SCHEMAS,
    to_arrow_table,
    query_duckdb,
    assert_matches_sql_definition,
    assert_same_rows,
    configured,
    failing_write,
    rows_scanned,
)

SINGLE_FILE_TRIGGER = TriggerConfig(files_per_batch=1)

# Job name -> (streaming source table, last table written by the second micro-batch).
STREAMS = {
    "stream_sales_fact_upsert": ("src_sales", "facts/changes"),
    "stream_month_store_totals": ("src_sales", "totals"),
    "stream_csv_ingest": ("export_records", "staging/changes"),
    "stream_customer_visits": ("src_sales", "visits/changes"),
    "stream_customer_current": ("src_customer", "customers/changes"),
    "stream_product_parent_history": ("src_product", "history/changes"),
}
QUARANTINES = {
    "stream_sales_fact_upsert": (
        "sales_fact_stream",
        sales.REJECTED_SALES_SCHEMA,
        """SELECT row_id FROM src_sales s WHERE id IS NULL
           OR NOT EXISTS (FROM src_store d WHERE d.run_ts = s.run_ts AND d.id = s.store_id)
           OR NOT EXISTS (FROM src_product d WHERE d.run_ts = s.run_ts AND d.id = s.product_id)""",
    ),
    "stream_csv_ingest": (
        "sales_record_stream",
        QUARANTINE_SCHEMA,
        "SELECT record_id FROM typed_sales_records WHERE status <> 'ok'",
    ),
}


def write_landing_file(landing_dir: Path, table: str, rows: list[tuple]) -> Path:
    folder = landing_dir / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    file = folder / f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(to_arrow_table(table, rows), file)
    return file


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failures_during_and_after_batch(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(state, "BATCHES_PER_SNAPSHOT", 2)
    (source_table, last_table), job = STREAMS[name], JOBS[name]
    landing_dir = tmp_path / "landing"
    out_dir = str(tmp_path / "out")
    tables = generate_dirty_tables(seed=3)
    tables["load_runs"] = [(run,) for run in tables["runs"]]
    for table in SCHEMAS.keys() - {source_table}:
        write_landing_file(landing_dir, table, tables[table])
    for part in range(3):
        write_landing_file(landing_dir, source_table, tables[source_table][part::4])

    for fail_after_write in (False, True):
        with failing_write(last_table, 1, fail_after_write), pytest.raises(
            StreamingQueryException, match="made to fail"
        ):
            job(spark, str(landing_dir), out_dir, SINGLE_FILE_TRIGGER)
    old_mtime = JAN.timestamp()
    os.utime(
        write_landing_file(landing_dir, source_table, tables[source_table][3::4]),
        (old_mtime, old_mtime),
    )
    assert_matches_sql_definition(
        job(spark, str(landing_dir), out_dir, SINGLE_FILE_TRIGGER),
        job,
        str(landing_dir),
    )

    if name in QUARANTINES:
        folder, schema, expected_sql = QUARANTINES[name]
        quarantined_df = AppendTable(
            spark, f"{out_dir}/{folder}/quarantine", schema
        ).read()
        assert_same_rows(
            quarantined_df.select(schema.names[0]),
            query_duckdb(str(landing_dir), expected_sql),
        )


def test_late_arriving_receipt_merges_two_visits(spark, tmp_path):
    early, middle, late = (JAN + timedelta(minutes=minutes) for minutes in (10, 40, 70))
    row_ids = count()

    def ingest_and_get_visits(*event_times):
        write_landing_file(
            tmp_path,
            "src_sales",
            [
                (next(row_ids), JAN, 1, 2, 3, 4, time, 1, None, None)
                for time in event_times
            ],
        )
        return stream_customer_visits(spark, str(tmp_path), str(tmp_path / "out"))

    assert_same_rows(
        ingest_and_get_visits(early, late),
        [(4, 2, early, early, 1), (4, 2, late, late, 1)],
    )
    assert_same_rows(ingest_and_get_visits(middle, late), [(4, 2, early, late, 3)])


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path):
    write_landing_file(
        tmp_path, "src_sales", [(1, JAN, 1, 2, 3, None, JAN, 1, Decimal(5), None)]
    )
    correction_file = write_landing_file(
        tmp_path / "later",
        "src_sales",
        [(2, FEB, 1, 9, 3, None, FEB, 1, Decimal(7), None)],
    )
    with ThreadPoolExecutor(1) as pool:
        totals_future = pool.submit(
            stream_month_store_totals,
            spark,
            str(tmp_path),
            pace=TriggerConfig(interval="100 milliseconds"),
        )
        while not spark.streams.active and not totals_future.done():
            wait([totals_future], timeout=0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            correction_file.rename(
                tmp_path / "src_sales.parquet" / "correction.parquet"
            )
            while query.lastProgress.batchId < 1:
                query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(totals_future.result(), [("2024-02", 9, 1, 7, 0)])


def test_upsert_writes_only_changes_between_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "BATCHES_PER_SNAPSHOT", 3)
    schema = build_schema(id=INTEGER, text=TEXT)
    table = state.KeyedTable(spark, str(tmp_path), schema, ["id"])

    def make_df(*rows):
        return spark.createDataFrame(rows, schema)

    table.upsert(0, make_df((1, "a"), (2, "a"), (3, "a")))
    table.upsert(1, make_df((1, None)), removed=make_df((2, "a"), (3, "a")))
    table.upsert(2, make_df((2, "back")))
    assert table.changes.read().count() == 4
    assert_same_rows(table.read(), [(1, None), (2, "back")])
    assert_same_rows(table.read(up_to=1), [(1, None)])

    table.upsert(3, make_df((4, "new")))
    assert_same_rows(table.snapshots.read(), [(1, None), (2, "back"), (4, "new")])
    assert table.superseded_folders() == []

    table.upsert(4, make_df())
    assert len(table.superseded_folders()) == 3


def test_small_batch_avoids_full_table_scan_and_rewrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "BATCHES_PER_SNAPSHOT", 2)
    initial_df = spark.range(1_000_000).selectExpr(
        "id * 7919 % 1000003 AS id", "string(id) AS text"
    )
    table = state.KeyedTable(
        spark, str(tmp_path), build_schema(id=INTEGER, text=TEXT), ["id"]
    )
    table.upsert(0, initial_df)
    sparse_keys_df = spark.range(5, 1_000_000, 400_000)
    clustered_keys_df = spark.range(900_000, 903_000).union(spark.range(2))
    for batch_id, batch_df in enumerate([sparse_keys_df, clustered_keys_df], 1):
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            matched_df = table.read(matching=batch_df)
            assert {row.id for row in matched_df.collect()} == {
                row.id for row in batch_df.collect()
            }
        assert 0 < rows_scanned(matched_df) < 100_000
        table.upsert(batch_id, matched_df)
    assert table.snapshots.versions() == [0]


def test_stream_does_not_leak_scratch_tables(spark, tmp_path):
    for table in ("src_store", "src_product", "src_customer"):
        write_landing_file(
            tmp_path,
            table,
            [] if table == "src_customer" else [(1, JAN, 1, None, "one")],
        )
    for sale_id in range(10):
        write_landing_file(
            tmp_path,
            "src_sales",
            [(sale_id, JAN, sale_id, 1, 1, 1, JAN, 1, None, None)],
        )
    list_scratch_paths = partial(
        matching_paths, spark, f"{get_shared_folder(spark)}/starloom-scratch-*"
    )
    paths_before = list_scratch_paths()
    assert (
        sales.stream_sales_fact_upsert(
            spark, str(tmp_path), str(tmp_path / "out"), SINGLE_FILE_TRIGGER
        ).count()
        == 10
    )
    assert list_scratch_paths() == paths_before
