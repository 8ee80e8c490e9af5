"""Tests for CSV export, import and raw record parsing. Edge-case and malformed inputs are synthetic."""

from __future__ import annotations

import gzip
import re
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starloom.loads import csv_strict_load_gate, sales_csv_export, sales_csv_staging
from starloom.model import INTEGER, MONEY, SALES, TEXT, TIME, build_schema
from starloom.plans.warehouse import Warehouse
from starloom.sources.exchange import export_csv, import_csv
from starloom.sources.records import (
    QUARANTINE_SCHEMA,
    parse_customer_records,
    parse_sales_records,
)
from starloom.sources.tables import Table
from tests.support import (
    query_duckdb,
    assert_matches_sql_definition,
    assert_same_rows,
    write_landing,
)

VALID_SALE_RECORD = "1,2,3,,2023-05-17 09:41:07.5,-4,5.6,\\N"


def enumerate_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def round_trip_csv(spark, base_dir, rows, schema):
    export_csv(spark.createDataFrame(rows, schema), str(base_dir / "export"))
    return import_csv(spark, str(base_dir / "export"), schema)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rows = [
        (n, text, text)
        for n, text in enumerate([None, *enumerate_strings('\\N",\r\n \0#', 4)])
    ]
    schema = build_schema(id=INTEGER, inner=TEXT, last=TEXT)
    assert_same_rows(round_trip_csv(spark, tmp_path, rows, schema), rows)
    assert len(list(tmp_path.glob("export/*.csv.gz"))) > 1


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(-(2**63), 2**63 - 1),
            st.none() | st.datetimes(),
            st.none() | st.decimals(-(10**18) + 1, 10**18 - 1, places=2),
            st.none() | st.text(),
        ),
        min_size=40,
    )
)
def test_csv_round_trip_preserves_arbitrary_values(spark, tmp_path_factory, rows):
    schema = build_schema(id=INTEGER, time=TIME, amount=MONEY, text=TEXT)
    assert_same_rows(
        round_trip_csv(spark, tmp_path_factory.mktemp("csv"), rows, schema), rows
    )


@pytest.mark.parametrize("record", ["1,2,3", "1", "1,two", "\\N,2"])
def test_import_fails_on_schema_violation(spark, tmp_path, record):
    (tmp_path / "part.csv.gz").write_bytes(gzip.compress(f"5,6\n{record}\n".encode()))
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="FAILED_READ_FILE|must not be null"
    ):
        import_csv(
            spark, str(tmp_path), build_schema(id=INTEGER, n=INTEGER), not_null=["id"]
        ).collect()


def test_export_replaces_and_archives_previous_export(spark, landings, tmp_path):
    sales_csv_export(spark, landings["dirty"], str(tmp_path))
    assert_matches_sql_definition(
        sales_csv_export(spark, landings["small"], str(tmp_path)),
        sales_csv_export,
        landings["small"],
    )
    for export_dir, landing in (
        ("SALES_export", "small"),
        ("SALES_export.earlier/*", "dirty"),
    ):
        exported_df = spark.read.csv(
            str(tmp_path / export_dir), SALES.source_schema, nullValue="\\N"
        )
        assert_same_rows(
            exported_df,
            query_duckdb(
                landings[landing], "SELECT * EXCLUDE (row_id, run_ts) FROM latest_sales"
            ),
        )
    assert {path.name for path in tmp_path.iterdir()} == {
        "SALES_export",
        "SALES_export.earlier",
    }


def test_sales_parser_reports_first_validation_error(spark):
    expected_statuses = {
        VALID_SALE_RECORD: "ok",
        "": "field_count",
        "x,,,,,,,,": "field_count",
        VALID_SALE_RECORD + "\n": "bad_value",
        "1,,3,,2023-02-29 00:00:00,,,": "bad_value",
        "1,2,3,,,,1.005,": "bad_value",
        "1,\\N,3,,,,,": "missing_required",
    }
    parsed_df = parse_sales_records(
        spark.createDataFrame(
            [(text,) for text in expected_statuses], "record_text string"
        )
    )
    assert_same_rows(
        parsed_df.select("record_text", "status"), expected_statuses.items()
    )
    expected_values = (
        1,
        2,
        3,
        None,
        datetime(2023, 5, 17, 9, 41, 7, 500000),
        -4,
        Decimal("5.60"),
        None,
    )
    assert_same_rows(
        parsed_df.select(*SALES.columns).distinct(), [expected_values, (None,) * 8]
    )


def reference_parse_customer_record(record: str) -> tuple:
    """Parse a customer record character by character and return its status and field values."""
    raw_fields = [""]
    unescaped_fields = [""]
    in_escape = False
    for character in record:
        if character == "," and not in_escape:
            raw_fields.append("")
            unescaped_fields.append("")
            continue
        raw_fields[-1] += character
        in_escape = character == "\\" and not in_escape
        unescaped_fields[-1] += "" if in_escape else character
    fields = [
        None if raw in ("", "\\N") else value
        for raw, value in zip(raw_fields, unescaped_fields, strict=True)
    ]
    if in_escape or len(fields) != 5:
        return ("bad_escape" if in_escape else "field_count", *[None] * 5)
    if not re.fullmatch("-?[0-9]{1,18}", fields[0] or ""):
        return ("bad_id", *[None] * 5)
    return ("ok", int(fields[0]), *fields[1:])


def test_customer_parser_matches_reference_implementation(spark):
    fragments = enumerate_strings("\\,N1\n", 5)
    records = [f"7,a,{fragment}" for fragment in fragments] + [
        f"{fragment},b,c,d" for fragment in fragments
    ]
    parsed_df = parse_customer_records(
        spark.createDataFrame([(record,) for record in records], "record_text string")
    )
    actual_df = parsed_df.select(
        "record_text", "status", *parsed_df.drop("record_text", "status").columns
    )
    assert_same_rows(
        actual_df,
        [(record, *reference_parse_customer_record(record)) for record in records],
    )


def test_customer_parser_does_not_truncate_long_records(spark):
    records = [("1,a,b,c," + "\\,x" * 200_000 + suffix,) for suffix in ("", ",", "\\")]
    parsed_df = parse_customer_records(
        spark.createDataFrame(records, "record_text string")
    )
    assert_same_rows(
        parsed_df.select("status"), [("too_long",), ("field_count",), ("bad_escape",)]
    )


@pytest.fixture
def two_files(tmp_path) -> str:
    records = [
        (1, "SALES", "good", VALID_SALE_RECORD),
        (2, "SALES", "bad", VALID_SALE_RECORD),
        (3, "SALES", "bad", "1,2"),
    ]
    return write_landing(tmp_path / "landing", export_records=records)


def test_malformed_records_are_quarantined_with_file_name_and_raw_text(
    spark, tmp_path, two_files
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    sales_csv_staging(spark, two_files, warehouse.root)
    assert_same_rows(warehouse.staging[SALES].read().select("row_id"), [(1,), (2,)])
    quarantine = Table(
        spark, f"{warehouse.audit_folder}/SALES_QUARANTINE", QUARANTINE_SCHEMA
    )
    assert_same_rows(quarantine.read(), [(3, "bad", "1,2", "field_count")])


def test_records_from_rejected_file_are_not_staged(spark, tmp_path, two_files):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    csv_strict_load_gate(spark, two_files, warehouse.root)
    assert_same_rows(warehouse.staging[SALES].read().select("row_id"), [(1,)])
