"""Parsers for the source system's raw CSV records, which are unquoted and use backslash escapes in text fields.

Both parsers preserve all input rows and columns, and add ``status`` and the entity's typed columns.
The status is ``ok`` or the record's first validation error. The typed columns are null unless it is ``ok``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    greatest,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
)

from starloom.model import (
    CUSTOMER,
    INTEGER,
    MONEY,
    SALES,
    TEXT,
    TIME,
    Entity,
    build_schema,
)

STATUS_OK = "ok"
QUARANTINE_SCHEMA = build_schema(
    record_id=INTEGER, file_name=TEXT, record_text=TEXT, status=TEXT
)

# Null markers and the accepted format for each data type.
NULL_MARKERS = ("", r"\N")
FIELD_PATTERNS = {
    INTEGER: r"-?[0-9]{1,18}",
    MONEY: r"-?[0-9]{1,18}(?:\.[0-9]{1,2})?",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}

_ID_PATTERN = rf"\A{FIELD_PATTERNS[INTEGER]}\z"
_SALES_RECORD_PATTERN = (
    r"\A"
    + ",".join(rf"(?:{FIELD_PATTERNS[dtype]}|\\N)?" for dtype in SALES.columns.values())
    + r"\z"
)
# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
_PAIRED_ESCAPES_PATTERN = r"(?s)\A(?:[^\\]++|\\.)*+\z"
_ESCAPED_FIELD_PATTERN = r"(?s)\G((?:[^,\\]++|\\.)*+),"
_ESCAPE_PATTERN = r"(?s)\\(.)"


def parse_sales_records(records: DataFrame) -> DataFrame:
    """Parse sales records. Error statuses are ``field_count``, ``bad_value`` and ``missing_required``."""
    raw_fields = _extract_raw_fields(SALES)
    parsed = records.withColumn("_fields", split("record_text", ",")).withColumns(
        {
            name: raw_fields[name].try_cast(dtype)
            for name, dtype in SALES.columns.items()
        }
    )
    # A timestamp can match the format and still be invalid, such as 30 February.
    is_invalid_timestamp = raw_fields["transaction_time"].isNotNull() & isnull(
        "transaction_time"
    )
    error_status = (
        when(size("_fields") != len(SALES.columns), "field_count")
        .when(
            ~col("record_text").rlike(_SALES_RECORD_PATTERN) | is_invalid_timestamp,
            "bad_value",
        )
        .when(reduce(or_, map(isnull, SALES.not_null)), "missing_required")
    )
    return _with_status(parsed, SALES, error_status)


def parse_customer_records(records: DataFrame) -> DataFrame:
    """Parse customer records. Error statuses are ``bad_escape``, ``field_count``, ``bad_id`` and ``too_long``."""
    field_array = regexp_extract_all(
        concat("record_text", lit(",")), lit(_ESCAPED_FIELD_PATTERN), 1
    )
    unescaped = {
        name: regexp_replace(field, _ESCAPE_PATTERN, "$1")
        for name, field in _extract_raw_fields(CUSTOMER).items()
    }
    parsed = (
        records.withColumn("_fields", field_array)
        .withColumns(unescaped)
        .withColumn(
            "id", when(col("id").rlike(_ID_PATTERN), col("id").try_cast(INTEGER))
        )
    )
    error_status = (
        when(~col("record_text").rlike(_PAIRED_ESCAPES_PATTERN), "bad_escape")
        .when(size("_fields") != len(CUSTOMER.columns), "field_count")
        .when(col("id").isNull(), "bad_id")
        .when(greatest(*map(length, CUSTOMER.texts)) > CUSTOMER.max_chars, "too_long")
    )
    return _with_status(parsed, CUSTOMER, error_status)


def _extract_raw_fields(entity: Entity) -> dict[str, Column]:
    """Map each column name to its raw field, or to null if the field is missing or is a null marker."""
    raw_fields = {
        name: get("_fields", position) for position, name in enumerate(entity.columns)
    }
    return {
        name: when(~field.isin(*NULL_MARKERS), field)
        for name, field in raw_fields.items()
    }


def _with_status(parsed: DataFrame, entity: Entity, error_status: Column) -> DataFrame:
    validated = parsed.withColumn("status", error_status.otherwise(STATUS_OK)).drop(
        "_fields"
    )
    return validated.withColumns(
        {name: when(col("status") == STATUS_OK, col(name)) for name in entity.columns}
    )
