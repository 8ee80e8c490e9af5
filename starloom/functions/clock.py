"""Date and time expressions over ``timestamp_ntz`` values, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    expr,
    month,
    to_date,
    trunc,
    year,
)


def instant(moment: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone and could shift the value."""
    return expr(_timestamp_literal(moment))


def timestamp_array(timestamps: Sequence[datetime]) -> Column:
    """Return an array of ``timestamp_ntz`` literals."""
    return expr(
        f"CAST(array({', '.join(map(_timestamp_literal, timestamps))}) AS array<timestamp_ntz>)"
    )


def month_start(timestamp_col: Column | str) -> Column:
    """Return the first day of the month. Group by this before labelling to avoid formatting every row."""
    return trunc(to_date(timestamp_col), "month")


def month_label(timestamp_col: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return date_format(month_start(timestamp_col), "yyyy-MM")


def month_number(timestamp_col: Column | str) -> Column:
    """Return a sequential month index, so that months can be subtracted across years."""
    return year(timestamp_col) * 12 + month(timestamp_col) - 1


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(to_date(end), to_date(start))


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since 1970-01-01, without time zone conversion."""
    return expr(
        f"({timestamp_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL '0.000001' SECOND"
    )


def _timestamp_literal(moment: datetime | None) -> str:
    return (
        f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"
        if moment
        else "CAST(NULL AS timestamp_ntz)"
    )
