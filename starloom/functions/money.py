"""Exact monetary aggregations. Values stay decimal; only ratios use floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from starloom.model import MONEY_TOTAL, INTEGER_TOTAL


def sum_or_null(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def quantity_sum(column: str) -> Column:
    """Sum the non-null quantities as decimals to avoid 64-bit integer overflow."""
    return F.sum(col(column).cast(INTEGER_TOTAL))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null for a zero denominator. Decimal division would keep only six places."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
