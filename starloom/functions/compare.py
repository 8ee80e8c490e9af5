"""Row comparison and hashing for change detection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64


def any_field_changed(old: str, new: str, fields: Iterable[str]) -> Column:
    """Return whether any field is non-null in both structs and differs. The result is never null.

    This is the comparison used by the dimension load: changes from or to null are not detected.
    """
    conditions = [f"({old}.{field} <> {new}.{field}) IS TRUE" for field in fields]
    return F.expr(" OR ".join(conditions) or "false")


def differs(old: str, new: str, fields: Iterable[str]) -> Column:
    """Return whether any field differs between two structs, using null-safe comparison. The result is never null."""
    conditions = [f"{old}.{field} IS DISTINCT FROM {new}.{field}" for field in fields]
    return F.expr(" OR ".join(conditions) or "false")


def hash_columns(columns: Sequence[str], salt: int = 0) -> Column:
    """Return a null-safe 64-bit row hash that can be shuffled in place of the column values.

    Two distinct rows collide with probability 1 in 2^64. Each ``salt`` gives another 64-bit hash.
    """
    # Spark's hash skips nulls, so include null flags to distinguish (x, null) from (null, x).
    return xxhash64(
        lit(salt), *(expr for name in columns for expr in (isnull(name), col(name)))
    )


def compute_checksum(df: DataFrame, columns: Sequence[str]) -> Row:
    """Return an order-independent checksum: the row count and the sums of the row hashes' high and low 32 bits."""
    row_hashes = df.select(hash_columns(columns).alias("row"))
    return row_hashes.selectExpr(
        "count(*)",
        "sum(shiftright(row, 32))",
        "sum(shiftright(shiftleft(row, 32), 32))",
    ).first()
