"""Surrogate keys for new rows of a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, row_number, xxhash64

# With a trillion new rows, each bucket holds about 15 million.
NUM_KEY_BUCKETS = 1 << 16
# Each load run allocates keys from its own range, so it does not need to look up the current maximum key.
KEYS_PER_RUN = 10**13


def max_surrogate_key(table: DataFrame) -> Column:
    """Return the table's maximum ``id_sk``, or 0 if it is empty, as a scalar subquery."""
    return table.selectExpr("coalesce(max(id_sk), 0)").scalar()


def with_surrogate_keys(
    df: DataFrame, key_columns: Sequence[str], key_offset: Column
) -> DataFrame:
    """Assign each row an ``id_sk`` greater than ``key_offset``. ``key_columns`` must uniquely identify a row.

    Rows are hashed into buckets, and bucket *n* allocates *n*, *n* + ``NUM_KEY_BUCKETS`` and so on. This
    takes one balanced shuffle and no counting pass, and is deterministic across task retries and
    repeated loads. As with an identity column, the keys have gaps.
    """
    bucket = assign_key_bucket(key_columns)
    position = row_number().over(Window.partitionBy(bucket).orderBy(*key_columns))
    return df.withColumn("id_sk", compute_surrogate_key(bucket, position, key_offset))


def assign_key_bucket(key_columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*key_columns), lit(NUM_KEY_BUCKETS))


def compute_surrogate_key(
    bucket: Column, position: Column, key_offset: Column
) -> Column:
    """Compute the surrogate key for a 1-based ``position`` within a bucket."""
    return key_offset + 1 + (position.cast("long") - 1) * NUM_KEY_BUCKETS + bucket
