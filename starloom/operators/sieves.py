"""Bloom filters for selecting a small subset of a table's rows without shuffling the table.

Each filter is a single-hash bitmap of a set of integers, bounded in size so that it can always be broadcast.
It has no false negatives, but values that share a member's bit are false positives. Use it only as a
prefilter: the processing applied to matching rows must be correct for any row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
)

# About a million 64-bit words. The size is prime, so that ids with a common stride use all bits.
BLOOM_FILTER_BITS = 67_108_859


def build_bloom_filter(df: DataFrame, key_column: str) -> DataFrame:
    """Build a Bloom filter from the non-null integers in ``key_column``."""
    word, bit = _bit_position(key_column)
    positions = df.select(word.alias("_word"), bit.alias("bit")).dropna()
    return positions.groupBy("_word").agg(expr("bit_or(shiftleft(1L, bit)) AS _bits"))


def flag_bloom_matches(
    df: DataFrame, key_column: str, bloom_filter: DataFrame, flag_column: str
) -> DataFrame:
    """Flag the rows whose key may be in the Bloom filter. Null keys never match."""
    word, bit = _bit_position(key_column)
    joined = df.join(broadcast(bloom_filter), word == col("_word"), "left")
    return joined.select(
        *df.columns, coalesce(getbit("_bits", bit) == 1, lit(False)).alias(flag_column)
    )


def _bit_position(key_column: str) -> tuple[Column, Column]:
    bit_index = pmod(key_column, lit(BLOOM_FILTER_BITS))
    return shiftright(bit_index, 6), bit_index.bitwiseAND(63).cast("int")
