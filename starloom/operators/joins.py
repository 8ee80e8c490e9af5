"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull, lit
from pyspark.sql.types import LongType

from starloom.session import get_shuffle_partitions

# Approximate number of rows per side in each tile of a many-to-many join.
TILE_ROWS = 500


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, allowing Spark to split skewed partitions.

    No broadcast is forced: Spark broadcasts ``table`` if it is under the session's threshold and
    shuffles otherwise. In a shuffle join, adaptive query execution (AQE) splits a skewed partition
    of ``rows``, but only if both sides come directly from a shuffle and no downstream step relies
    on the join's partitioning. A deduplicated dimension breaks the first condition, and grouping
    by the key afterwards breaks the second. Joining on a derived key restores both, because no
    adjacent step is partitioned by it.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # An integer key can be replaced by its bitwise complement, which keeps Spark's fast single-integer hash table.
    replaced_keys = [key for key in keys if rows.schema[key].dataType == LongType()][:1]
    derived_key = (
        f"~{replaced_keys[0]} AS _stand_in"
        if replaced_keys
        else f"hash({', '.join(keys)}) AS _stand_in"
    )
    lookup_table = table.selectExpr(
        *[name for name in table.columns if name not in replaced_keys], derived_key
    )
    remaining_keys = [key for key in keys if key not in replaced_keys]
    if not remaining_keys:
        # Compute the derived key in the join condition so that it is not shuffled with each row.
        return rows.join(
            lookup_table, expr(f"~{replaced_keys[0]} = _stand_in"), how
        ).drop("_stand_in")
    return (
        rows.selectExpr("*", derived_key)
        .join(lookup_table, ["_stand_in", *remaining_keys], how)
        .drop("_stand_in")
    )


def lookup_optional(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run a left ``lookup`` on an often-null key. Null keys cannot match, so they skip the join and its shuffle.

    ``rows`` is read twice, so it should come directly from a table or an aggregation.
    """
    joined = lookup(rows.filter(isnotnull(key)), table, key)
    return joined.unionByName(rows.filter(isnull(key)), allowMissingColumns=True)


def shuffle_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run a left ``lookup`` as a sort-merge join, for narrow ``rows`` and a table with a similar row count.

    A broadcast would save little, and its hash table is many times larger than the stored size Spark plans with.
    """
    return lookup(rows, table.hint("merge"), on)


def lookup_exploded(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run an inner ``lookup`` as a sort-merge join, for rows produced by an ``explode``.

    Spark estimates their size from before the explode, and would otherwise collect and broadcast them.
    """
    return lookup(rows, table.hint("merge"), on, "inner")


def flag_known_keys(
    rows: DataFrame, known_keys: DataFrame, flag_column: str
) -> DataFrame:
    """Flag the rows whose key exists in ``known_keys``, which must not contain duplicates."""
    joined = lookup(
        rows, known_keys.withColumn(flag_column, lit(True)), known_keys.columns
    )
    return joined.withColumn(flag_column, isnotnull(flag_column))


def find_missing_keys(rows: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return the distinct non-null keys in ``rows`` that are missing from ``known_keys``.

    The result is usually small even when ``known_keys`` is far too large to broadcast. Materializing it, so that
    its size is known, and joining the rows to it shuffles only the key columns rather than full rows.
    """
    distinct_keys = rows.select(*known_keys.columns).dropna().distinct()
    # Spark could push an anti join below the distinct, which would shuffle every row.
    return (
        flag_known_keys(distinct_keys, known_keys, "_known")
        .filter("NOT _known")
        .drop("_known")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted inner join for keys that may be skewed on both sides.

    Such keys produce far more rows than they read, which Spark's skew handling cannot predict. Their
    rows are therefore salted into buckets on each side, and each pair of buckets (a tile) is joined separately.
    """
    tagged_keys = left.selectExpr(*on, "true AS _is_left").union(
        right.selectExpr(*on, "false")
    )
    salt_counts = tagged_keys.groupBy(*on).agg(
        expr(f"ceil(count_if(_is_left) / {tile_rows}) AS _left_bands"),
        expr(f"ceil(count_if(NOT _is_left) / {tile_rows}) AS _right_bands"),
    )
    skewed_keys = salt_counts.filter("_left_bands * _right_bands > 1")
    join_keys = [*on, "_left_band", "_right_band"]

    def add_salt(rows: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        salted = lookup(rows, skewed_keys, on).selectExpr(
            *rows.columns,
            f"pmod(xxhash64({', '.join(rows.columns)}), coalesce({own_salt}s, 1)) AS {own_salt}",
            f"explode(sequence(0, coalesce({other_salt}s, 1) - 1)) AS {other_salt}",
        )
        # Set the partition count explicitly, or Spark would coalesce partitions based on their input size.
        return salted.repartition(get_shuffle_partitions(rows.sparkSession), *join_keys)

    joined = add_salt(left, "_left_band", "_right_band").join(
        add_salt(right, "_right_band", "_left_band"), join_keys
    )
    return joined.drop("_left_band", "_right_band")
