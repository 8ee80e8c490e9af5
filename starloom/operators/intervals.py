"""Point-in-time lookup in a versioned dimension whose versions may overlap or leave gaps.

A range join on the natural key would compare every row with every version of its key, which is
quadratic for a key that is frequent in both tables. Only short histories are therefore searched
directly. Long ones are indexed on a hierarchical grid of time cells that grow 16x per level: each
version maps to the largest cells it fully covers, and each timestamp probes the one cell that
contains it on each level. This is an equi-join with a fixed cost per version and per timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, expr, isnotnull, lit, struct

from starloom.functions.clock import epoch_micros
from starloom.operators.groups import split_large_groups
from starloom.operators.joins import lookup
from starloom.session import get_shuffle_partitions

SHORT_HISTORY = 64
# In epoch microseconds: well past the year 9999, and aligned to a cell boundary on every level.
END_OF_TIME = 2**60

# A level is the number of low bits dropped from a microsecond timestamp to get its cell.
_GRID_LEVELS_EXPR = "explode(sequence(0, 60, 4)) AS level"


def is_valid_at(time: Column, version: Column | None = None) -> Column:
    """Check whether ``time`` is in ``[start_date, close_date)`` of ``version``, which defaults to the current row."""
    start, close = (
        col(name) if version is None else version[name]
        for name in ("start_date", "close_date")
    )
    return (start <= time) & (close.isNull() | (close > time))


def with_span(versions: DataFrame) -> DataFrame:
    """Add ``span_start`` and ``span_end`` in epoch microseconds, and drop versions with an empty interval."""
    bounds = {
        "span_start": epoch_micros("start_date"),
        "span_end": coalesce(epoch_micros("close_date"), lit(END_OF_TIME)),
    }
    return versions.withColumns(bounds).filter("span_start < span_end")


def with_version_as_of(
    rows: DataFrame,
    versions: DataFrame,
    join_key: str,
    time: str,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Add the ``version`` valid at each row's time, and ``has_versions``, which is true if its key has any version.

    ``version`` is a struct of ``id_sk`` and the given fields, or null. If several match, the highest ``id_sk`` is used.

    Args:
        rows: The rows to look up; each is returned exactly once.
        versions: A dimension with ``id_sk``, ``source_id``, ``start_date`` and ``close_date``.
        join_key: The column of ``rows`` that holds a ``source_id``.
        time: The timestamp column of ``rows``.
        fields: Additional columns of ``versions`` to return.
    """
    packed = versions.select(
        col("source_id").alias(join_key),
        "start_date",
        "close_date",
        struct("id_sk", *fields).alias("version"),
    )
    short_histories, long_histories = split_large_groups(
        packed, [join_key], SHORT_HISTORY
    )
    histories = short_histories.groupBy(join_key).agg(
        expr("collect_list(struct(start_date, close_date, version)) AS _history")
    )
    matched_version = array_max(
        F.filter("_history", lambda entry: is_valid_at(col(time), entry))["version"]
    )
    columns = rows.columns
    if long_histories is not None:
        long_history_keys = long_histories.select(join_key).distinct()
        timestamps = lookup(
            rows.select(join_key, time), long_history_keys, join_key, "semi"
        ).distinct()
        rows = lookup(
            rows,
            _search_grid(timestamps, long_histories, join_key, time),
            [join_key, time],
        )
        histories = histories.union(long_history_keys.selectExpr(join_key, "array()"))
        matched_version = coalesce("_on_grid", matched_version)
    joined = lookup(rows, histories, join_key)
    return joined.select(
        *columns,
        matched_version.alias("version"),
        isnotnull("_history").alias("has_versions"),
    )


def _search_grid(
    timestamps: DataFrame, versions: DataFrame, join_key: str, time: str
) -> DataFrame:
    """Return the valid version as ``_on_grid`` for each key and timestamp that has one."""
    # A version covers cells low to high - 1 of a level. The next level covers the range between
    # multiples of 16, which leaves at most 15 cells at either end on this level.
    grid_index = (
        with_span(versions)
        .select(join_key, "version.id_sk", "span_start", "span_end")
        .repartition(get_shuffle_partitions(versions.sparkSession), "id_sk")
        .selectExpr("*", _GRID_LEVELS_EXPR)
        .selectExpr(
            "*",
            "shiftright(span_start - 1, level) + 1 AS low",
            "shiftright(span_end, level) AS high",
        )
        .filter("low < high")
        .selectExpr("*", "explode(sequence(-15, 14)) AS step")
        .selectExpr("*", "if(step < 0, high, low) + step AS cell")
        .filter(
            "cell >= low AND cell < high AND (cell < ((low + 15) & -16) OR cell >= (high & -16))"
        )
        .groupBy("cell", "level", join_key)
        .agg(F.max("id_sk").alias("id_sk"))
    )
    probes = (
        timestamps.withColumn("moment", epoch_micros(time))
        .selectExpr("*", _GRID_LEVELS_EXPR)
        .selectExpr(join_key, time, "level", "shiftright(moment, level) AS cell")
    )
    matches = lookup(probes, grid_index, ["cell", "level", join_key], "inner")
    version_keys = matches.groupBy(join_key, time).agg(F.max("id_sk").alias("id_sk"))
    return lookup(
        version_keys,
        versions.selectExpr("version.id_sk", "version AS _on_grid"),
        "id_sk",
    ).drop("id_sk")
