"""Separate groups that fit in one task from large groups that must be distributed across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from starloom.operators.joins import lookup
from starloom.session import materialized

# Window partitions up to this size are cheap to process in a single task.
MAX_WINDOW_ROWS = 10_000
# Expected number of sampled rows for a group at the size limit; determines the sampling fraction.
SAMPLE_ROWS_AT_LIMIT = 100


def split_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int | None = None,
    size_column: str | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into small groups (at most ``limit`` rows) and large groups (None if there are none).

    Group sizes are computed eagerly from the key columns alone, so that callers plan the expensive
    large-group path only when needed. For limits above 100, sizes are estimated from a sample, which
    avoids most of the shuffle; each group still ends up entirely in one of the two outputs.

    Args:
        rows: The rows to split.
        keys: The grouping columns; they must not be null.
        limit: The maximum size of a small group. Defaults to ``MAX_WINDOW_ROWS``.
        size_column: If set, the name of a group size column to add to the rows of large groups.
    """
    limit = limit or MAX_WINDOW_ROWS
    fraction = min(1.0, SAMPLE_ROWS_AT_LIMIT / limit)
    sizes = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("_size"))
    )
    large_groups = materialized(sizes.filter(col("_size") > limit))
    if large_groups.isEmpty():
        return rows, None
    extra_columns = [col("_size").alias(size_column)] if size_column else []
    return (
        lookup(rows, large_groups, keys, "anti").select(*rows.columns),
        lookup(rows, large_groups, keys, "inner").select(*rows.columns, *extra_columns),
    )
