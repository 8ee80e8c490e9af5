"""Deduplicate, union and explode rows without overloading a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from starloom.model import Entity
from starloom.session import get_shuffle_partitions

NUMBERS_PER_BLOCK = 50_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_by_entity(
    entities: Iterable[Entity], build: Callable[[Entity], DataFrame]
) -> DataFrame:
    """Union one DataFrame per entity, adding a leading ``entity`` column."""
    return union_all(
        build(entity).selectExpr(f"'{entity.name}' AS entity", "*")
        for entity in entities
    )


def multiset_diff_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with both tables' row counts and the number of rows removed and added, counting duplicates."""
    tagged = before.selectExpr("*", "true AS _is_old").union(
        after.selectExpr("*", "false")
    )
    counts = tagged.groupBy(*before.columns).agg(
        F.expr("count_if(_is_old) AS old"), F.expr("count_if(!_is_old) AS new")
    )
    metrics = {
        "rows_before": "old",
        "rows_after": "new",
        "removed_rows": "old - new",
        "added_rows": "new - old",
    }
    return counts.selectExpr(
        *(
            f"zeroifnull(sum(greatest({expr}, 0))) AS {name}"
            for name, expr in metrics.items()
        )
    )


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("row_id",),
    **aggs: Column,
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each non-null key, along with any ``aggs``.

    Rows that tie on ``order_by`` must be exact duplicates. Uses an aggregation instead of a window, so
    that the rows of a hot key are combined before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *aggs)]
    grouped = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)).groupBy(
        *keys
    )
    named_aggs = [agg.alias(name) for name, agg in aggs.items()]
    if len(order_by) == 1:
        # Aggregating each column separately lets Spark prune unused columns down to the scan.
        return grouped.agg(
            *(
                F.expr(f"max_by({name}, {order_by[0]}) AS {name}")
                for name in value_columns
            ),
            *named_aggs,
        )
    latest_row = F.max(struct(*dict.fromkeys([*order_by, *value_columns]))).alias(
        "_latest"
    )
    return grouped.agg(latest_row, *named_aggs).select(
        *keys, *(f"_latest.{name}" for name in value_columns), *aggs
    )


def explode_range(
    df: DataFrame,
    count_column: str,
    output_column: str,
    block_size: int = NUMBERS_PER_BLOCK,
) -> DataFrame:
    """Repeat each row ``count_column`` times, numbered from 1 in ``output_column``. Counts must be at least 1.

    Long ranges are split into blocks that separate tasks expand. The partition count is explicit, because
    Spark would otherwise coalesce the small input of the explode into one partition.
    """
    blocks = df.selectExpr(
        "*", f"explode(sequence(1, {count_column}, {block_size})) AS _start"
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(df.sparkSession), *blocks.columns
    )
    sequence_expr = (
        f"sequence(_start, least({count_column}, _start + {block_size - 1}))"
    )
    return repartitioned.selectExpr(
        *df.columns, f"explode({sequence_expr}) AS {output_column}"
    ).drop(count_column)
