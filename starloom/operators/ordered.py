"""Running aggregates over ordered groups of any size, up to a whole table.

A window processes each group in a single task, so only small groups use one directly. Large groups are
range-partitioned into slices of roughly equal size. One window runs within each slice, and a second
runs over the per-slice aggregates, one row each, to add the contribution of the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from starloom.operators.groups import split_large_groups
from starloom.operators.joins import lookup
from starloom.session import materialized


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows, with a function to combine two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        ordering = [desc(name) if self.looks_ahead else asc(name) for name in order_by]
        window = (
            Window.partitionBy(*keys)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(self.value).over(window)


def sum_before(value: Column | str) -> RunningAggregate:
    """Return the sum over the preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum over the preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Return the minimum over the following rows; null for the last row."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys``, or over the whole table if ``keys`` is empty.

    The ``order_by`` columns sort ascending and must uniquely identify a row within its group. Keys must not be null.
    """
    if not keys:
        return _aggregate_in_slices(
            df.withColumn("_table", lit(0)), ["_table"], order_by, aggs
        ).drop("_table")
    small, large = split_large_groups(df, keys)
    result = small.withColumns(
        {
            name: agg.combine(agg.over(keys, order_by), lit(None))
            for name, agg in aggs.items()
        }
    )
    return (
        result
        if large is None
        else result.unionByName(_aggregate_in_slices(large, keys, order_by, aggs))
    )


def count_below(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each group's distinct values, with counts of the rows ``equal`` to and ``below`` each value."""
    counts = materialized(
        df.groupBy(*keys, value_column).agg(count("*").alias("equal"))
    )
    return with_running_aggregates(
        counts, keys, [value_column], below=sum_before("equal")
    )


def _aggregate_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to ensure both passes below see the same ones.
    sliced = materialized(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_keys = [*keys, "_slice"]
    slice_aggs = [agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()]
    summaries = sliced.groupBy(*slice_keys).agg(*slice_aggs)
    across_slices = summaries.select(
        *slice_keys,
        *(
            replace(agg, value=name).over(keys, ["_slice"]).alias(f"_other_{name}")
            for name, agg in aggs.items()
        ),
    )
    within_slices = sliced.withColumns(
        {name: agg.over(slice_keys, order_by) for name, agg in aggs.items()}
    )
    return lookup(within_slices, across_slices, slice_keys).select(
        *df.columns,
        *(
            agg.combine(col(name), col(f"_other_{name}")).alias(name)
            for name, agg in aggs.items()
        ),
    )
