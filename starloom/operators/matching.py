"""Match returns to their original sales in last-in, first-out (LIFO) order.

Each match depends on the units consumed by earlier returns, which a window function cannot express, so
tasks process sorted line items sequentially. To limit skew from a high-volume customer and product, each
day is matched separately first. This does not affect the result, because a return prefers any same-day sale
to all earlier ones. Only unmatched returns and their few candidate sales are then matched across days.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number, to_date

from starloom.operators.joins import lookup
from starloom.session import materialized

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def match_returns(line_items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Match returns to sales, producing the ``id`` and ``sale_id`` of each matched return.

    Returns are processed by time and id. Each consumes all its units from the latest strictly earlier sale
    with the same ``keys`` and enough units remaining; ties on time go to the sale with the highest id.

    Args:
        line_items: Rows with a unique ``id``, a ``time`` and a ``quantity``, which is negative for a return.
            Rows with a null in these columns or in ``keys`` are ignored.
        keys: The columns on which a return and its sale must match.
    """
    line_items = (
        line_items.select(*keys, "time", "id", "quantity")
        .dropna()
        .filter("quantity <> 0")
    )
    groups_with_returns = lookup(
        line_items,
        line_items.filter("quantity < 0").select(*keys).distinct(),
        keys,
        "semi",
    )
    daily = materialized(
        _match_sequentially(
            groups_with_returns.withColumn("day", to_date("time")), [*keys, "day"]
        )
    )

    unmatched_returns = daily.filter("quantity < 0 AND sale_id IS NULL")
    # Sales with the same day and quantity are consumed newest first, so n returns can match only the newest n.
    recency_rank = row_number().over(
        Window.partitionBy(*keys, "day", "quantity").orderBy(desc("time"), desc("id"))
    )
    open_sales = lookup(
        daily.filter("quantity > 0"),
        unmatched_returns.groupBy(*keys).count(),
        keys,
        "inner",
    )
    candidates = (
        open_sales.withColumn("newness", recency_rank)
        .filter("newness <= count")
        .select(*line_items.columns)
    )
    cross_day = _match_sequentially(
        unmatched_returns.select(*line_items.columns).union(candidates), keys
    )
    return (
        daily.select("id", "sale_id")
        .union(cross_day.select("id", "sale_id"))
        .filter("sale_id IS NOT NULL")
    )


class _OpenSales:
    """A group's sales with units remaining, stored in one newest-first heap per remaining quantity."""

    def __init__(self) -> None:
        self.by_units: dict[int, list[tuple]] = {}

    def add(self, units: int, sale: tuple) -> None:
        if units:
            heapq.heappush(self.by_units.setdefault(units, []), sale)

    def take(self, requested_units: int) -> tuple | None:
        candidates = [
            (heap[0], units)
            for units, heap in self.by_units.items()
            if units >= requested_units
        ]
        if not candidates:
            return None
        sale, units = min(candidates)
        heapq.heappop(self.by_units[units])
        if not self.by_units[units]:
            del self.by_units[units]
        self.add(units - requested_units, sale)
        return sale


def _match_sequentially(line_items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Output each return with its ``sale_id`` (null if unmatched) and each open sale with its remaining ``quantity``."""
    df = line_items.select(
        *keys, "time", "id", "quantity", lit(None).cast("long").alias("sale_id")
    )
    ordered = df.repartition(*keys).sortWithinPartitions(
        *keys, "time", col("quantity") > 0, "id"
    )
    return ordered.mapInArrow(_match_batches, df.schema)


def _match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_key, open_sales, priority, schema = None, _OpenSales(), 0, None

    def get_remaining_sales() -> list[tuple]:
        return [
            (*current_key, *sale[1:], units, None)
            for units, heap in open_sales.by_units.items()
            for sale in heap
        ]

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    for batch in batches:
        schema, output_rows = batch.schema, []
        for *key, time, line_id, quantity, _ in zip(*batch.to_pydict().values()):
            if key != current_key:
                output_rows += get_remaining_sales()
                current_key, open_sales = key, _OpenSales()
            priority -= 1
            if quantity > 0:
                open_sales.add(quantity, (priority, time, line_id))
            else:
                sale = open_sales.take(-quantity)
                output_rows.append(
                    (*key, time, line_id, quantity, sale[-1] if sale else None)
                )
        yield to_record_batch(output_rows)
    if schema:
        yield to_record_batch(get_remaining_sales())
