"""Column expressions that look up load runs without a join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    map_from_arrays,
    pmod,
    to_date,
    try_element_at,
    unix_date,
)

from starloom.functions.clock import instant, timestamp_array

# Spark scans map literals linearly, so runs are bucketed by date into maps of roughly this size.
RUNS_PER_BUCKET = 16
_EPOCH = date(1970, 1, 1)


class RunTimeline:
    """The timestamps of all load runs, oldest first."""

    def __init__(self, timestamps: Iterable[datetime]):
        self.clocks = sorted(set(timestamps))
        self.first = min(self.clocks, default=None)
        self.latest = max(self.clocks, default=None)

    def __iter__(self) -> Iterator[datetime]:
        return iter(self.clocks)

    def includes(self, run_col: str = "run_ts") -> Column:
        """Return whether ``run_col`` is a known run timestamp. Uses a literal IN list to allow predicate pushdown."""
        return col(run_col).isin([instant(ts) for ts in self.clocks])

    def before(self, run_col: str = "run_ts") -> Column:
        """Return the timestamp of the run preceding ``run_col``, or null for the first run."""
        return _map_run_timestamp(run_col, dict(zip(self.clocks[1:], self.clocks)))

    def after(self, run_col: str = "run_ts") -> Column:
        """Return the timestamp of the run following ``run_col``, or null for the latest run."""
        return _map_run_timestamp(run_col, dict(zip(self.clocks, self.clocks[1:])))


def _map_run_timestamp(run_col: str, mapping: dict[datetime, datetime]) -> Column:
    """Look up ``run_col`` in ``mapping``; null if absent. Each row scans one bucket, regardless of history length."""
    buckets = [[] for _ in range(len(mapping) // RUNS_PER_BUCKET + 1)]
    for ts in mapping:
        buckets[(ts.date() - _EPOCH).days % len(buckets)].append(ts)
    maps = [
        map_from_arrays(
            timestamp_array(keys), timestamp_array([mapping[ts] for ts in keys])
        )
        for keys in buckets
    ]
    bucket_index = (
        pmod(unix_date(to_date(run_col)), lit(len(maps))) if len(maps) > 1 else lit(0)
    )
    return try_element_at(get(array(*maps), bucket_index), col(run_col))
