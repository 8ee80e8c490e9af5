from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from starloom.functions.runs import RunTimeline
from tests.support import assert_same_rows

START = datetime(2023, 9, 29, 0, 30)
SCHEDULES = {
    "none": [],
    "one": [START],
    "hourly": [START + timedelta(hours=hours) for hours in range(100)],
    "daily": [START + timedelta(days=days) for days in range(1100)],
    "weekly": [START + timedelta(weeks=weeks) for weeks in range(100)],
    "around_1970": [
        datetime(1969, 12, 1, 23, 59, 59, 999_999) + timedelta(days=days)
        for days in range(60)
    ],
}


@pytest.mark.parametrize("clocks", SCHEDULES.values(), ids=SCHEDULES)
def test_timeline_returns_adjacent_runs_and_null_for_unknown_timestamps(spark, clocks):
    runs = RunTimeline([*reversed(clocks), *clocks])
    unmatched_rows = [
        (ts, None, None) for ts in (None, START + timedelta(microseconds=1))
    ]
    expected = [*zip(clocks, [None, *clocks], [*clocks[1:], None]), *unmatched_rows]
    df = spark.createDataFrame([row[:1] for row in expected], "run_ts timestamp_ntz")
    assert_same_rows(
        df.select("run_ts", runs.before().alias("before"), runs.after().alias("after")),
        expected,
    )
