"""Tests for the extract completeness and feed gap checks, using injected data loss and outages."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from starloom.quality import extract_completeness, store_feed_gaps
from tests.support import (
    APR,
    assert_matches_sql_definition,
    assert_same_rows,
    landed,
    write_landing,
)


def test_completeness_detects_partially_and_fully_missing_extracts(spark, tmp_path):
    # Each run exported 100 rows. No rows landed for the fifth run, and the seventh run is unregistered.
    runs = [datetime(2024, month, 1) for month in range(1, 9)]
    missing_ids = {*range(41, 46), *range(91, 101), *range(201, 221), *range(401, 501)}
    rows = [
        (row_id, runs[(row_id - 1) // 100], row_id, "A")
        for row_id in range(1, 801)
        if row_id not in missing_ids
    ]
    landing_dir = write_landing(
        tmp_path, runs[:6] + runs[7:], src_country=rows + rows[:3]
    )

    result_df = extract_completeness(spark, landing_dir)
    assert_matches_sql_definition(result_df, extract_completeness, landing_dir)
    assert_same_rows(
        result_df.filter("entity = 'country'").drop(
            "entity", "first_row_id", "last_row_id"
        ),
        [
            (runs[0], 88, 3, 5, None, 10),
            (runs[1], 100, 0, 0, 10, 20),
            (runs[2], 80, 0, 0, 20, 0),
            (runs[3], 100, 0, 0, 0, 100),
            (runs[4], 0, 0, 0, 100, 100),
            (runs[5], 100, 0, 0, 100, 0),
            (runs[7], 100, 0, 0, 0, None),
        ],
    )


@pytest.mark.parametrize("clock_was_reset", [False, True])
def test_feed_gaps_detects_outages_of_any_length_and_age(
    spark, tmp_path, clock_was_reset
):
    # Each store has a sale on each of the last 540 days, except during these outages (in days before the run).
    outages = {
        1: range(1, 60),
        2: range(1, 362),
        3: range(1, 400),
        4: range(101, 371),
        5: range(7, 540, 7),
    }
    sales = [
        (store, APR - timedelta(age))
        for store in outages
        for age in range(1, 541)
        if age not in outages[store]
    ]
    sales += [(store, datetime(2000, 1, 1)) for store in outages if clock_was_reset]
    landing_dir = write_landing(
        tmp_path,
        [APR],
        src_store=landed({APR: [(store, None, "A") for store in outages]}),
        src_sales=landed(
            {
                APR: [
                    (n, store, 1, None, time, 1, None, None)
                    for n, (store, time) in enumerate(sales)
                ]
            }
        ),
    )
    gaps_df = store_feed_gaps(spark, landing_dir)
    assert_matches_sql_definition(gaps_df, store_feed_gaps, landing_dir)
    assert_same_rows(
        gaps_df.filter("NOT clock_suspect").select(
            "store_id", "silent_days", "ongoing"
        ),
        [(1, 59, True), (2, 361, True), (3, 399, True), (4, 270, False)],
    )
    assert (
        gaps_df.filter("clock_suspect AND first_day = DATE '2000-01-02'").count()
        == len(outages) * clock_was_reset
    )
