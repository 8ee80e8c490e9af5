"""Test the operators that distribute large groups across tasks against brute-force implementations."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starloom.model import INTEGER, TIME, build_schema
from starloom.operators import intervals, itemsets, similarity
from starloom.operators.components import connected_components
from starloom.operators.groups import split_large_groups
from starloom.operators.joins import lookup, tiled_join
from starloom.operators.ordered import (
    count_below,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from starloom.operators.rows import explode_range, get_latest_rows
from tests.support import assert_same_rows, largest_task_share, collect_tuples


@pytest.mark.parametrize("order", [["n"], ["day", "n"]])
def test_get_latest_rows_preserves_null_values(spark, order):
    rows = [
        (1, 1, 1, "old"),
        (1, 2, 2, None),
        (1, 2, 2, None),
        (2, 1, 3, "only"),
        (None, 1, 4, "no key"),
    ]
    df = spark.createDataFrame(rows, "id int, day int, n int, text string")
    latest = get_latest_rows(df, ["id"], order, copies=count("*"))
    assert_same_rows(latest, [(1, 2, 2, None, 3), (2, 1, 3, "only", 1)])


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("keys", [["n"], ["text"], ["text", "n"]])
def test_lookup_matches_plain_join(spark, how, keys):
    values = [
        (0, "a"),
        (-1, "a"),
        (-(2**63), "b"),
        (2**63 - 1, None),
        (None, "c"),
        (5, "d"),
    ]
    df = spark.createDataFrame(values * 2, "n bigint, text string")
    lookup_df = spark.createDataFrame(values[1:5], df.schema).select(
        *keys, lit("found").alias("mark")
    )
    expected = df.join(lookup_df, keys, how)
    assert_same_rows(
        lookup(df, lookup_df, keys, how).select(*expected.columns),
        collect_tuples(expected),
    )


def test_split_large_groups_keeps_groups_intact_with_estimated_sizes(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id % 500) AS key", "id")
    small, large = split_large_groups(df, ["key"])
    assert_same_rows(large.groupBy("key").count(), [(-1, 30_000)])
    assert small.count() == 60_000
    assert split_large_groups(small, ["key"])[1] is None


def test_tiled_join_distributes_key_skewed_on_both_sides(spark):
    left = spark.range(330).selectExpr("greatest(id - 300, 0) AS key", "id AS a")
    right = spark.range(250).selectExpr("greatest(id - 200, 0) AS key", "id AS b")
    joined = tiled_join(left, right, ["key"], tile_rows=20)
    assert_same_rows(joined, collect_tuples(left.join(right, "key")))
    assert largest_task_share(joined) < 0.25


def test_explode_range_distributes_long_range_across_tasks(spark):
    numbers = explode_range(
        spark.createDataFrame([("a", 1001), ("b", 1)], "key string, n bigint"),
        "n",
        "i",
        10,
    )
    assert_same_rows(numbers, [("b", 1), *(("a", i) for i in range(1, 1002))])
    assert largest_task_share(numbers) < 0.25


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_span_partitions_of_large_group(spark, spread_out, keys):
    rng = Random(1)
    groups = [0] * 30 + [1] * 9 + list(range(2, 12))
    values = [None, *range(-50, 50)]
    rows = [(rng.choice(groups), n, rng.choice(values)) for n in range(300)]
    result = with_running_aggregates(
        spark.createDataFrame(rows, "key int, n int, value int"),
        keys,
        ["n"],
        total=sum_before("value"),
        high=max_before("value"),
        low=min_after("value"),
    )
    expected = []
    for key, n, value in rows:
        group_rows = [
            row for row in rows if row[2] is not None and (row[0] == key or not keys)
        ]
        before = [row[2] for row in group_rows if row[1] < n]
        after = [row[2] for row in group_rows if row[1] > n]
        expected.append(
            (
                key,
                n,
                value,
                sum(before),
                max(before, default=None),
                min(after, default=None),
            )
        )
    assert_same_rows(result, expected)
    assert largest_task_share(result.filter("key = 0")) < 0.6


def test_equal_values_have_the_same_count_below(spark):
    df = spark.createDataFrame(
        [("a", 5), ("a", 5), ("a", -1), ("a", 9), ("b", 9)], "key string, value int"
    )
    counts = count_below(df, ["key"], "value")
    assert_same_rows(
        counts, [("a", -1, 1, 0), ("a", 5, 2, 1), ("a", 9, 1, 3), ("b", 9, 1, 0)]
    )


def test_as_of_lookup_has_microsecond_precision_for_short_and_long_histories(
    spark, monkeypatch
):
    monkeypatch.setattr(intervals, "SHORT_HISTORY", 6)
    rng = Random(2)
    epoch = datetime(1970, 1, 1)
    microsecond = timedelta(microseconds=1)
    bounds = [
        epoch + microsecond * rng.randint(-17, 17) * 16**level
        for level in range(13)
        for _ in range(3)
    ]
    versions = [
        (key, rng.randrange(30), *rng.choices([*bounds, None, None], k=2))
        for key in range(240)
    ]
    timestamps = [
        None,
        datetime.min,
        datetime.max,
        *(ts + microsecond * step for ts in bounds for step in (-1, 0, 1)),
    ]
    events = [(source_id, ts) for source_id in range(31) for ts in timestamps]

    def find_expected_version(source_id: int, ts: datetime | None) -> tuple:
        history = [
            (key, start, close)
            for key, member_id, start, close in versions
            if member_id == source_id
        ]
        started = [
            (key, close)
            for key, start, close in history
            if ts and start and start <= ts
        ]
        valid_keys = [key for key, close in started if close is None or close > ts]
        return source_id, ts, max(valid_keys, default=None), bool(history)

    result = intervals.with_version_as_of(
        spark.createDataFrame(events, "member bigint, time timestamp_ntz"),
        spark.createDataFrame(
            versions,
            build_schema(
                id_sk=INTEGER, source_id=INTEGER, start_date=TIME, close_date=TIME
            ),
        ),
        "member",
        "time",
    )
    expected = [find_expected_version(*event) for event in events]
    assert_same_rows(
        result.select("member", "time", "version.id_sk", "has_versions"), expected
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    shuffled = Random(3).sample(range(1000, 1200), 200)
    edges = [
        *((node, node + 1) for node in range(499)),
        *zip(shuffled, shuffled[1:] + shuffled[:1], strict=True),
        *((2999, node) for node in range(2000, 2999)),
        (-1, -2),
        (-2, -1),
        (7000, 7000),
    ]
    labels = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    components = (
        labels.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert_same_rows(
        components, [(-2, -1, 2), (0, 499, 500), (1000, 1199, 200), (2000, 2999, 1000)]
    )


def make_group_members(spark, groups: list):
    rows = [(group, item) for group, items in enumerate(groups) for item in items]
    return spark.createDataFrame(rows, "group bigint, item bigint")


@pytest.mark.parametrize("min_groups", [1, 3, 12])
def test_pair_counts_are_exact_when_large_groups_are_handled_separately(
    spark, monkeypatch, min_groups
):
    monkeypatch.setattr(itemsets, "SMALL_GROUP", 4)
    rng = Random(min_groups)
    groups = [
        sorted({int(rng.expovariate(0.08)) for _ in range(rng.randint(1, 25))})
        for _ in range(50)
    ]
    counts = Counter(pair for items in groups for pair in combinations(items, 2))
    result = (
        itemsets.find_pair_occurrences(make_group_members(spark, groups), min_groups)
        .groupBy("item_a", "item_b")
        .count()
    )
    frequent = [(*pair, n) for pair, n in counts.items() if n >= min_groups]
    assert_same_rows(result.filter(f"count >= {min_groups}"), frequent)


def test_two_large_groups_are_counted_without_enumerating_pairs(spark):
    occurrences = itemsets.find_pair_occurrences(
        make_group_members(spark, [range(20_000), range(30_000), [5, 6], [6, 25_000]]),
        3,
    )
    assert_same_rows(
        occurrences.groupBy("item_a", "item_b").count(), [(5, 6, 3), (6, 25_000, 2)]
    )


def test_all_frequent_itemsets_are_found(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "SMALL_GROUP", 5)
    rng = Random(4)
    groups = [
        range(10),
        *(sorted(rng.sample(range(10), rng.randint(1, 7))) for _ in range(25)),
    ]
    counts = Counter(
        subset
        for items in groups
        for size in range(1, 11)
        for subset in combinations(items, size)
    )
    frequent = [(subset, n) for subset, n in counts.items() if n >= 4]
    assert max(len(subset) for subset, _ in frequent) >= 4
    assert_same_rows(
        itemsets.find_frequent_itemsets(make_group_members(spark, groups), 4), frequent
    )


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current = [i]
        for j, right_char in enumerate(right):
            current.append(
                min(
                    current[-1] + 1,
                    previous[j + 1] + 1,
                    previous[j] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


def test_finds_all_similar_pairs_in_small_and_large_blocks(spark):
    rng, alphabet = Random(5), "abcd\U0001f4e6"

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    base_texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 1, 2, 3, 5, 6, 7, 11, 12, 13, 25)
    ]
    texts = [add_typos(base_text) for base_text in base_texts for _ in range(40)]
    rows = [(n, "large" if n % 10 else "small", text) for n, text in enumerate(texts)]
    distances = [
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    ]
    pairs = similarity.find_similar_pairs(
        spark.createDataFrame(rows, "id bigint, block string, text string")
    )
    assert_same_rows(pairs, [pair for pair in distances if pair[2] <= 2])
