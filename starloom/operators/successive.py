"""Change detection between consecutive full extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, expr, lag, lead, when

from starloom.functions.runs import RunTimeline
from starloom.operators.groups import split_large_groups
from starloom.operators.rows import get_latest_rows


def deduplicate_by_run_and_key(extracts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each run and non-null key, partitioned by key.

    Downstream windows and aggregations by key need no second shuffle. Skewed keys are first reduced to
    one row per run by an aggregation that is distributed across tasks.
    """
    df, skewed_df = split_large_groups(extracts.dropna(subset=list(keys)), keys)
    if skewed_df is not None:
        df = df.unionByName(get_latest_rows(skewed_df, [*keys, "run_ts"]))
    next_run_ts = lead("run_ts").over(
        Window.partitionBy(*keys).orderBy("run_ts", "row_id")
    )
    return (
        df.withColumn("_following", next_run_ts)
        .filter("_following IS DISTINCT FROM run_ts")
        .drop("_following")
    )


def detect_run_changes(
    deduplicated_df: DataFrame, runs: RunTimeline, keys: Sequence[str]
) -> DataFrame:
    """Return one row per run and key whose ``value`` changed since the previous run.

    ``deduplicated_df`` has one row per run and key, so window size is bounded by the number of runs. In
    the result, ``old`` and ``new`` are null where the key is absent from that extract, and
    ``seen_before`` indicates whether any earlier extract contained the key.
    """
    key_window = Window.partitionBy(*keys).orderBy("run_ts")
    history_df = deduplicated_df.select(
        *keys,
        "run_ts",
        "value",
        lag("value").over(key_window).alias("last_value"),
        lag("run_ts").over(key_window).alias("last_seen"),
        lead("run_ts").over(key_window).alias("next_seen"),
    ).withColumns(
        {
            "old": when(col("last_seen") == runs.before(), col("last_value")),
            "next_run": runs.after(),
        }
    )

    upsert_event = _change_if(
        "old IS DISTINCT FROM value", "run_ts", "old", "value", "last_seen IS NOT NULL"
    )
    delete_event = _change_if(
        "next_run IS DISTINCT FROM next_seen", "next_run", "value", "NULL", "true"
    )
    changes = history_df.select(
        *keys, explode(array(upsert_event, delete_event)).alias("change")
    )
    return changes.filter("change IS NOT NULL").select(*keys, "change.*")


def _change_if(
    condition: str, run_ts: str, old: str, new: str, seen_before: str
) -> Column:
    change = f"struct({run_ts} AS run_ts, {old} AS old, {new} AS new, {seen_before} AS seen_before)"
    return when(expr(condition), expr(change))
