"""Tests for the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from starloom.functions.clock import instant
from starloom.jobs import run_job
from starloom.model import PRODUCT, SALES
from starloom.operators.fact_merge import merge_facts, resolve_sales
from starloom.operators.joins import lookup
from starloom.session import materialized
from starloom.sources.landing import LandingZone
from starloom.streaming import stream_product_parent_history
from tests.support import (
    APR,
    assert_matches_sql_definition,
    assert_same_rows,
    configured,
)

# Minimal session settings for AQE skew joins, with size thresholds scaled down to the test data.
PLAIN_SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield explain


def test_report_scan_pushes_down_run_filter_and_prunes_columns(
    spark, landings, plan_of
):
    plan = plan_of(
        LandingZone(spark, landings["small"]).current(SALES).select("amount")
    )
    assert "EqualTo(run_ts," in plan
    assert (
        "struct<row_id:bigint,run_ts:timestamp_ntz,id:bigint,amount:decimal(20,2)>"
        in plan
    )
    assert "partial_max_by" in plan


def test_landing_partitioned_by_run_supports_pruning_and_streaming(
    spark, landings, tmp_path, plan_of
):
    unpartitioned = LandingZone(spark, landings["dirty"])
    unpartitioned.run_table().write.parquet(str(tmp_path / "load_runs.parquet"))
    unpartitioned.landed(PRODUCT).write.parquet(
        str(tmp_path / "src_product.parquet"), partitionBy="run_ts"
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*run_ts",
        plan_of(LandingZone(spark, str(tmp_path)).latest(PRODUCT)),
    )
    history = stream_product_parent_history(spark, str(tmp_path))
    assert_matches_sql_definition(
        history, stream_product_parent_history, landings["dirty"]
    )


def test_reading_active_versions_prunes_history_partitions(loaded, plan_of):
    assert re.search(
        r"PartitionFilters: \[[^\]]*active_flag",
        plan_of(loaded("small").active(PRODUCT)),
    )


def test_fact_merge_scans_and_shuffles_once_and_null_customers_bypass_join(
    loaded, spread_out, plan_of
):
    warehouse = loaded("small")
    sales = resolve_sales(
        warehouse.temp[SALES].read(),
        {dim: warehouse.active_keys(dim) for dim in SALES.links},
    )
    join_plan, _, bypass_plan = plan_of(sales).partition("Filter isnull(customer_id")
    assert (
        "Union" in join_plan
        and "Filter isnotnull(customer_id" in join_plan
        and "DWH_D_CUSTOMER_LU" not in bypass_plan
    )

    key_floor = warehouse.key_floor(SALES.name, APR)
    plan = plan_of(
        merge_facts(
            warehouse.read(SALES.name), materialized(sales), instant(APR), key_floor
        )
    )
    plan_above_fact_scan, _ = plan.split("DWH_F_SALES_TRXN_B")
    assert (
        plan_above_fact_scan.count("Exchange")
        == plan_above_fact_scan.count("Sort ")
        == 1
    )
    assert "Join" not in plan and "max(" not in plan


def test_lookup_does_not_shuffle_extra_copy_of_integer_key(spark, spread_out, plan_of):
    keys = [None, 0, -1, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame(
        [("sale", key) for key in (*keys, 7)], "kind string, key long"
    )
    result = lookup(
        df,
        spark.createDataFrame([(key, key) for key in keys], "key long, label long"),
        "key",
    )
    assert "hashpartitioning(~key" in plan_of(result)
    assert_same_rows(result, [("sale", 7, None), *(("sale", key, key) for key in keys)])


def test_all_runs_are_compared_in_one_shuffle(spark, landings, plan_of):
    assert (
        plan_of(run_job(spark, "customer_attribute_changes", landings["small"])).count(
            "Exchange"
        )
        == 1
    )


def test_top_products_limit_is_applied_before_shuffle(spark, landings, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(run_job(spark, "top_products_by_region", landings["small"])),
    )


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_lookup_enables_aqe_skew_join_where_plain_join_does_not(
    spark, plan_of, key_type
):
    key_expr = f"CAST(if(id % 3 = 0, 0, id % 1000) AS {key_type}) AS key"
    sales = spark.range(0, 150_000, 1, 8).selectExpr(key_expr, "xxhash64(id) AS amount")
    key_counts = sales.groupBy("key").count()

    def uses_skew_join(joined: DataFrame) -> bool:
        totals = joined.groupBy("key").max("amount", "count")
        with configured(spark, PLAIN_SKEW_SETTINGS):
            totals.collect()
        return "skew=true" in plan_of(totals)

    assert uses_skew_join(lookup(sales, key_counts, "key"))
    assert not uses_skew_join(sales.join(key_counts, "key", "left"))
