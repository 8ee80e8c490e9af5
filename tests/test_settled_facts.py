"""A load shuffles only the sales that can change the fact table, with the same result as a full merge."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from starloom.functions.clock import instant
from starloom.loads.runs import _compare_by_key
from starloom.model import FACT_SCHEMA, SALES
from starloom.operators.fact_merge import (
    deduplicate_sales,
    merge_facts,
    resolve_sales,
    split_merge_candidates,
    find_merge_candidate_ids,
)
from starloom.operators.sieves import (
    BLOOM_FILTER_BITS,
    flag_bloom_matches,
    build_bloom_filter,
)
from starloom.plans.warehouse import Warehouse
from starloom.session import materialized
from starloom.sources.exchange import import_csv
from tests.support import (
    FEB,
    JAN,
    assert_same_rows,
    configured,
    collect_tuples,
    rows_shuffled,
)

ONE = Decimal(1)


def test_bloom_filter_matches_only_members_and_bit_collisions(spark):
    members = [0, 63, 64, -1, 2**63 - 1, -(2**63)]
    non_members = [1, 62, 65, -2, None]
    bloom_filter = build_bloom_filter(
        spark.createDataFrame([(n,) for n in (*members, None)], "n long"), "n"
    )
    probe_df = spark.createDataFrame(
        [(n,) for n in (*members, *non_members, BLOOM_FILTER_BITS)], "n long"
    )
    flagged_df = flag_bloom_matches(probe_df, "n", bloom_filter, "caught")
    assert dict(collect_tuples(flagged_df)) == dict.fromkeys(
        [*members, BLOOM_FILTER_BITS], True
    ) | dict.fromkeys(non_members, False)


def test_only_unique_unchanged_sales_with_current_keys_skip_merge(spark):
    def build_fact_row(sale_id, dimension_keys=(11, 11, 11), customer_id=1):
        return (
            sale_id,
            sale_id,
            *dimension_keys,
            JAN,
            1,
            ONE,
            None,
            JAN,
            1,
            1,
            customer_id,
            JAN,
            1,
        )

    def build_sale_row(sale_id, customer_id=1, money=(ONE, None)):
        return 0, sale_id, 1, 1, customer_id, JAN, 1, *money

    stale_keys = {3: (10, 11, 11), 4: (11, 10, 11), 5: (11, 11, 10), 6: (11, 11, None)}
    facts = [
        build_fact_row(2, (11, 11, None), None),
        *map(build_fact_row, stale_keys, stale_keys.values()),
        *map(build_fact_row, (1, 7, 8, 9, None)),
    ]
    sales = [
        build_sale_row(2, None),
        build_sale_row(7, money=(None, ONE)),
        *map(build_sale_row, (1, *stale_keys, 8, 8, 8, 10, 11, 11, None)),
    ]
    stored_df = spark.createDataFrame(facts, FACT_SCHEMA)
    extract_df = spark.createDataFrame(sales, SALES.staging_schema)
    closed_keys = dict.fromkeys(SALES.links, spark.range(10, 11).toDF("id_sk"))
    candidate_ids = materialized(
        find_merge_candidate_ids(stored_df, extract_df, closed_keys)
    )
    for df, id_column in ((stored_df, "source_id"), (extract_df, "id")):
        assert_same_rows(
            split_merge_candidates(df, id_column, candidate_ids)[1].select(id_column),
            [(1,), (2,)],
        )


@pytest.mark.parametrize("known", [0, 10])
def test_sales_above_max_stored_id_are_merge_candidates_without_comparison(
    spark, known
):
    extract_df = spark.range(6400).to(SALES.staging_schema)
    stored_df = spark.range(known).toDF("source_id").to(FACT_SCHEMA)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        candidate_ids = find_merge_candidate_ids(
            stored_df,
            extract_df,
            dict.fromkeys(SALES.links, spark.range(1).toDF("id_sk")),
        )
        candidate_ids.collect()
    assert 0 < rows_shuffled(candidate_ids) < 640
    assert_same_rows(
        split_merge_candidates(extract_df, "id", candidate_ids)[1].select("id"),
        [(n,) for n in range(known)],
    )


def test_skipping_unchanged_facts_yields_same_rows_and_keys_as_full_merge(spark):
    dimension_keys = {
        link: spark.sql(f"SELECT 1L AS {link.id_column}, 11L AS {link.key_column}")
        for link in SALES.links
    }
    extract_df = spark.range(20_000).selectExpr(
        "id AS row_id", "id", *(f"1L AS {name}" for name in SALES.link_ids)
    )
    sales_df = materialized(
        resolve_sales(extract_df.to(SALES.staging_schema), dimension_keys)
    )
    empty_df = spark.createDataFrame([], FACT_SCHEMA)
    stored_df = materialized(
        merge_facts(empty_df, sales_df.filter("id % 3 > 0"), instant(JAN), lit(0))
    )
    run_args = instant(FEB), lit(10**9)
    unchanged_df = stored_df.filter("source_id % 3 = 2")
    candidates_df = stored_df.filter("source_id % 3 < 2")
    assert_same_rows(
        merge_facts(
            candidates_df, sales_df.filter("id % 3 < 2"), *run_args, unchanged_df
        ),
        collect_tuples(merge_facts(stored_df, sales_df, *run_args)),
    )


def test_ids_sharing_a_bloom_bit_or_row_id_are_not_treated_as_duplicates(spark):
    rows = [
        (1, 5),
        (2, 5),
        (3, 5 + BLOOM_FILTER_BITS),
        (4, 6),
        (6, None),
        (7, None),
        (7, None),
        (8, 9),
    ]
    assert_same_rows(
        deduplicate_sales(spark.createDataFrame(rows, "row_id long, id long")),
        [
            (2, 5, 2),
            (3, 5 + BLOOM_FILTER_BITS, 1),
            (4, 6, 1),
            (6, None, 1),
            (7, None, 2),
            (8, 9, 1),
        ],
    )


def test_merge_does_not_shuffle_lane_or_redundant_id_column(spark, capsys):
    sales_df = spark.range(3).selectExpr(
        *(f"id AS {name}" for name in ("id", "row_id", "row_count", *SALES.link_keys))
    )
    sales_df = sales_df.withColumns(
        {name: lit(None).cast(SALES.columns[name]) for name in SALES.values}
    )
    merge_facts(
        spark.createDataFrame([], FACT_SCHEMA), sales_df, instant(JAN), lit(0)
    ).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange", 1)
    assert (
        " AS lane#" not in pre_shuffle_plan and " AS source_id#" not in pre_shuffle_plan
    )


def test_table_snapshots_are_compared_without_shuffling_values(spark, capsys):
    schema = "id_sk long, first string, last string"
    before_df = spark.createDataFrame(
        [(1, "a", None), (2, "a", None), (3, "ab", "c"), (4, None, None)], schema
    )
    after_df = spark.createDataFrame(
        [(1, "a", None), (2, None, "a"), (3, "a", "bc"), (5, None, None)], schema
    )
    counts_df = _compare_by_key(before_df, after_df)
    assert collect_tuples(counts_df) == [(4, 1, 2, 1)]
    counts_df.explain()
    assert "struct(" not in capsys.readouterr().out


def test_sales_tables_use_zstd_compression(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for table in warehouse.tables([SALES], [SALES.name]):
        table.write(spark.range(0, 1, 1, 1).toDF("store_id"))
        (file,) = Path(table.path).glob("version=*/*.parquet")
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(
    ("time", "amount"), [("2024-02-30 00:00:00.000000", "1.00"), (r"\N", "1.0.0")]
)
def test_import_fails_when_a_value_cannot_be_cast(spark, tmp_path, time, amount):
    # The malformed records are synthetic test data.
    (tmp_path / "part.csv").write_text(f"1,1,1,1,1,{time},1,{amount},0.00\n")
    with pytest.raises(Exception, match="must be a"):
        import_csv(
            spark,
            str(tmp_path),
            SALES.staging_schema,
            by_cast=["transaction_time", "amount"],
        ).collect()


def test_only_low_cardinality_fact_columns_are_dictionary_encoded(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).targets[SALES.name]
    table.write(
        spark.range(0, 1000, 1, 1).selectExpr(
            "id % 7 AS store_id_sk", "id % 7 AS product_id_sk"
        )
    )
    (file,) = Path(table.path).glob("version=*/*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    has_dictionary = {
        column["path_in_schema"]: column["has_dictionary_page"] for column in columns
    }
    assert has_dictionary["store_id_sk"] and not has_dictionary["product_id_sk"]
