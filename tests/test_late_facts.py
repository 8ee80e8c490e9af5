"""Tests for late- and early-arriving fact loads and for matching returns to sales."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from starloom.functions.clock import instant
from starloom.loads import sales_fact_incremental_load, sales_inferred_members
from starloom.loads.incremental import FactMismatchError, IncrementalFact
from starloom.loads.inferred import build_inferred_member_warehouse
from starloom.model import STORE
from starloom.operators.dimension_merge import merge_with_placeholders, resolve_parents
from starloom.operators.matching import match_returns
from starloom.plans.warehouse import Warehouse
from starloom.reports import sales_return_matching
from starloom.sources.tables import read_published
from tests.dirty import RUN_TIMESTAMPS
from tests.support import (
    FEB,
    JAN,
    MAR,
    query_duckdb,
    assert_same_rows,
    failing_write,
    landed,
    collect_validated_rows,
    write_landing,
)


def make_sale(
    sale_id: int | None, store_id: int, product_id: int, amount: int = 5
) -> tuple:
    return sale_id, store_id, product_id, None, JAN, 1, Decimal(amount), None


def test_inferred_members_prevent_rejects_and_keep_surrogate_key_when_resolved(
    spark, tmp_path
):
    runs = [JAN, FEB, MAR]
    out_dir = str(tmp_path / "out")
    landing_dir = write_landing(
        tmp_path / "landing",
        runs,
        src_region=landed(
            {run: [(1, None, "North"), (2, None, "South")] for run in runs}
        ),
        # Store 1 is deleted but still has sales. Store 2 arrives late, then changes region (a normal Type 2 change).
        src_store=landed(
            {JAN: [(1, 1, "Corner")], FEB: [(2, 1, None)], MAR: [(2, 2, None)]}
        ),
        src_product=landed({run: [(1, None, "Mint")] for run in runs}),
        src_sales=landed(
            {
                JAN: [
                    make_sale(1, 77, 1),
                    make_sale(1, 1, 1),
                    make_sale(2, 2, 1),
                    *[make_sale(None, 1, 9)] * 2,
                ],
                FEB: [make_sale(1, 1, 1)],
                MAR: [make_sale(3, 2, 1)],
            }
        ),
    )
    with failing_write("DWH_F_SALES_TRXN_B"), pytest.raises(
        OSError, match="made to fail"
    ):
        sales_inferred_members(spark, landing_dir, out_dir)
    versions = collect_validated_rows(
        sales_inferred_members(spark, landing_dir, out_dir), sales_inferred_members
    )
    assert_same_rows(
        [(row.entity, *row[2:]) for row in versions],
        [
            ("store", 1, 1, "Corner", 1, JAN, FEB, False, None, None, 2),
            ("store", 1, 2, None, None, FEB, None, True, FEB, None, 1),
            ("store", 2, 1, None, 1, FEB, MAR, False, JAN, FEB, 1),
            ("store", 2, 2, None, 2, MAR, None, True, None, None, 1),
            ("product", 1, 1, "Mint", None, JAN, None, True, None, None, 3),
            ("product", 9, 1, None, None, JAN, None, True, JAN, None, 2),
        ],
    )
    assert len({(row.entity, row.id_sk) for row in versions}) == len(versions)
    assert build_inferred_member_warehouse(spark, out_dir).rejects.read().isEmpty()


def test_referenced_member_ids_are_deduplicated_before_sorting(spark, tmp_path, capsys):
    warehouse = build_inferred_member_warehouse(spark, str(tmp_path))
    resolved_df = resolve_parents(
        warehouse.temp[STORE].read(), STORE, warehouse.active_keys(STORE.parent)
    )
    referenced_ids_df = spark.range(1000).selectExpr("id % 2")
    merged_df = merge_with_placeholders(
        warehouse.active(STORE),
        resolved_df,
        STORE,
        instant(JAN),
        lit(0),
        referenced_ids_df,
    )
    merged_df.explain()
    assert re.search(
        r"HashAggregate\(keys=\[source_id#\w+\], functions=\[\]",
        capsys.readouterr().out,
    )
    assert_same_rows(merged_df.select("source_id", "inferred_ts"), [(0, JAN), (1, JAN)])


def reference_placeholder_versions(
    landing_dir: str, entity: str, parent: str
) -> list[tuple]:
    """Compute the expected dimension versions by replaying every run row by row in plain Python."""
    members = query_duckdb(
        landing_dir,
        f"""SELECT e.run_ts, id, {entity}_desc, if(active_flag, [source_id, version_no], NULL) FROM counted_{entity} e
            LEFT JOIN {parent}_states p ON p.run_ts = e.run_ts AND source_id = {parent}_id""",
    )
    sales = query_duckdb(
        landing_dir, f"SELECT run_ts, id, {entity}_id FROM screened_sales"
    )
    history, active, facts = defaultdict(list), {}, {}

    def open_version(
        member: int, run, text=None, parent_key=None, inferred=None
    ) -> None:
        active[member] = SimpleNamespace(
            text=text,
            above=parent_key,
            start=run,
            close=None,
            inferred=inferred,
            filled=None,
        )
        history[member].append(active[member])

    for run in RUN_TIMESTAMPS:
        extract = {
            member: values
            for extract_ts, member, *values in members
            if extract_ts == run
        }
        for member, current in list(active.items()):
            is_placeholder, (text, parent_key) = (
                current.inferred and not current.filled,
                extract.get(member, (None, None)),
            )
            if member in extract and (
                is_placeholder
                or None not in (text, current.text)
                and text != current.text
            ):
                current.text, current.above, current.start, current.filled = (
                    text,
                    parent_key,
                    run,
                    run if is_placeholder else current.filled,
                )
            elif not is_placeholder and (
                member not in extract
                or parent_key
                and current.above
                and parent_key != current.above
            ):
                active.pop(member).close = run
        for member in extract.keys() - active.keys():
            open_version(member, run, *extract[member])
        for sale_id, member in (row[1:] for row in sales if row[0] == run):
            if member not in active:
                open_version(member, run, inferred=run)
            facts[object() if sale_id is None else sale_id] = (
                member,
                len(history[member]),
            )
    fact_counts = Counter(facts.values())
    return [
        (
            entity,
            member,
            version_no,
            v.text,
            v.above and v.above[0],
            v.start,
            v.close,
            not v.close,
            v.inferred,
            v.filled,
        )
        + (fact_counts[member, version_no],)
        for member, versions in history.items()
        for version_no, v in enumerate(versions, 1)
    ]


def test_inferred_members_match_reference_implementation_on_dirty_data(spark, landings):
    landing_dir = landings["dirty"]
    levels = [("store", "region"), ("product", "subcategory")]
    expected = [
        row
        for level in levels
        for row in reference_placeholder_versions(landing_dir, *level)
    ]
    assert_same_rows(sales_inferred_members(spark, landing_dir).drop("id_sk"), expected)


def test_incremental_load_updates_facts_for_late_arriving_customer(spark, tmp_path):
    runs = [JAN, FEB, MAR]
    # February's sales reference different customers, none of which exist before March. Customer data is synthetic.
    customer_ids = {JAN: (None, 7, 7, 7), FEB: (8, 8, None, 9), MAR: (8, 8, None, 9)}
    sales = {
        run: [
            (n, 1, 1, customer, JAN, 1, Decimal(5), None)
            for n, customer in enumerate(customer_ids[run])
        ]
        for run in runs
    }
    landing_dir = write_landing(
        tmp_path,
        runs,
        src_store=landed({run: [(1, None, "Corner")] for run in runs}),
        src_product=landed({run: [(1, None, "Mint")] for run in runs}),
        src_customer=landed(
            {MAR: [(7, "Ana", None, "Berg", None), (8, "Jo", None, "Berg", None)]}
        ),
        src_sales=landed(sales),
    )
    assert_same_rows(
        sales_fact_incremental_load(spark, landing_dir).select(
            "source_id", "customer_id", "load_date", "updated_ts"
        ),
        [(0, 8, JAN, MAR), (1, 8, JAN, MAR), (2, None, JAN, JAN), (3, None, JAN, JAN)],
    )


def test_incremental_load_writes_only_changes_and_fails_on_drift(spark, tmp_path):
    runs = [JAN, FEB, MAR]
    out_dir = str(tmp_path / "out")
    unchanged_sales = [make_sale(1, 1, 1), make_sale(2, 2, 1), make_sale(3, 3, 1)]
    # Store 2 arrives in February, and store 3 is missing from that month's extract.
    stores = {JAN: (1, 3), FEB: (1, 2), MAR: (1, 2, 3)}
    tables = {
        "src_store": landed(
            {run: [(store, None, "A") for store in stores[run]] for run in runs}
        ),
        "src_product": landed({run: [(1, None, "Mint")] for run in runs}),
        "src_sales": landed(
            {
                JAN: [*unchanged_sales, make_sale(4, 1, 1), make_sale(5, 1, 1)],
                **dict.fromkeys(runs[1:], [*unchanged_sales, make_sale(4, 1, 1, 6)]),
            }
        ),
    }
    landing_dir = write_landing(tmp_path / "landing", runs, **tables)
    with failing_write("waiting/changes"), pytest.raises(OSError, match="made to fail"):
        sales_fact_incremental_load(spark, landing_dir, out_dir)
    facts_df = sales_fact_incremental_load(spark, landing_dir, out_dir)
    assert_same_rows(
        facts_df.select(
            "source_id", "store_version", "amount", "load_date", "updated_ts"
        ),
        [
            (1, 1, 5, JAN, JAN),
            (2, 1, 5, FEB, FEB),
            (3, 2, 5, MAR, MAR),
            (4, 1, 6, JAN, FEB),
        ],
    )
    fact_table = IncrementalFact(Warehouse(spark, out_dir)).facts
    changes_df = fact_table.changes.read().select("source_id", "removed")
    assert_same_rows(
        changes_df, [(2, False), (3, True), (3, False), (4, False), (5, True)]
    )
    assert (
        facts_df.join(fact_table.snapshots.read(), ["source_id", "id_sk"]).count() == 2
    )
    assert facts_df.select("id_sk").distinct().count() == 4

    drifted_landing_dir = write_landing(
        tmp_path / "rewritten",
        runs,
        **{**tables, "src_sales": tables["src_sales"][:-1]},
    )
    with pytest.raises(FactMismatchError, match="remove 1 facts and add 0"):
        sales_fact_incremental_load(spark, drifted_landing_dir, out_dir)


def test_return_matching_agrees_with_sequential_reference(spark, spread_out):
    rng = Random(1)
    times = [
        JAN + timedelta(days=day, hours=hour) for day in range(12) for hour in range(4)
    ]
    lines = [
        (
            rng.choice(times),
            line_id,
            rng.choice([0, 0, rng.randrange(60)]),
            rng.randint(-5, 6),
        )
        for line_id in range(3000)
    ]
    remaining_units = {line_id: quantity for _, line_id, _, quantity in lines}
    expected = []
    for time, line_id, key, quantity in sorted(line for line in lines if line[3] < 0):
        if candidates := [
            line
            for line in lines
            if line[2] == key
            and line[0] < time
            and remaining_units[line[1]] >= -quantity
        ]:
            remaining_units[max(candidates)[1]] += quantity
            expected.append((line_id, max(candidates)[1]))
    lines_df = spark.createDataFrame(
        lines, "time timestamp_ntz, id long, key long, quantity long"
    )
    assert_same_rows(match_returns(lines_df, ["key"]), expected)


def test_return_is_attributed_to_store_and_month_of_original_sale(spark, tmp_path):
    lines = [
        (1, 1, 7, 9, JAN, 3, Decimal(30), Decimal(3)),
        (2, 2, 7, 9, FEB, 1, Decimal(10), None),
        (3, 3, 7, 9, MAR, -2, Decimal(-20), Decimal(-2)),
        (4, 3, 7, 9, MAR, -2, Decimal(-20), None),
        (5, 3, 7, None, None, -1, None, Decimal(1)),
        (6, 3, 7, 9, None, None, Decimal(4), None),
    ]
    landing_dir = write_landing(tmp_path, [MAR], src_sales=landed({MAR: lines}))
    assert_same_rows(
        collect_validated_rows(
            sales_return_matching(spark, landing_dir, str(tmp_path / "out")),
            sales_return_matching,
        ),
        [
            (3, 1, -2, -18, 1, "2024-01", 9),
            (4, None, -2, -20, 3, "2024-03", -20),
            (5, None, -1, -1, 3, None, 3),
        ],
    )
    assert_same_rows(
        read_published(spark, str(tmp_path / "out"), "net_sales"),
        [(1, "2024-01", 9), (2, "2024-02", 10), (3, "2024-03", -20), (3, None, 3)],
    )
