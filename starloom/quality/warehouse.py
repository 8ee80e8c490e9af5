"""Data quality checks on the stored tables of the loaded star schema."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from starloom.model import SALES, TARGETS, get_referenced_dimensions, source_of
from starloom.operators.joins import flag_known_keys
from starloom.operators.rows import union_all
from starloom.plans.load import load_warehouse
from starloom.plans.warehouse import Warehouse


def warehouse_key_audit(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the warehouse and check the key constraints of its nine target tables, which Parquet cannot enforce.

    Returns one row per target, rule and column, with counts of checked and violating rows.
    """
    return find_key_violations(load_warehouse(spark, source_dir, out_dir))


def fact_changes_by_run(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the fact table and count the rows each run inserted, corrected, or moved to other dimension versions.

    A row is corrected if any of its source values changed, such as its store id. It is moved if it references
    a different version of the same dimension member, which changes historical reports by hierarchy. The counts
    are recorded during the merge, so they remain available after earlier versions of the fact table are removed.
    """
    return load_warehouse(spark, source_dir, out_dir, [SALES.name]).fact_changes.read()


def find_key_violations(warehouse: Warehouse) -> DataFrame:
    """Check ``primary_key``, ``not_null``, ``foreign_key`` and ``one_active`` on every non-empty target table."""
    results = union_all(
        result
        for target in TARGETS
        for result in _evaluate_constraints(warehouse, target)
    )
    return results.groupBy("target", "rule", "column_name").agg(
        F.sum("count").alias("checked_rows"),
        expr("sum(if(broken, count, 0)) AS broken_rows"),
    )


def _evaluate_constraints(warehouse: Warehouse, target: str) -> Iterator[DataFrame]:
    """Yield one DataFrame per constraint on a target, with a row ``count`` and ``broken`` flag per checked value."""
    df = warehouse.read(target)
    entity = source_of(target)

    def check_rule(
        rule: str, column: str, counts: DataFrame, violation_expr: str
    ) -> DataFrame:
        labels = (
            f"'{target}' AS target",
            f"'{rule}' AS rule",
            f"'{column}' AS column_name",
        )
        return counts.selectExpr(*labels, "count", f"{violation_expr} AS broken")

    ungrouped = df.withColumn("count", lit(1))
    yield check_rule(
        "primary_key",
        "id_sk",
        df.groupBy("id_sk").count(),
        "id_sk IS NULL OR count > 1",
    )
    if not entity.is_fact:
        yield check_rule(
            "one_active",
            "source_id",
            df.filter("active_flag").groupBy("source_id").count(),
            "count > 1",
        )
        yield check_rule("not_null", "source_id", ungrouped, "source_id IS NULL")
    for dimension in get_referenced_dimensions(target):
        foreign_key = dimension.key_column
        dimension_keys = (
            warehouse.read(dimension.name)
            .selectExpr(f"id_sk AS {foreign_key}")
            .distinct()
        )
        key_counts = flag_known_keys(
            df.groupBy(foreign_key).count(), dimension_keys, "known"
        )
        yield check_rule(
            "foreign_key",
            foreign_key,
            key_counts,
            f"{foreign_key} IS NOT NULL AND NOT known",
        )
        if dimension.id_column in entity.not_null:
            yield check_rule(
                "not_null", foreign_key, ungrouped, f"{foreign_key} IS NULL"
            )
