"""Sales fact jobs: loading, key assignment and rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starloom.model import CUSTOMER, PRODUCT, SALE_MEASURES, SALES, STORE
from starloom.operators.fact_merge import with_reject_reason
from starloom.operators.joins import lookup, lookup_optional
from starloom.operators.ordered import sum_before, with_running_aggregates
from starloom.plans.load import load_warehouse
from starloom.plans.warehouse import Warehouse
from starloom.session import materialized
from starloom.sources.landing import LandingZone
from starloom.sources.tables import publish


def sales_fact_load(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the dimensions and upsert each run's sales into the fact table, keyed to that run's active versions.

    Duplicate ids and rejected sales are reported in the warehouse's audit tables.
    """
    return facts_by_source_ids(load_warehouse(spark, source_dir, out_dir, [SALES.name]))


def sales_fact_key_versions(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the fact table and return the store, product and customer version that each sale references.

    A full reload re-keys even historical sales to the current versions; only a sale that is no longer
    loaded can still reference an expired version.
    """
    warehouse = load_warehouse(spark, source_dir, out_dir, [SALES.name])
    facts = warehouse.read(SALES.name).filter("source_id IS NOT NULL")
    return with_version_labels(facts.select("source_id", *SALES.link_keys), warehouse)


def sales_rejects(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine each run's sales that reference an unknown store or product.

    For duplicate ids, the row with the highest ``row_id`` determines rejection. Null ids are not deduplicated.
    """
    landing = LandingZone(spark, source_dir)
    sales = landing.extracts(SALES)
    key_columns = ["id", "run_ts"]
    validated = with_reject_reason(
        sales, landing.member_ids_by_run(STORE), landing.missing_ids_by_run(PRODUCT)
    )
    # Few rows fail validation, so find the latest row only for their ids.
    invalid = materialized(validated.filter("reason IS NOT NULL"))
    same_key_rows = lookup(
        sales, invalid.select(*key_columns).distinct(), key_columns, "semi"
    )
    latest_rows = same_key_rows.groupBy(*key_columns).agg(
        F.max("row_id").alias("row_id")
    )
    rejects = (
        invalid.distinct()
        .join(latest_rows, latest_rows.columns)
        .unionByName(invalid.filter("id IS NULL"))
    )
    stored = publish(rejects, out_dir, "sales_rejects", partition_by="run_ts")
    return stored.select(
        "run_ts",
        "row_id",
        "id",
        "store_id",
        "product_id",
        "transaction_time",
        "amount",
        "reason",
    )


def surrogate_key_assignment(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign sales consecutive surrogate keys from 1, ordered by first-seen run and then by id.

    Later runs only append keys, so the table can be rebuilt at any time without changing existing keys.
    """
    sales = LandingZone(spark, source_dir).extracts(SALES).filter("id IS NOT NULL")
    first_seen = sales.groupBy(col("id").alias("source_id")).agg(
        F.min("run_ts").alias("first_run_ts")
    )
    numbered = with_running_aggregates(
        first_seen, [], ["first_run_ts", "source_id"], earlier=sum_before(lit(1))
    )
    return publish(
        numbered.selectExpr("source_id", "earlier + 1 AS id_sk", "first_run_ts"),
        out_dir,
        "sales_keys",
    )


def facts_by_source_ids(warehouse: Warehouse) -> DataFrame:
    """Return the stored facts with the source ids of the dimension members they reference."""
    facts = warehouse.read(SALES.name).withColumn(
        "customer_id", expr("nvl2(customer_id_sk, customer_id, NULL)")
    )
    return facts.select(
        "id_sk", "source_id", *SALES.link_ids, *SALE_MEASURES, "load_date"
    )


def with_version_labels(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace each of the three dimension keys with its source id, version number and active flag."""
    fact_columns = facts.drop(*SALES.link_ids, *SALES.link_keys).columns
    labels = {
        link: [link.id_column, f"{link.name}_version", f"{link.name}_active"]
        for link in SALES.links
    }
    for dimension, join_fn in (
        (CUSTOMER, lookup_optional),
        (STORE, lookup),
        (PRODUCT, lookup),
    ):
        versions = warehouse.version_labels(dimension).select(
            dimension.key_column, *labels[dimension]
        )
        facts = join_fn(facts.drop(dimension.id_column), versions, dimension.key_column)
    return facts.select(
        *fact_columns, *(name for names in labels.values() for name in names)
    )
