"""Incremental load that keeps a fact table in sync with the source using change data capture.

Unlike the full load, it applies deletes and writes only changed facts. Sales whose store or product is not
active are held in a pending table, so they load with the late-arriving dimension member even if the source
never sends a change for them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from starloom.functions.clock import instant
from starloom.loads.facts import with_version_labels
from starloom.model import (
    DIMENSIONS,
    INTEGER,
    SALE_MEASURES,
    SALES,
    STORE,
    TIME,
    build_schema,
)
from starloom.operators.fact_merge import with_version_keys
from starloom.operators.joins import flag_known_keys
from starloom.operators.keys import with_surrogate_keys
from starloom.operators.rows import multiset_diff_counts, union_all
from starloom.plans.load import load_run
from starloom.plans.warehouse import Warehouse
from starloom.session import scratch_table
from starloom.sources.landing import LandingZone
from starloom.streaming.state import KeyedTable

_SALE_FIELDS = {
    "source_id": INTEGER,
    **{name: SALES.columns[name] for name in SALES.values},
}
_KEY_FIELDS = dict.fromkeys(SALES.link_keys, INTEGER)
_CONTENT_COLUMNS = [*_KEY_FIELDS, *SALE_MEASURES]

FACT_SCHEMA = build_schema(
    id_sk=INTEGER, **_SALE_FIELDS, **_KEY_FIELDS, load_date=TIME, updated_ts=TIME
)
PENDING_SCHEMA = build_schema(**_SALE_FIELDS)


class FactMismatchError(RuntimeError):
    """Raised when the stored fact table differs from a full rebuild."""


def sales_fact_incremental_load(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each run's inserts, updates and deletes to the fact table, and reconcile it against a full rebuild.

    A dimension change can also insert, delete or re-key unchanged sales. ``load_date`` is the run that last
    inserted a fact, and ``updated_ts`` is the run that last changed it. Sales without an id are ignored.
    """
    landing = LandingZone(spark, source_dir)
    fact = IncrementalFact(Warehouse(spark, out_dir))
    dimension_names = [dimension.name for dimension in DIMENSIONS]
    fact.warehouse.create(DIMENSIONS, dimension_names)
    for run_ts in landing.runs:
        load_run(fact.warehouse, landing, run_ts, dimension_names)
        fact.advance(landing, run_ts)
    fact.verify(landing)
    version_columns = [
        name
        for link in SALES.links
        for name in (link.id_column, f"{link.name}_version")
    ]
    labelled = with_version_labels(fact.facts.read(), fact.warehouse)
    return labelled.select(
        "id_sk",
        "source_id",
        *version_columns,
        *SALE_MEASURES,
        "load_date",
        "updated_ts",
    )


class IncrementalFact:
    """The fact and pending-sales tables. Both use the run timestamp, in microseconds, as the batch id."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        base_dir = f"{warehouse.root}/sales_fact_incremental"
        self.facts = KeyedTable(
            warehouse.spark, f"{base_dir}/facts", FACT_SCHEMA, ["source_id"]
        )
        self.waiting = KeyedTable(
            warehouse.spark, f"{base_dir}/waiting", PENDING_SCHEMA, ["source_id"]
        )

    def advance(self, landing: LandingZone, run_ts: datetime) -> None:
        """Apply changes since the last run committed to both tables. No-op if both already include this run."""
        batch_id = (run_ts - datetime.min) // timedelta(microseconds=1)
        base_batch_id = min(self.facts.last_batch(), self.waiting.last_batch())
        if base_batch_id >= batch_id:
            return
        previous_ts = (
            datetime.min + timedelta(microseconds=base_batch_id)
            if base_batch_id >= 0
            else None
        )
        with (
            scratch_table(
                build_change_feed(
                    landing.extract(SALES, previous_ts), landing.extract(SALES, run_ts)
                )
            ) as changes,
            scratch_table(
                self._revised(changes, base_batch_id, previous_ts, run_ts)
            ) as affected,
        ):
            now = instant(run_ts)
            key_offset = self.warehouse.key_floor(STORE.name, run_ts)
            inserts = with_surrogate_keys(
                affected.filter("loads AND id_sk IS NULL"), ["source_id"], key_offset
            )
            is_changed = col("content") != struct(*_CONTENT_COLUMNS)
            # Switching between unknown customers changes no key, but the new id is needed to match a late arrival.
            updates = affected.filter(
                col("loads") & (is_changed | (col("named") != struct(*SALES.link_ids)))
            )
            updated_ts = when(~is_changed, col("updated_ts")).otherwise(now)
            upserts = union_all(
                [inserts.withColumn("load_date", now), updates]
            ).withColumn("updated_ts", updated_ts)
            self.facts.upsert(
                batch_id,
                upserts,
                removed=affected.filter("NOT loads AND id_sk IS NOT NULL"),
            )
            self.waiting.upsert(
                batch_id,
                affected.filter("waits"),
                removed=affected.filter("waited AND NOT waits"),
            )

    def verify(self, landing: LandingZone) -> None:
        """Raise if the stored facts differ from a rebuild using the latest extract and active dimension versions."""
        keys = {
            link: self.warehouse.active_keys(link, landing.runs.latest)
            for link in SALES.links
        }
        rebuilt = (
            with_version_keys(landing.current(SALES), keys)
            .filter("reason IS NULL")
            .select("id", *_CONTENT_COLUMNS)
        )
        counts = multiset_diff_counts(
            self.facts.read().select("source_id", *_CONTENT_COLUMNS), rebuilt
        ).first()
        if counts.removed_rows or counts.added_rows:
            raise FactMismatchError(
                f"a rebuild would remove {counts.removed_rows} facts and add {counts.added_rows}"
            )

    def _revised(
        self,
        changes: DataFrame,
        base_batch_id: int,
        previous_ts: datetime | None,
        run_ts: datetime,
    ) -> DataFrame:
        """Return sales affected by the change feed or a dimension change, with their current and stored values."""
        facts = self.facts.read(base_batch_id).withColumns(
            {"content": struct(*_CONTENT_COLUMNS), "named": struct(*SALES.link_ids)}
        )
        stored = union_all([facts, self.waiting.read(base_batch_id)]).withColumn(
            "waited", isnull("id_sk")
        )
        changed_ids_by_flag = {"in_feed": changes.select("source_id")}
        for link in SALES.links:
            versions = self.warehouse.read(link.name, run_ts)
            changed_versions = versions.filter(
                greatest("created_ts", "close_date") > instant(previous_ts)
            )
            changed_ids_by_flag[f"{link.name}_changed"] = changed_versions.selectExpr(
                f"source_id AS {link.id_column}"
            ).distinct()
        for flag, ids in changed_ids_by_flag.items():
            stored = flag_known_keys(stored, ids, flag)

        affected = (
            stored.filter(" OR ".join(changed_ids_by_flag))
            .drop(*changed_ids_by_flag)
            .join(changes, "source_id", "full")
        )
        sales = affected.withColumns(
            {
                name: expr(f"if(sale IS NULL, {name}, sale.{name})")
                for name in SALES.values
            }
        )
        keys = {link: self.warehouse.active_keys(link, run_ts) for link in SALES.links}
        not_deleted = expr("operation IS DISTINCT FROM 'delete'")
        status_flags = {
            "loads": not_deleted & isnull("reason"),
            "waits": not_deleted & isnotnull("reason"),
        }
        return with_version_keys(
            sales.drop("sale", *SALES.link_keys), keys
        ).withColumns(status_flags)


def build_change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two sales extracts, returning each changed ``source_id`` with its ``operation`` and new ``sale``."""
    sale_struct = f"struct({', '.join(SALES.values)}) AS sale"
    snapshots = before.selectExpr(
        "id", sale_struct, "row_id AS old_row"
    ), after.selectExpr("id", sale_struct, "row_id AS new_row")
    by_id = (
        union_all(snapshots)
        .filter("id IS NOT NULL")
        .groupBy(col("id").alias("source_id"))
    )
    paired = by_id.agg(
        max_by("sale", "old_row").alias("old"), max_by("sale", "new_row").alias("sale")
    )
    operation = (
        when(isnull("old"), "insert").when(isnull("sale"), "delete").otherwise("update")
    )
    return paired.filter("old IS DISTINCT FROM sale").select(
        "source_id", operation.alias("operation"), "sale"
    )
