"""Repair and compaction of the existing product dimension. Both jobs write new tables and leave it unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, min_by, struct, when

from starloom.history.point_in_time import products_with_subcategory
from starloom.model import PRODUCT, VALIDITY_FIELDS, version_schema
from starloom.operators.joins import lookup
from starloom.operators.ordered import max_before, min_after, with_running_aggregates
from starloom.operators.rows import get_latest_rows
from starloom.session import resolve_output_folder, scratch_table
from starloom.sources.landing import LandingZone
from starloom.sources.tables import publish

# Tolerate a short gap: closing a version and opening its successor used to be separate statements.
MAX_VERSION_GAP = "INTERVAL 60 SECONDS"


def product_history_repair(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair the existing product dimension so that versions never overlap and at most one per id is active.

    Versions with a null start date cannot be ordered and are quarantined.
    """
    output_path = resolve_output_folder(spark, out_dir)
    products = LandingZone(spark, source_dir).standing(PRODUCT)
    publish(products.filter("start_date IS NULL"), output_path, "product_without_start")
    repaired = publish(
        repair_validity(products.filter("start_date IS NOT NULL")),
        output_path,
        "product_repaired",
    )
    return repaired.select("id_sk", "source_id", *VALIDITY_FIELDS, "repaired")


def product_history_compaction(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge consecutive product versions that differ only in their subcategory version.

    Writes the compacted dimension and a key map for repointing facts to the surviving surrogate keys. Each
    merged span takes its first version's key and start date, and its last version's parent, close date and flag.
    """
    output_path = resolve_output_folder(spark, out_dir)
    with scratch_table(
        _with_surviving_key(products_with_subcategory(LandingZone(spark, source_dir)))
    ) as versions:
        key_map = publish(
            versions.select("id_sk", "source_id", "kept_sk"),
            output_path,
            "product_key_map",
        )
        spans = get_latest_rows(
            versions,
            ["kept_sk"],
            ["id_sk"],
            start_date=min_by("start_date", "id_sk"),
            span_versions=count("*"),
        )
        rekeyed = spans.withColumn("id_sk", col("kept_sk")).select(
            *version_schema(PRODUCT).names, "span_versions"
        )
        compacted = publish(rekeyed, output_path, "product_compacted")
    span_bounds = compacted.selectExpr(
        "id_sk AS kept_sk",
        "span_versions",
        "start_date AS span_start",
        "close_date AS span_close",
    )
    return lookup(key_map, span_bounds, "kept_sk").select(
        "id_sk", "source_id", *span_bounds.columns
    )


def repair_validity(versions: DataFrame) -> DataFrame:
    """Clamp each version's close date between its own start date and the next version's start date.

    ``active_flag`` is recomputed from the close date, and ``repaired`` marks changed versions. Gaps are not filled.
    """
    with_next_start = with_running_aggregates(
        versions,
        ["source_id"],
        ["start_date", "id_sk"],
        next_start=min_after("start_date"),
    )
    capped_close = least("close_date", "next_start")
    close_date = when(capped_close < col("start_date"), col("start_date")).otherwise(
        capped_close
    )
    is_unchanged = close_date.eqNullSafe(
        col("close_date")
    ) & close_date.isNull().eqNullSafe(col("active_flag"))
    repaired_columns = {
        "close_date": close_date,
        "active_flag": close_date.isNull(),
        "repaired": ~is_unchanged,
    }
    return with_next_start.withColumns(repaired_columns).drop("next_start")


def _with_surviving_key(versions: DataFrame) -> DataFrame:
    """Add ``kept_sk``, the surrogate key of the first version in each contiguous span of equivalent versions."""
    previous = max_before(
        struct("id_sk", "product_desc", "subcategory_id", "close_date")
    )
    continues_span = (
        "previous.product_desc <=> product_desc AND previous.subcategory_id = subcategory_id "
        f"AND start_date BETWEEN previous.close_date AND previous.close_date + {MAX_VERSION_GAP}"
    )
    with_span_starts = with_running_aggregates(
        versions, ["source_id"], ["id_sk"], previous=previous
    ).selectExpr(
        *version_schema(PRODUCT).names,
        f"if({continues_span}, NULL, id_sk) AS own_start",
    )
    forward_filled = with_running_aggregates(
        with_span_starts, ["source_id"], ["id_sk"], last_start=max_before("own_start")
    )
    return forward_filled.selectExpr(
        *version_schema(PRODUCT).names, "coalesce(own_start, last_start) AS kept_sk"
    )
