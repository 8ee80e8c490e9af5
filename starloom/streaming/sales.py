"""Streaming jobs over landed sales. Results are independent of duplicates, arrival order and batch boundaries.

Each job resumes from the checkpoint in its ``out_dir`` and returns the current state of its table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, pmod

from starloom.functions.clock import instant, epoch_micros
from starloom.functions.money import sum_or_zero
from starloom.model import INTEGER, MONEY_TOTAL, SALES, TEXT, TIME, build_schema
from starloom.operators.fact_merge import month_store_totals, with_reject_reason
from starloom.operators.joins import flag_known_keys, find_missing_keys
from starloom.operators.rows import get_latest_rows
from starloom.session import resolve_output_folder, run_concurrently, scratch_table
from starloom.sources.landing import LandingZone
from starloom.sources.records import STATUS_OK, QUARANTINE_SCHEMA, parse_sales_records
from starloom.sources.tables import AppendTable, Table
from starloom.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream
from starloom.streaming.state import KeyedTable

VISIT_GAP_MINUTES = 30

_SALE_VALUE_COLUMNS = {name: SALES.columns[name] for name in SALES.values}
_AGG_INPUT_COLUMNS = {
    name: SALES.columns[name]
    for name in ("store_id", "transaction_time", "amount", "discount")
}

FACT_SCHEMA = build_schema(
    source_id=INTEGER,
    row_id=INTEGER,
    **_SALE_VALUE_COLUMNS,
    load_date=TIME,
    updated_ts=TIME,
)
REJECTED_SALES_SCHEMA = build_schema(
    row_id=INTEGER, run_ts=TIME, **SALES.columns, reason=TEXT
)
CONTRIBUTION_SCHEMA = build_schema(
    id=INTEGER, run_ts=TIME, row_id=INTEGER, **_AGG_INPUT_COLUMNS
)
TOTALS_SCHEMA = build_schema(
    month=TEXT,
    store_id=INTEGER,
    sale_count=INTEGER,
    amount=MONEY_TOTAL,
    discount=MONEY_TOTAL,
)
STAGED_SCHEMA = build_schema(
    record_text=TEXT, first_record_id=INTEGER, copies=INTEGER, **SALES.columns
)
RECEIPT_SCHEMA = build_schema(
    customer_id=INTEGER, store_id=INTEGER, transaction_time=TIME
)
VISIT_SCHEMA = build_schema(
    customer_id=INTEGER,
    store_id=INTEGER,
    visit_start=TIME,
    visit_end=TIME,
    receipts=INTEGER,
)


def stream_sales_fact_upsert(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert incoming sales into a fact table, never overwriting a newer row with an older one.

    Rows with a null ID, or whose store or product is missing from their run, are quarantined.
    """
    landing = LandingZone(spark, source_dir)
    job_dir = f"{resolve_output_folder(spark, out_dir)}/sales_fact_stream"
    facts = KeyedTable(spark, f"{job_dir}/facts", FACT_SCHEMA, ["source_id"])
    quarantine = AppendTable(spark, f"{job_dir}/quarantine", REJECTED_SALES_SCHEMA)

    def get_latest_facts(df: DataFrame) -> DataFrame:
        return get_latest_rows(
            df, ["source_id"], ["updated_ts", "row_id"], load_date=F.min("load_date")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _validate_sales(batch_df, landing) as sales_df:
            rejected_df = sales_df.filter("reason IS NOT NULL").hint("rebalance")
            renamed_df = sales_df.selectExpr(
                "*", "id AS source_id", "run_ts AS load_date", "run_ts AS updated_ts"
            )
            upsert = partial(
                facts.fold,
                batch_id,
                renamed_df.filter("reason IS NULL"),
                get_latest_facts,
            )
            run_concurrently(
                spark, partial(quarantine.write, rejected_df, batch_id), upsert
            )

    run_stream(
        landing.landed_stream(SALES, pace.files_per_batch), process_batch, job_dir, pace
    )
    return facts.read().drop("row_id")


def stream_month_store_totals(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain totals by month and store, retracting a sale's old values when a newer row corrects it.

    Each sale's contribution is stored, so a batch updates the totals without re-aggregating all sales.
    """
    job_dir = f"{resolve_output_folder(spark, out_dir)}/month_store_stream"
    contributions = KeyedTable(
        spark, f"{job_dir}/contributions", CONTRIBUTION_SCHEMA, ["id"]
    )
    totals = Table(spark, f"{job_dir}/totals", TOTALS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            scratch_table(
                contributions.read(batch_id - 1, batch_df.select("id"))
            ) as old_df,
            scratch_table(
                get_latest_rows(
                    old_df.union(batch_df.select(*old_df.columns)),
                    ["id"],
                    ["run_ts", "row_id"],
                )
            ) as new_df,
        ):
            contributions.upsert(batch_id, new_df)
            totals.write(
                _update_totals(totals.read(batch_id - 1), old_df, new_df), batch_id
            )

    run_stream(
        LandingZone(spark, source_dir).landed_stream(SALES, pace.files_per_batch),
        process_batch,
        job_dir,
        pace,
    )
    return totals.read()


def stream_csv_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Parse, deduplicate and stage raw sales records as their files arrive, quarantining malformed ones.

    A record with the same text as an earlier one, from any file, only increments ``copies``, so a file
    can safely be redelivered.
    """
    job_dir = f"{resolve_output_folder(spark, out_dir)}/sales_record_stream"
    staging = KeyedTable(spark, f"{job_dir}/staging", STAGED_SCHEMA, ["record_text"])
    quarantine = AppendTable(spark, f"{job_dir}/quarantine", QUARANTINE_SCHEMA)

    def deduplicate_by_text(df: DataFrame) -> DataFrame:
        return df.groupBy("record_text", *SALES.columns).agg(
            F.min("first_record_id").alias("first_record_id"),
            F.sum("copies").alias("copies"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(parse_sales_records(batch_df)) as parsed_df:
            quarantine.write(
                parsed_df.filter(col("status") != STATUS_OK).hint("rebalance"), batch_id
            )
            valid_df = parsed_df.filter(col("status") == STATUS_OK).selectExpr(
                "*", "record_id AS first_record_id", "1L AS copies"
            )
            staging.fold(batch_id, valid_df, deduplicate_by_text)

    run_stream(
        LandingZone(spark, source_dir).records_stream(SALES, pace.files_per_batch),
        process_batch,
        job_dir,
        pace,
    )
    return staging.read().drop("record_text")


def stream_customer_visits(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Sessionize receipts into visits per customer and store, splitting on gaps of more than 30 minutes.

    Every extract redelivers old sales, so receipts are deduplicated against those already seen. A
    late-arriving receipt can merge two visits.
    """
    job_dir = f"{resolve_output_folder(spark, out_dir)}/customer_visit_stream"
    seen_receipts = KeyedTable(
        spark, f"{job_dir}/receipts", RECEIPT_SCHEMA, RECEIPT_SCHEMA.names
    )
    visits = KeyedTable(
        spark,
        f"{job_dir}/visits",
        VISIT_SCHEMA,
        ["customer_id", "store_id", "visit_start"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        receipts_df = batch_df.select(*seen_receipts.key).dropna().distinct()
        with scratch_table(
            receipts_df.join(
                seen_receipts.read(batch_id - 1, receipts_df), seen_receipts.key, "anti"
            )
        ) as new_receipts_df:
            seen_receipts.upsert(batch_id, new_receipts_df)
            old_visits_df = visits.read(
                batch_id - 1, new_receipts_df.select("customer_id", "store_id")
            )
            visits.rebuild(
                batch_id, old_visits_df, _merge_visits(old_visits_df, new_receipts_df)
            )

    run_stream(
        LandingZone(spark, source_dir).landed_stream(SALES, pace.files_per_batch),
        process_batch,
        job_dir,
        pace,
    )
    return visits.read()


@contextmanager
def _validate_sales(sales: DataFrame, landing: LandingZone) -> Iterator[DataFrame]:
    """Yield the sales with a rejection ``reason`` column, nulling customer IDs that are missing from their run.

    Reads only the dimension extracts for the batch's runs. Scratch tables are cleaned up on exit.
    """
    run_filter = col("run_ts").between(
        *map(instant, sales.agg(F.min("run_ts"), F.max("run_ts")).first())
    )
    stores_df, products_df, customers_df = (
        landing.landed(dimension)
        .filter(run_filter)
        .selectExpr("run_ts", f"id AS {dimension.id_column}")
        .distinct()
        for dimension in SALES.links
    )
    with ExitStack() as stack:
        tables = (
            scratch_table(find_missing_keys(sales, keys_df))
            for keys_df in (products_df, customers_df)
        )
        tasks = [partial(stack.enter_context, table) for table in tables]
        missing_products_df, missing_customers_df = run_concurrently(
            landing.spark, *tasks
        )
        validated_df = flag_known_keys(
            with_reject_reason(sales, stores_df, missing_products_df),
            missing_customers_df,
            "is_stranger",
        ).withColumns(
            {
                "reason": expr("if(id IS NULL, 'no_id', reason)"),
                "customer_id": expr("if(is_stranger, NULL, customer_id)"),
            }
        )
        yield stack.enter_context(scratch_table(validated_df))


def _update_totals(
    totals_df: DataFrame, old_sales_df: DataFrame, new_sales_df: DataFrame
) -> DataFrame:
    retractions_df = month_store_totals(old_sales_df).selectExpr(
        "month", "store_id", "-sale_count", "-amount", "-discount"
    )
    combined_df = totals_df.union(retractions_df).union(
        month_store_totals(new_sales_df)
    )
    updated_df = combined_df.groupBy("month", "store_id").agg(
        F.sum("sale_count").alias("sale_count"),
        sum_or_zero("amount").alias("amount"),
        sum_or_zero("discount").alias("discount"),
    )
    return updated_df.filter("sale_count > 0")


def _merge_visits(visits_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Merge new receipts into the existing visits.

    Receipts in the same 30-minute bucket always share a visit, so they are pre-aggregated. This limits
    even a hot key, such as a shared house account, to at most 96 rows per day in the window.
    """
    event_micros = epoch_micros("transaction_time")
    bucket_start = event_micros - pmod(event_micros, VISIT_GAP_MINUTES * 60_000_000)
    bucketed_df = receipts_df.groupBy(
        "customer_id", "store_id", bucket_start.alias("slot")
    ).agg(F.min("transaction_time"), F.max("transaction_time"), count("*"))
    visit_window = Window.partitionBy("customer_id", "store_id").orderBy("visit_start")
    previous_end = F.max("visit_end").over(
        visit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = col("visit_start") > previous_end + expr(
        f"INTERVAL {VISIT_GAP_MINUTES} MINUTES"
    )
    flagged_df = visits_df.union(bucketed_df.drop("slot")).withColumn(
        "arrives", is_new_visit
    )
    numbered_df = flagged_df.withColumn(
        "visit_no", count_if("arrives").over(visit_window)
    )
    merged_df = numbered_df.groupBy("customer_id", "store_id", "visit_no").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("receipts").alias("receipts"),
    )
    return merged_df.drop("visit_no")
