"""Streaming jobs that update tables as files land, regardless of arrival order or micro-batch boundaries."""

from starloom.streaming.dimensions import (
    stream_customer_current,
    stream_product_parent_history,
)
from starloom.streaming.sales import (
    stream_csv_ingest,
    stream_customer_visits,
    stream_month_store_totals,
    stream_sales_fact_upsert,
)

__all__ = [
    "stream_csv_ingest",
    "stream_customer_current",
    "stream_customer_visits",
    "stream_month_store_totals",
    "stream_product_parent_history",
    "stream_sales_fact_upsert",
]
