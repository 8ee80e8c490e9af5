"""Data quality jobs that validate extracts and warehouse tables, and report data that loads drop or leave stale."""

from starloom.quality.customers import (
    customer_duplicate_clusters,
    customer_fuzzy_matches,
    customer_master_merge,
)
from starloom.quality.deliveries import extract_completeness, store_feed_gaps
from starloom.quality.dimensions import (
    dimension_source_drift,
    dimension_version_causes,
    dq_multiple_active,
    dq_target_parent_links,
    dq_validity_intervals,
)
from starloom.quality.extracts import (
    dq_duplicate_keys,
    dq_null_keys,
    dq_orphan_dimensions,
    dq_orphan_sales,
    dq_text_length,
    extract_column_profile,
    mass_close_guard,
)
from starloom.quality.sales import (
    fact_aggregate_reconciliation,
    fact_stale_rows,
    late_dimension_recovery,
    late_sales_by_month,
    month_store_restatements,
    sales_price_outliers,
)
from starloom.quality.warehouse import fact_changes_by_run, warehouse_key_audit

__all__ = [
    "customer_duplicate_clusters",
    "customer_fuzzy_matches",
    "customer_master_merge",
    "dimension_source_drift",
    "dimension_version_causes",
    "dq_duplicate_keys",
    "dq_multiple_active",
    "dq_null_keys",
    "dq_orphan_dimensions",
    "dq_orphan_sales",
    "dq_target_parent_links",
    "dq_text_length",
    "dq_validity_intervals",
    "extract_column_profile",
    "extract_completeness",
    "fact_aggregate_reconciliation",
    "fact_changes_by_run",
    "fact_stale_rows",
    "late_dimension_recovery",
    "late_sales_by_month",
    "mass_close_guard",
    "month_store_restatements",
    "sales_price_outliers",
    "store_feed_gaps",
    "warehouse_key_audit",
]
