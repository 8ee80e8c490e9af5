"""Warehouse load jobs: full runs, individual dimensions, the fact table, the aggregate and staging."""

from starloom.loads.aggregates import (
    month_store_aggregate_load,
    month_store_aggregate_replace,
)
from starloom.loads.dimensions import (
    category_dimension_load,
    country_dimension_load,
    customer_dimension_load,
    product_dimension_load,
    region_dimension_load,
    store_dimension_load,
    subcategory_dimension_load,
)
from starloom.loads.facts import (
    sales_fact_key_versions,
    sales_fact_load,
    sales_rejects,
    surrogate_key_assignment,
)
from starloom.loads.incremental import sales_fact_incremental_load
from starloom.loads.inferred import sales_inferred_members
from starloom.loads.runs import (
    warehouse_catalog_publish,
    warehouse_full_load,
    warehouse_late_run_backfill,
    warehouse_repeated_run,
    warehouse_restart_after_stop,
)
from starloom.loads.staging import (
    csv_strict_load_gate,
    customer_csv_export,
    customer_csv_staging,
    sales_csv_export,
    sales_csv_staging,
    staging_layers_refresh,
)
from starloom.loads.standing import product_change_plan, product_merge_into_standing

__all__ = [
    "category_dimension_load",
    "country_dimension_load",
    "csv_strict_load_gate",
    "customer_csv_export",
    "customer_csv_staging",
    "customer_dimension_load",
    "month_store_aggregate_load",
    "month_store_aggregate_replace",
    "product_change_plan",
    "product_dimension_load",
    "product_merge_into_standing",
    "region_dimension_load",
    "sales_csv_export",
    "sales_csv_staging",
    "sales_fact_incremental_load",
    "sales_fact_key_versions",
    "sales_fact_load",
    "sales_inferred_members",
    "sales_rejects",
    "staging_layers_refresh",
    "store_dimension_load",
    "subcategory_dimension_load",
    "surrogate_key_assignment",
    "warehouse_catalog_publish",
    "warehouse_full_load",
    "warehouse_late_run_backfill",
    "warehouse_repeated_run",
    "warehouse_restart_after_stop",
]
