"""Jobs that derive changes from full extracts, and that query and repair versioned dimensions."""

from starloom.history.changes import (
    customer_attribute_changes,
    customer_full_history,
    dimension_extract_delta,
    sales_change_feed,
)
from starloom.history.maintenance import (
    product_history_compaction,
    product_history_repair,
)
from starloom.history.point_in_time import (
    product_month_end_snapshots,
    sales_point_in_time_product,
    subcategory_sales_as_was_as_is,
)

__all__ = [
    "customer_attribute_changes",
    "customer_full_history",
    "dimension_extract_delta",
    "product_history_compaction",
    "product_history_repair",
    "product_month_end_snapshots",
    "sales_change_feed",
    "sales_point_in_time_product",
    "subcategory_sales_as_was_as_is",
]
