"""Business reporting jobs built on the current sales and dimension hierarchies."""

from starloom.reports.baskets import basket_frequent_itemsets, basket_product_pairs
from starloom.reports.customers import customer_cohort_retention, customer_rfm_scores
from starloom.reports.hierarchies import (
    product_hierarchy_flat,
    sales_wide_table,
    store_hierarchy_history,
)
from starloom.reports.returns import sales_return_matching
from starloom.reports.sales import (
    country_category_cube,
    location_sales_rollup,
    product_abc_classes,
    store_month_growth,
    top_products_by_region,
)
from starloom.reports.sketches import (
    approx_amount_quantiles,
    approx_distinct_customers,
    approx_hot_keys,
)

__all__ = [
    "approx_amount_quantiles",
    "approx_distinct_customers",
    "approx_hot_keys",
    "basket_frequent_itemsets",
    "basket_product_pairs",
    "country_category_cube",
    "customer_cohort_retention",
    "customer_rfm_scores",
    "location_sales_rollup",
    "product_abc_classes",
    "product_hierarchy_flat",
    "sales_return_matching",
    "sales_wide_table",
    "store_hierarchy_history",
    "store_month_growth",
    "top_products_by_region",
]
