"""Machine learning jobs trained on past sales and descriptions, each designed for evaluation on held-out data."""

from starloom.learning.customers import customer_churn_scores, customer_segments
from starloom.learning.forecast import store_sales_forecast
from starloom.learning.products import (
    product_recommendations,
    product_subcategory_suggestion,
)

__all__ = [
    "customer_churn_scores",
    "customer_segments",
    "product_recommendations",
    "product_subcategory_suggestion",
    "store_sales_forecast",
]
