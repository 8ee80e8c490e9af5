"""A top-down forecast of each store's sales.

Monthly sales are noisy per store, but show clear seasonality at chain level. The chain's sales count
is therefore forecast first, then allocated to stores by smoothed share and scaled by estimated price.
Forecasting counts rather than amounts keeps a few data entry errors from distorting the trend.
Every estimate uses the full history, with older months weighted less.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    try_divide,
    zeroifnull,
)

from starloom.functions.clock import month_number
from starloom.functions.money import sum_or_zero
from starloom.model import SALES, STORE
from starloom.operators.joins import lookup
from starloom.session import materialized
from starloom.sources.landing import LandingZone

# Monthly exponential decay factors for year-over-year growth, price and backtest error.
GROWTH_DECAY = 0.85
PRICE_DECAY = 0.7
BACKTEST_DECAY = 0.7
# Candidate decay factors for a store's share of sales; the backtest selects one.
DECAYS = (0.2, 0.5, 0.7, 0.85, 0.95)
# Shrinkage prior: a store's premium over the chain price gets 50% weight at this many sales.
PRICE_PRIOR_SALES = 2000


def store_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each store's sales amount for the last full month from the preceding months.

    The result includes the month's ``actual`` amount and the ``previous_amount`` for evaluation.
    """
    landing = LandingZone(spark, source_dir)
    stores = landing.member_ids(STORE)
    age = month_number(landing.now) - 1 - month_number("transaction_time")
    totals = landing.current(SALES).groupBy("store_id", age.alias("age"))
    totals = totals.agg(
        count("*").alias("sales"), sum_or_zero("amount").alias("amount")
    )
    monthly_sales = materialized(
        lookup(totals.filter("age >= 0"), stores, "store_id", "semi")
    )
    actuals = monthly_sales.groupBy("store_id").agg(
        expr("sum(amount) FILTER (WHERE age = 0) AS actual"),
        expr("sum(amount) FILTER (WHERE age = 1) AS previous_amount"),
    )
    forecasts = forecast_next_month(monthly_sales.filter("age > 0"))
    return (
        stores.join(actuals, "store_id", "left")
        .join(forecasts, "store_id", "left")
        .fillna(0)
    )


def forecast_next_month(history: DataFrame) -> DataFrame:
    """Compute each store's ``forecast`` from its monthly ``sales`` and ``amount``, where ``age`` is months ago."""
    chain_totals = (
        history.groupBy("age")
        .agg(F.sum("sales").alias("sales"), F.sum("amount").alias("amount"))
        .collect()
    )
    sales_by_age = {month.age: month.sales for month in chain_totals}
    decay = _select_best_decay(history, sales_by_age)
    share = try_divide(
        F.sum(_weighted_sales(decay)),
        lit(_weighted_chain_sales_before(sales_by_age, decay, origin=0)),
    )
    amount = (
        share
        * forecast_chain_sales(sales_by_age)
        * _estimate_store_price(sorted(chain_totals))
    )
    return history.groupBy("store_id").agg(F.round(amount, 2).alias("forecast"))


def forecast_chain_sales(sales_by_age: Mapping[int, int]) -> float:
    """Forecast the chain's sales count as the same month last year times recent year-over-year growth.

    Falls back to the latest month when there is not enough history.
    """
    growth = {
        age: sales / sales_by_age[age + 12]
        for age, sales in sales_by_age.items()
        if age + 12 in sales_by_age
    }
    if growth and 12 in sales_by_age:
        return sales_by_age[12] * _recency_weighted_median(growth, GROWTH_DECAY)
    return sales_by_age[min(sales_by_age)] if sales_by_age else 0


def _estimate_store_price(chain_totals: Sequence[Row]) -> Column:
    """Estimate a store's amount per sale as the chain price plus the store's smoothed premium.

    The chain price favors recent months because prices drift.
    """
    if not chain_totals:
        return lit(0.0)
    recent_price = _recency_weighted_median(
        {row.age: float(row.amount) / row.sales for row in chain_totals}, PRICE_DECAY
    )
    avg_price = float(sum(row.amount for row in chain_totals)) / sum(
        row.sales for row in chain_totals
    )
    total_premium = F.sum("amount").cast("double") - F.sum("sales") * avg_price
    return recent_price + total_premium / (F.sum("sales") + PRICE_PRIOR_SALES)


def _recency_weighted_median(value_by_age: Mapping[int, float], decay: float) -> float:
    """Return the weighted median of monthly values, with weights decaying exponentially by age."""
    ages = sorted(value_by_age, key=lambda age: (value_by_age[age], age))
    cum_weights = list(accumulate(decay ** (age - min(ages)) for age in ages))
    return next(
        value_by_age[age]
        for age, weight in zip(ages, cum_weights, strict=True)
        if weight >= cum_weights[-1] / 2
    )


def _weighted_sales(decay: float) -> Column:
    return col("sales") * F.pow(lit(decay), "age")


def _weighted_chain_sales_before(
    sales_by_age: Mapping[int, int], decay: float, origin: int
) -> float:
    """Sum the decay-weighted sales of all stores over the months before ``origin``."""
    return float(
        sum(
            sales * decay**age
            for age, sales in sorted(sales_by_age.items())
            if age > origin
        )
    )


def _select_best_decay(history: DataFrame, sales_by_age: Mapping[int, int]) -> float:
    """Select the decay factor with the lowest error in a rolling-origin backtest of store shares."""
    if len(sales_by_age) < 2:
        return DECAYS[0]

    def lookup_by_age(values: Mapping[int, float]) -> Column:
        return expr(
            f"map({', '.join(f'{age}, {value}D' for age, value in values.items())})[age]"
        )

    # Zero-fill the months in which a store had no sales, so that they also count toward the error.
    zero_sales = (
        history.select("store_id")
        .distinct()
        .select("*", explode(lit(list(sales_by_age))), lit(0))
    )
    store_months = (
        history.select("store_id", "age", "sales")
        .union(zero_sales)
        .groupBy("store_id", "age")
    )
    prior_months = (
        Window.partitionBy("store_id")
        .orderBy(desc("age"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def weighted_error(decay: float) -> Column:
        chain_sales = lookup_by_age(
            {
                age: _weighted_chain_sales_before(sales_by_age, decay, age)
                for age in sales_by_age
            }
        )
        predicted = try_divide(
            F.sum(_weighted_sales(decay)).over(prior_months), chain_sales
        ) * lookup_by_age(sales_by_age)
        return F.abs(zeroifnull(predicted) - col("sales")) * F.pow(
            lit(BACKTEST_DECAY), "age"
        )

    error_cols = (
        weighted_error(decay).alias(f"miss_{i}") for i, decay in enumerate(DECAYS)
    )
    errors = (
        store_months.agg(F.sum("sales").alias("sales"))
        .select(*error_cols)
        .groupBy()
        .sum()
        .first()
    )
    return min(zip(errors, DECAYS, strict=True))[1]
