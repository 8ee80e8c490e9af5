"""Tests for ML model accuracy on holdout data and for data leakage."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest

from starloom.learning import (
    customer_churn_scores,
    customer_segments,
    product_recommendations,
    product_subcategory_suggestion,
    store_sales_forecast,
)
from starloom.learning.forecast import forecast_chain_sales, forecast_next_month
from starloom.learning.products import label_by_words, recommend
from tests.support import (
    APR,
    FEB,
    JAN,
    SCHEMAS,
    query_duckdb,
    assert_same_rows,
    connect,
    landed,
    collect_tuples,
    write_landing,
)

PURCHASES_SQL = """
    SELECT customer_id,
        list(DISTINCT product_id) FILTER (transaction_time < run_ts - INTERVAL 90 DAY) AS earlier,
        list(DISTINCT product_id) AS ever
    FROM current_sales
    WHERE quantity > 0 AND transaction_time IS NOT NULL
        AND customer_id IN (SELECT id FROM current_customer) AND product_id IN (SELECT id FROM current_product)
    GROUP BY customer_id
    HAVING earlier IS NOT NULL
"""
BEST_SELLERS_SQL = f"""
    SELECT product
    FROM (SELECT unnest(earlier) AS product FROM ({PURCHASES_SQL}))
    GROUP BY product
    ORDER BY count(*) DESC, product
"""
STORE_MONTHS_SQL = """
    SELECT st.id,
        coalesce(sum(amount) FILTER (date_diff('month', transaction_time, st.run_ts) = 1), 0),
        coalesce(sum(amount) FILTER (date_diff('month', transaction_time, st.run_ts) = 2), 0)
    FROM current_store st
    LEFT JOIN current_sales s ON s.store_id = st.id
    GROUP BY st.id
"""
CHURN_LABELS_SQL = """
    SELECT customer_id, NOT bool_or(transaction_time >= run_ts - INTERVAL 90 DAY AND transaction_time < run_ts)
    FROM current_sales
    WHERE customer_id IN (SELECT id FROM current_customer)
    GROUP BY customer_id
    HAVING bool_or(transaction_time < run_ts - INTERVAL 90 DAY)
"""
UNCATEGORIZED_PRODUCTS_SQL = """
    SELECT p.id, s.id, p.product_desc IS NOT NULL
    FROM current_product p
    LEFT JOIN current_subcategory s ON s.id = p.subcategory_id
    WHERE s.id IS NULL OR p.id NOT IN (SELECT id FROM src_product WHERE run_ts = (SELECT min(run_ts) FROM load_runs))
"""
SUGGESTION_ACCURACY_EXPR = "avg(int(known_subcategory_id = suggested_subcategory_id))"


def mask_sale_times_from(landing_dir: str, cutoff: str, out_dir) -> str:
    """Copy a landing zone, setting transaction times at or after the cutoff to null."""
    connection = connect(landing_dir)
    for table in SCHEMAS:
        mask_clause = f"REPLACE (if(transaction_time < '{cutoff}', transaction_time, NULL) AS transaction_time)"
        relation = connection.sql(
            f"SELECT * {mask_clause if table == 'src_sales' else ''} FROM {table}"
        )
        relation.write_parquet(str(out_dir / f"{table}.parquet"))
    return str(out_dir)


def compute_roc_auc(scores_pdf) -> float:
    n_churned = scores_pdf.churned.sum()
    n_retained = (~scores_pdf.churned).sum()
    rank_sum = scores_pdf.churn_probability.rank()[scores_pdf.churned].sum()
    return (rank_sum - n_churned * (n_churned + 1) / 2) / (n_churned * n_retained)


def test_forecast_beats_previous_month_baseline(spark, landings):
    relative_mae_df = store_sales_forecast(spark, landings["large"]).selectExpr(
        "sum(abs(actual - forecast)) / sum(abs(actual - previous_amount))"
    )
    assert relative_mae_df.first()[0] < 0.85


def test_every_store_has_correct_actuals_and_finite_forecast(spark, landings):
    forecasts = collect_tuples(store_sales_forecast(spark, landings["dirty"]))
    assert_same_rows(
        [row[:3] for row in forecasts],
        query_duckdb(landings["dirty"], STORE_MONTHS_SQL),
    )
    assert np.isfinite([row[3] for row in forecasts]).all()


def test_chain_forecast_applies_seasonality_and_trend_given_a_year_of_history():
    assert forecast_chain_sales(
        {1: 110, 2: 220, 12: 500, 13: 100, 14: 200}
    ) == pytest.approx(550)
    assert forecast_chain_sales({2: 70, 3: 90}) == 70
    assert forecast_chain_sales({}) == 0


def test_forecast_reflects_price_increase_and_store_closure(spark):
    rows = [
        (store, age, 1000, Decimal(12_000 if age <= 3 else 10_000))
        for store in (1, 2)
        for age in range(1, 11)
    ]
    rows += [(3, age, 1000, Decimal(10_000)) for age in range(5, 11)]
    history_df = spark.createDataFrame(
        rows, "store_id bigint, age int, sales bigint, amount decimal(38,2)"
    )
    assert dict(collect_tuples(forecast_next_month(history_df))) == pytest.approx(
        {1: 12_000, 2: 12_000, 3: 0}, abs=150
    )


def test_forecast_captures_seasonality_and_trend_using_all_36_months(spark):
    def run_forecast(oldest_price: int) -> dict:
        sales = {
            age: round(1000 * 1.1 ** (-age / 12) * (3 if age % 12 == 0 else 1))
            for age in range(1, 37)
        }
        rows = [
            (
                store,
                age,
                count,
                Decimal(count * (oldest_price if (store, age) == (1, 36) else 10)),
            )
            for store in (1, 2)
            for age, count in sales.items()
        ]
        history_df = spark.createDataFrame(
            rows, "store_id bigint, age int, sales bigint, amount decimal(38,2)"
        )
        return dict(collect_tuples(forecast_next_month(history_df)))

    assert run_forecast(10) == pytest.approx({1: 30_000, 2: 30_000}, rel=0.01)
    assert run_forecast(20)[1] > 30_500


def test_models_generalize_to_earlier_run_not_used_for_tuning(
    spark, landings, tmp_path
):
    landing_dir = write_landing(tmp_path, [JAN, FEB])
    for table in SCHEMAS.keys() - {"load_runs"}:
        connect(landings["large"]).sql(f"FROM {table}").write_parquet(
            f"{landing_dir}/{table}.parquet"
        )
    stores_pdf = store_sales_forecast(spark, landing_dir).toPandas().astype(float)
    assert (stores_pdf.actual - stores_pdf.forecast).abs().sum() < 0.95 * (
        stores_pdf.actual - stores_pdf.previous_amount
    ).abs().sum()
    assert compute_roc_auc(customer_churn_scores(spark, landing_dir).toPandas()) > 0.72
    assert (
        product_subcategory_suggestion(spark, landing_dir)
        .selectExpr(SUGGESTION_ACCURACY_EXPR)
        .first()[0]
        > 0.55
    )
    assert lift_over_best_sellers(spark, landing_dir) > 1.05


@pytest.mark.parametrize("landing", ["medium", "large"])
def test_segments_have_low_inertia_and_are_ordered_by_spend(spark, landings, landing):
    customers_pdf = customer_segments(spark, landings[landing]).toPandas()
    features = np.log1p(
        customers_pdf[["recency_days", "frequency", "monetary"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = customers_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[segments]) ** 2).sum() < 0.33 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() > 0.97
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_churn_probabilities_meet_auc_threshold_and_are_calibrated(spark, landings):
    scores_pdf = customer_churn_scores(spark, landings["large"]).toPandas()
    assert compute_roc_auc(scores_pdf) > 0.78
    assert abs(scores_pdf.churn_probability.mean() - scores_pdf.churned.mean()) < 0.07


def test_every_customer_with_sales_before_cutoff_has_churn_label(spark, landings):
    scores = collect_tuples(customer_churn_scores(spark, landings["dirty"]))
    assert_same_rows(
        [row[:2] for row in scores], query_duckdb(landings["dirty"], CHURN_LABELS_SQL)
    )
    assert all(0 <= row[2] <= 1 for row in scores)


def test_all_models_handle_single_sale(spark, tmp_path):
    landing_dir = write_landing(
        tmp_path,
        [APR],
        src_store=landed({APR: [(1, None, None)]}),
        src_product=landed({APR: [(1, None, "tea")]}),
        src_customer=landed({APR: [(1, None, None, None, None)]}),
        src_sales=landed(
            {APR: [(1, 1, 1, 1, datetime(2023, 12, 1), 1, Decimal(-3), None)]}
        ),
    )
    assert collect_tuples(customer_segments(spark, landing_dir)) == [(1, 122, 1, -3, 0)]
    assert collect_tuples(customer_churn_scores(spark, landing_dir)) == [(1, True, 0.5)]
    assert collect_tuples(store_sales_forecast(spark, landing_dir)) == [(1, 0, 0, -3)]
    assert collect_tuples(product_subcategory_suggestion(spark, landing_dir)) == [
        (1, None, None)
    ]
    assert collect_tuples(product_recommendations(spark, landing_dir)) == []


def test_subcategory_suggestions_meet_accuracy_threshold(spark, landings):
    suggestions_df = product_subcategory_suggestion(spark, landings["large"])
    assert suggestions_df.selectExpr(SUGGESTION_ACCURACY_EXPR).first()[0] > 0.65


def test_every_new_or_uncategorized_product_with_description_gets_suggestion(
    spark, landings
):
    suggestions = collect_tuples(
        product_subcategory_suggestion(spark, landings["dirty"])
    )
    assert_same_rows(
        [(*row[:2], row[2] is not None) for row in suggestions],
        query_duckdb(landings["dirty"], UNCATEGORIZED_PRODUCTS_SQL),
    )


def test_text_is_classified_by_most_predictive_word(spark):
    training_rows = [
        ("mild tea", 1),
        ("bold tea", 1),
        ("mild soap", 2),
        ("mild soap", 2),
        ("", 2),
    ]
    texts = ["MILD  Tea", "soap", "unheard of", "?", None]
    predictions_df = label_by_words(
        spark.createDataFrame(list(enumerate(texts)), "id int, text string"),
        spark.createDataFrame(training_rows, "text string, label int"),
    )
    assert_same_rows(predictions_df, enumerate([1, 2, 2, 2, None]))


def collect_recommendations(spark, landing_dir: str) -> dict[int, list[int]]:
    recommendations = {}
    for customer, position, product in sorted(
        collect_tuples(product_recommendations(spark, landing_dir))
    ):
        recommendations.setdefault(customer, []).append(product)
        assert position == len(recommendations[customer])
    return recommendations


def lift_over_best_sellers(spark, landing_dir: str) -> float:
    recommendations = collect_recommendations(spark, landing_dir)
    best_sellers = [
        product for (product,) in query_duckdb(landing_dir, BEST_SELLERS_SQL)
    ]
    model_hits = baseline_hits = 0
    for customer, prior_purchases, all_purchases in query_duckdb(
        landing_dir, PURCHASES_SQL
    ):
        new_purchases = set(all_purchases) - set(prior_purchases)
        model_hits += not new_purchases.isdisjoint(recommendations[customer])
        baseline_hits += not new_purchases.isdisjoint(
            islice(
                (product for product in best_sellers if product not in prior_purchases),
                10,
            )
        )
    return model_hits / baseline_hits


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, landings):
    assert lift_over_best_sellers(spark, landings["large"]) > 1.15


def test_recommendations_exclude_prior_purchases_and_fill_top_k(
    spark, landings, spread_out
):
    landing_dir = landings["dirty"]
    recommendations = collect_recommendations(spark, landing_dir)
    sold_products = {
        product for (product,) in query_duckdb(landing_dir, BEST_SELLERS_SQL)
    }
    for customer, prior_purchases, _ in query_duckdb(landing_dir, PURCHASES_SQL):
        candidates = sold_products - set(prior_purchases)
        recommended = recommendations.pop(customer, [])
        assert (
            len(candidates.intersection(recommended))
            == len(recommended)
            == min(len(candidates), 10)
        )
    assert not recommendations


def test_recommendation_rank_join_is_not_broadcast(spark, capsys):
    purchases_df = spark.range(60).selectExpr(
        "id % 20 AS customer_id", "id % 7 AS product_id", "1L AS subcategory_id"
    )
    recommend(purchases_df, 3).explain()
    joins = re.findall(
        r"(\w+Join) \[_stand_in#\w+, [^\]]*rank#", capsys.readouterr().out
    )
    assert joins == ["SortMergeJoin"]


@pytest.mark.parametrize(
    ("job", "held_out_from", "columns"),
    [
        (store_sales_forecast, "2024-03-01", ["store_id", "forecast"]),
        (
            customer_churn_scores,
            "2024-01-02 02:00:00",
            ["customer_id", "churn_probability"],
        ),
        (
            product_recommendations,
            "2024-01-02 02:00:00",
            ["customer_id", "position", "product_id"],
        ),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, landings, tmp_path, job, held_out_from, columns
):
    masked_result_df = job(
        spark, mask_sale_times_from(landings["medium"], held_out_from, tmp_path)
    )
    assert_same_rows(
        masked_result_df.select(*columns),
        collect_tuples(job(spark, landings["medium"]).select(*columns)),
    )
