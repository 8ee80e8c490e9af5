"""Customer segmentation and churn models, trained with MLlib on one row per customer."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log1p,
    make_dt_interval,
    struct,
    when,
)

from starloom.functions.clock import days_between
from starloom.model import CUSTOMER
from starloom.reports.customers import compute_rfm_metrics, customer_receipts
from starloom.session import materialized
from starloom.sources.landing import LandingZone

SEED = 7
SEGMENTS = 5
CHURN_DAYS = 90


def customer_segments(
    spark: SparkSession, source_dir: str, num_segments: int = SEGMENTS
) -> DataFrame:
    """Cluster customers with purchases by recency, frequency and monetary value (RFM), using k-means.

    Features are log-transformed and standardised so that neither scale nor a few high spenders dominate.
    Segments are numbered from 0 by ascending spend, which keeps labels comparable across runs.
    """
    customers = materialized(compute_rfm_metrics(LandingZone(spark, source_dir)))
    rfm_metrics = [
        greatest(col(name), lit(0))
        for name in ("recency_days", "frequency", "monetary")
    ]
    if not any(
        customers.agg(
            *(F.min(metric) < F.max(metric) for metric in rfm_metrics)
        ).first()
    ):
        return customers.withColumn("segment", lit(0))
    log_features = customers.withColumn("logs", _log_vector(rfm_metrics))
    scaled_features = (
        StandardScaler(withMean=True, inputCol="logs", outputCol="features")
        .fit(log_features)
        .transform(log_features)
    )
    model = KMeans(k=num_segments, seed=SEED, maxIter=30, tol=0.01).fit(scaled_features)
    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = (array_position(lit(clusters_by_spend), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(scaled_features).select(
        *customers.columns, segment.alias("segment")
    )


def customer_churn_scores(
    spark: SparkSession, source_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Predict churn (no purchase in the 90 days before the latest run), alongside the actual outcome.

    A logistic regression is trained on the preceding period, with features as of that period's start.
    No sale at or after the cutoff leaks into the model, so ``churned`` is a valid holdout label.
    """
    landing = LandingZone(spark, source_dir)
    period = make_dt_interval(lit(days))
    cutoff = landing.now - period
    snapshots = (
        customer_receipts(landing)
        .groupBy("customer_id")
        .agg(
            _customer_snapshot_at(cutoff - period, period).alias("earlier"),
            _customer_snapshot_at(cutoff, period).alias("later"),
        )
    )
    customers = materialized(
        snapshots.filter("later IS NOT NULL").join(
            landing.member_ids(CUSTOMER), "customer_id"
        )
    )

    def build_dataset(snapshot_col: str) -> DataFrame:
        df = customers.filter(isnotnull(snapshot_col)).select(
            "customer_id", f"{snapshot_col}.*"
        )
        return df.withColumn(
            "features", _log_vector(df.drop("customer_id", "churned").columns)
        )

    train_df = build_dataset("earlier").withColumn(
        "label", col("churned").cast("double")
    )
    test_df = build_dataset("later")
    train_count, churned_count = train_df.selectExpr(
        "count(*)", "count_if(churned)"
    ).first()
    if 0 < churned_count < train_count:
        test_df = LogisticRegression(regParam=0.001).fit(train_df).transform(test_df)
        # Round off the last digits, which depend on the order in which tasks sum gradients.
        probability = F.round(vector_to_array("probability")[1], 6)
    else:
        probability = lit((churned_count + 1) / (train_count + 2))
    return test_df.select(
        "customer_id", "churned", probability.alias("churn_probability")
    )


def _customer_snapshot_at(cutoff: Column, period: Column) -> Column:
    """Aggregate receipts into features as of ``cutoff`` and the next period's label; null without prior receipts."""
    transaction_time = col("transaction_time")
    prior_purchase_time = when(transaction_time < cutoff, transaction_time)
    snapshot = struct(
        days_between(F.max(prior_purchase_time), cutoff).alias("days_idle"),
        days_between(F.min(prior_purchase_time), cutoff).alias("days_known"),
        count(prior_purchase_time).alias("receipts"),
        count_if(prior_purchase_time >= cutoff - period).alias(
            "receipts_in_last_period"
        ),
        count_if(prior_purchase_time >= cutoff - period * 2).alias(
            "receipts_in_last_two_periods"
        ),
        (
            count_if(
                (transaction_time >= cutoff) & (transaction_time < cutoff + period)
            )
            == 0
        ).alias("churned"),
    )
    return when(count(prior_purchase_time) > 0, snapshot)


def _log_vector(columns: list[Column] | list[str]) -> Column:
    return array_to_vector(array(*map(log1p, columns)))
