"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum
from tallyhouse.plans.intake.lines import current_lines
from tallyhouse.session import map_concurrently
from tallyhouse.sources.scratch import materialize

_RFM_COLUMNS = ("recency_days", "order_count", "net_revenue_usd")
# k-means converges to a local optimum, so fit once per seed and keep the model with the lowest training cost.
_SEEDS = (1, 2, 3)


def compute_rfm_features(records_df: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's days since last order, order count and net revenue from orders before ``as_of``."""
    return (
        current_lines(records_df, "customer_id", "order_date", "net_revenue_usd")
        .filter(F.isnotnull("customer_id") & (F.col("order_date") < F.lit(as_of)))
        .groupBy("customer_id")
        .agg(
            F.date_diff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_number").alias("order_count"),
            money_sum("net_revenue_usd").alias("net_revenue_usd"),
        )
    )


def segment_customers(
    records_df: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Return each customer's RFM features and assigned ``segment``.

    Features are log-transformed and standardized so that the largest customer does not form its own cluster.
    """
    rfm_df = materialize(compute_rfm_features(records_df, as_of))
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", F.lit(0))
    log_features = [
        F.log1p(F.greatest(F.col(column).cast("double"), F.lit(0.0)))
        for column in _RFM_COLUMNS
    ]
    features_df = rfm_df.withColumn("point", array_to_vector(F.array(*log_features)))
    features_df = (
        StandardScaler(inputCol="point", outputCol="features", withMean=True)
        .fit(features_df)
        .transform(features_df)
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        return KMeans(
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=0.01,
            solver="row",
            predictionCol="segment",
        ).fit(features_df)

    models = map_concurrently(records_df.sparkSession, fit_kmeans, _SEEDS).values()
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("point", "features")
    )
