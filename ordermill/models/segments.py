"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_distinct,
    greatest,
    lit,
    log1p,
    to_date,
    unix_date,
)

from ordermill.functions.money import sum_or_zero
from ordermill.storage.scratch import materialize

_RFM_COLUMNS = ("recency_days", "order_count", "spend")


def segment_customers(
    items: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return one row per customer, with RFM metrics and a k-means ``segment`` numbered from 0.

    Recency is relative to the latest sale across all customers. The metrics are long-tailed, so
    they are log-transformed and scaled to unit variance before clustering.
    """
    customers = materialize(
        items.dropna(subset=["user_id", "created_at"])
        .groupBy("user_id")
        .agg(
            F.max(to_date("created_at")).alias("last_date"),
            count_distinct("order_id").alias("order_count"),
            sum_or_zero("sale_price").alias("spend"),
        )
    )
    (last_sale_day,) = customers.agg(F.max(unix_date("last_date"))).first()
    recency = lit(last_sale_day).cast("int") - unix_date("last_date")
    customers = customers.withColumn("recency_days", recency).select(
        "user_id", *_RFM_COLUMNS
    )
    if last_sale_day is None:
        return customers.withColumn("segment", lit(0))

    log_metrics = array(*(log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS))
    features_df = customers.withColumn("logs", array_to_vector(log_metrics))
    stages = [
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        ),
    ]
    model = Pipeline(stages=stages).fit(features_df)
    return model.transform(features_df).select(*customers.columns, "segment")
