"""Queries that train the models on the older rows of a data directory and score the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.functions.times import timestamp_literal
from ordermill.kpis.sales import returned
from ordermill.models.categories import predict_categories
from ordermill.models.forecast import forecast_revenue
from ordermill.models.recommendations import recommend
from ordermill.models.returns import predict_returns
from ordermill.models.segments import segment_customers
from ordermill.reports.revenue import daily_category_revenue
from ordermill.sources.tables import read_items, read_products, read_shop

RETURNS_UNSETTLED_FROM = date(2025, 1, 1)
FORECAST_FROM = date(2025, 3, 4)
NEW_PRODUCTS_FROM = date(2024, 10, 1)


def item_return_model(
    spark: SparkSession, data_dir: str, score_from: date = RETURNS_UNSETTLED_FROM
) -> DataFrame:
    """Report the return probability and current status of each item sold since ``score_from``."""
    items = read_items(spark, data_dir)
    products = read_products(spark, data_dir)
    is_new = col("created_at") >= timestamp_literal(score_from)
    return predict_returns(items.where(~is_new), items.where(is_new), products).select(
        "id", "product_id", "created_at", "sale_price", returned(), "probability"
    )


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_FROM
) -> DataFrame:
    """Forecast four weeks of revenue per category, alongside a naive baseline and the actuals."""
    return forecast_revenue(daily_category_revenue(read_shop(spark, data_dir)), start)


def missing_category_model(
    spark: SparkSession, data_dir: str, score_from: date = NEW_PRODUCTS_FROM
) -> DataFrame:
    """Predict a category for product rows without one and, for validation, for all newer rows."""
    products = read_products(spark, data_dir)
    is_training = col("category").isNotNull() & (
        col("uploaded_at") < timestamp_literal(score_from)
    )
    return predict_categories(
        products.where(is_training), products.where(~is_training)
    ).select("id", "name", "uploaded_at", "category", "predicted_category")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments."""
    return segment_customers(read_items(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each customer ten products that they have not bought yet."""
    return recommend(read_items(spark, data_dir), read_products(spark, data_dir))
