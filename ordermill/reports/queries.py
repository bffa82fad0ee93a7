"""Report queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.reports import baskets, customers, orders, periods, products, revenue
from ordermill.sources.tables import read_items, read_orders, read_shop


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly, monthly and quarterly KPIs by category, by department and in total."""
    return periods.rollup(read_shop(spark, data_dir))


def rolling_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 7-day and 28-day KPIs for each order date."""
    return periods.rolling(read_shop(spark, data_dir))


def daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category, net of that day's refunds."""
    return revenue.net_revenue(read_shop(spark, data_dir))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in daily category revenue relative to the same weekday in recent weeks."""
    return revenue.detect_anomalies(read_shop(spark, data_dir))


def top_brands_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands per category and month, with their revenue shares."""
    return products.get_top_brands(read_shop(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by revenue, with the cumulative share of total revenue."""
    return products.compute_revenue_pareto(read_shop(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often ordered with each product."""
    return baskets.find_bought_together(read_items(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to five products as bundle candidates."""
    return baskets.find_bundle_candidates(read_items(spark, data_dir))


def order_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly distribution of order values, which the per-item mean does not show."""
    return orders.compute_value_distribution(read_shop(spark, data_dir))


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly duration statistics for shipping, delivery and returns."""
    return orders.fulfilment_times(read_orders(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention by first-order cohort."""
    return customers.compute_cohort_retention(read_orders(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of user ids that may belong to the same customer."""
    return customers.find_linked_accounts(
        read_orders(spark, data_dir), read_items(spark, data_dir)
    )
