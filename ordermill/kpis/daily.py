"""Daily KPI tables at category and shop level."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit
from pyspark.sql.types import DecimalType

from ordermill.datasets import ShopTables
from ordermill.functions.money import rounded_ratio
from ordermill.kpis.sales import (
    Basis,
    mean_price,
    order_date,
    aggregate_sales_by_order,
    return_rate,
    returned,
    returned_rows,
    revenue,
    build_sales_fact,
)

# Constant value for the second key column of the order KPI table.
DAILY_SUMMARY = "daily_summary"

ROUNDED_RATE = DecimalType(5, 4)
ROUNDED_PRICE = DecimalType(22, 4)


def daily_sales(shop: ShopTables, basis: Basis = Basis.ORDER) -> DataFrame:
    """Build the sales fact with the columns required by both KPI tables."""
    attribution_cols = [order_date(), returned(), "user_id"]
    if basis is Basis.ORDER:
        return aggregate_sales_by_order(
            shop, order=attribution_cols, product=["category"]
        )
    return build_sales_fact(shop, item=attribution_cols, product=["category"]).drop(
        "product_id"
    )


def category_sales(shop: ShopTables, basis: Basis = Basis.ORDER) -> DataFrame:
    """Build a cheaper sales fact for category KPIs, which need no order or customer counts."""
    if basis is Basis.ORDER:
        return build_sales_fact(
            shop, order=[order_date(), returned()], product=["category"]
        )
    return daily_sales(shop, basis)


def category_kpis(shop: ShopTables, basis: Basis = Basis.ORDER) -> DataFrame:
    """Compute revenue, mean item price and return rate per category and date, keeping null keys."""
    return summarize_categories(category_sales(shop, basis))


def order_kpis(shop: ShopTables, basis: Basis = Basis.ORDER) -> DataFrame:
    """Compute daily revenue, return rate and order, item and customer counts.

    Orders without items are excluded.
    """
    attribution_cols = [order_date(), returned(), "user_id"]
    if basis is Basis.ORDER:
        return summarize_orders(aggregate_sales_by_order(shop, order=attribution_cols))
    return summarize_orders(build_sales_fact(shop, item=attribution_cols))


def summarize_categories(
    sales_df: DataFrame, rate_fn: Callable[[], Column] = return_rate
) -> DataFrame:
    """Aggregate daily sales into category KPIs.

    Despite its name, ``avg_order_value`` is the mean price per item.
    """
    return sales_df.groupBy("category", "order_date").agg(
        revenue().alias("daily_revenue"),
        mean_price().alias("avg_order_value"),
        rate_fn().alias("return_rate"),
    )


def summarize_orders(
    sales_df: DataFrame, rate_fn: Callable[[], Column] = return_rate
) -> DataFrame:
    """Aggregate daily sales into order KPIs, using exact distinct counts."""
    return sales_df.groupBy("order_date").agg(
        lit(DAILY_SUMMARY).alias("summary"),
        count_distinct("order_id").alias("total_orders"),
        revenue().alias("total_revenue"),
        F.sum("items_sold").alias("total_items_sold"),
        rate_fn().alias("return_rate"),
        count_distinct("user_id").alias("unique_customers"),
    )


def rounded_return_rate() -> Column:
    return rounded_ratio(returned_rows(), F.sum("joined_rows"), ROUNDED_RATE)


def build_serving_rows(shop: ShopTables) -> DataFrame:
    """Build category KPIs for a key-value store that requires string keys and exact decimals.

    The store does not support null keys, so rows with a null key have ``storable`` set to false.
    """
    return (
        category_sales(shop)
        .groupBy("category", "order_date")
        .agg(
            revenue().alias("daily_revenue"),
            rounded_ratio(revenue(), F.sum("priced_rows"), ROUNDED_PRICE).alias(
                "avg_order_value"
            ),
            rounded_return_rate().alias("avg_return_rate"),
        )
        .withColumn("order_date", col("order_date").cast("string"))
        .withColumn(
            "storable", col("category").isNotNull() & col("order_date").isNotNull()
        )
    )
