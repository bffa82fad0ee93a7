"""Hourly time series and all-time totals, with sales attributed to the order timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last

from ordermill.datasets import ITEM_PRODUCT_FK, ShopTables
from ordermill.functions.times import hour_start
from ordermill.kpis.sales import aggregate_sales_by_order, revenue, build_sales_fact
from ordermill.operators.keys import build_lookup_table
from ordermill.operators.ranking import top_per_group


def hourly_revenue(shop: ShopTables) -> DataFrame:
    """Compute revenue for each calendar hour that has sales."""
    orders_df = aggregate_sales_by_order(shop, order=[_order_hour()])
    return orders_df.groupBy("order_hour").agg(revenue().alias("revenue"))


def orders_per_hour(shop: ShopTables) -> DataFrame:
    """Count distinct orders with at least one known product, per calendar hour."""
    products_df = build_lookup_table(shop.parents(ITEM_PRODUCT_FK), ["product_id"])
    order_ids_df = (
        shop.order_items.join(products_df, "product_id", "left_semi")
        .select("order_id")
        .distinct()
    )
    orders_df = shop.orders.join(order_ids_df, "order_id", "left_semi").select(
        "order_id", _order_hour()
    )
    return (
        orders_df.distinct()
        .groupBy("order_hour")
        .agg(F.count("*").alias("total_orders"))
    )


def category_revenue(shop: ShopTables) -> DataFrame:
    """Compute all-time items sold and revenue per category, including the null category."""
    return _aggregate_sales_by(shop, "category")


def top_brands(shop: ShopTables, count: int = 10) -> DataFrame:
    """Return the top ``count`` non-null brands by revenue, breaking ties by name."""
    brands_df = _aggregate_sales_by(shop, "brand").dropna(subset="brand")
    ranked_df = top_per_group(
        brands_df, [], [desc_nulls_last("revenue"), "brand"], count, "brand_rank"
    )
    return ranked_df.select("brand", "brand_rank", "revenue", "items_sold")


def _order_hour() -> Column:
    return hour_start("created_at").alias("order_hour")


def _aggregate_sales_by(shop: ShopTables, attribute: str) -> DataFrame:
    return (
        build_sales_fact(shop, product=[attribute])
        .groupBy(attribute)
        .agg(F.sum("items_sold").alias("items_sold"), revenue().alias("revenue"))
    )
