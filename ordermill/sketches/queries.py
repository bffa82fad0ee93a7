"""Approximate queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.sketches.customers import CustomerSketches
from ordermill.sketches.items import estimate_best_sellers, compute_price_quantiles
from ordermill.sketches.known_orders import OrderBloomFilter
from ordermill.sources.tables import read_items, read_orders, read_shop
from ordermill.storage.scratch import create_scratch_folder


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate distinct customers per day, per month and overall."""
    sketches = CustomerSketches(create_scratch_folder(spark))
    sketches.update(read_shop(spark, data_dir))
    return sketches.estimates()


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and upper sale price quantiles per month and category (robust to outliers)."""
    return compute_price_quantiles(read_shop(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.2% of all items."""
    return estimate_best_sellers(read_items(spark, data_dir))


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Bloom filter of all order IDs and return the item order IDs missing from it."""
    orders = read_orders(spark, data_dir)
    bloom_filter = OrderBloomFilter.create(
        create_scratch_folder(spark), capacity=orders.count()
    )
    bloom_filter.add(orders)
    return bloom_filter.screen(read_items(spark, data_dir))
