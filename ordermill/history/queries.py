"""Queries on the upload and change history of a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.datasets import ORDERS
from ordermill.functions.times import timestamp_literal
from ordermill.history import catalogue, changes
from ordermill.history.current import CurrentStateTable
from ordermill.history.loads import DEFAULT_LOADS, build_upload_period_filters
from ordermill.history.zones import ACCEPTED_FILE_KEY, Archive
from ordermill.sources.tables import read_items, read_orders, read_products, read_shop
from ordermill.storage.scratch import create_scratch_folder

SECOND_RUN_FROM = date(2025, 1, 1)


def batch_archive(
    spark: SparkSession, data_dir: str, cutoff_date: date = SECOND_RUN_FROM
) -> DataFrame:
    """Archive the files uploaded before the cutoff date, then all files, and return the ledger."""
    shop = read_shop(spark, data_dir)
    archive = Archive(create_scratch_folder(spark))
    archive.store(shop.where(col("uploaded_at") < timestamp_literal(cutoff_date)))
    archive.store(shop)
    return archive.ledger.read().select(
        *ACCEPTED_FILE_KEY, "destination", "run_no", "row_count"
    )


def order_history_merge(
    spark: SparkSession, data_dir: str, num_loads: int = DEFAULT_LOADS
) -> DataFrame:
    """Incrementally merge all order uploads and return the current orders."""
    orders = read_orders(spark, data_dir)
    current_orders = CurrentStateTable(create_scratch_folder(spark), ORDERS)
    for period_filter in build_upload_period_filters([orders], num_loads):
        current_orders.merge(orders.where(period_filter))
    return current_orders.read().drop("source_file")


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each product's category, brand and prices."""
    return catalogue.build_product_versions(read_products(spark, data_dir))


def category_margin_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly margin per category, using the catalogue as of each sale."""
    return catalogue.category_margins(
        read_items(spark, data_dir), read_products(spark, data_dir)
    )


def batch_touched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order dates that must be recomputed for each upload batch."""
    return changes.find_affected_dates_by_batch(read_shop(spark, data_dir))


def daily_kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restatements of daily revenue and order counts caused by late-arriving rows."""
    return changes.compute_restatements(read_shop(spark, data_dir))
