"""KPI queries over a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermill.datasets import ShopTables
from ordermill.functions.times import timestamp_literal
from ordermill.kpis import daily, sales, totals
from ordermill.kpis.export import FORMATS, KpiExport
from ordermill.kpis.sales import Basis
from ordermill.kpis.store import CATEGORY_KPIS, ORDER_KPIS, KpiLayout, KpiTable
from ordermill.operators.frames import union_all
from ordermill.sources.tables import read_shop
from ordermill.storage.scratch import create_scratch_folder

SECOND_LOAD_FROM = date(2025, 1, 1)


def items_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with the date, status and customer of its order."""
    return sales.items_with_orders(read_shop(spark, data_dir))


def enriched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join items to their orders and products to build the fact table underlying all KPIs."""
    return sales.enriched_items(read_shop(spark, data_dir))


def category_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, mean item price and return rate per category and order date."""
    return daily.category_kpis(read_shop(spark, data_dir))


def order_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, return rate and order, item and customer counts per order date."""
    return daily.order_kpis(read_shop(spark, data_dir))


def category_daily_kpis_item_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily category KPIs using the item-level date and status."""
    return daily.category_kpis(read_shop(spark, data_dir), Basis.ITEM)


def order_daily_kpis_item_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order KPIs using the item-level date, status and customer."""
    return daily.order_kpis(read_shop(spark, data_dir), Basis.ITEM)


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per hour."""
    return totals.hourly_revenue(read_shop(spark, data_dir))


def orders_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per hour."""
    return totals.orders_per_hour(read_shop(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by revenue."""
    return totals.top_brands(read_shop(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time items sold and revenue per category."""
    return totals.category_revenue(read_shop(spark, data_dir))


def kpi_serving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category KPIs with string keys and exact decimals for a key-value store."""
    return daily.build_serving_rows(read_shop(spark, data_dir))


def category_kpi_upsert(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert two loads into the category KPI table and return its rows with their load numbers."""
    return _upsert_two_loads(
        spark, read_shop(spark, data_dir), CATEGORY_KPIS, second_load_from
    )


def order_kpi_upsert(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert two loads into the order KPI table and return its rows with their load numbers."""
    return _upsert_two_loads(
        spark, read_shop(spark, data_dir), ORDER_KPIS, second_load_from
    )


def kpi_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both KPI tables in every file format and read the category table back from each."""
    shop = read_shop(spark, data_dir)
    export = KpiExport(create_scratch_folder(spark) / "kpi")
    export.write(
        {
            CATEGORY_KPIS.name: daily.category_kpis(shop),
            ORDER_KPIS.name: daily.order_kpis(shop),
        }
    )
    return union_all(
        export.read(CATEGORY_KPIS.name, fmt).select(lit(fmt).alias("file_format"), "*")
        for fmt in FORMATS
    )


def _upsert_two_loads(
    spark: SparkSession, shop: ShopTables, layout: KpiLayout, second_load_from: date
) -> DataFrame:
    schema = layout.schema().add("load_no", "integer")
    table = KpiTable(create_scratch_folder(spark) / layout.name, layout.keys, schema)
    is_first_load = col("uploaded_at") < timestamp_literal(second_load_from)
    for load_no, load_filter in enumerate([is_first_load, ~is_first_load], start=1):
        load = ShopTables(
            shop.products, shop.orders, shop.order_items.where(load_filter)
        )
        table.upsert(
            layout.rows(daily.daily_sales(load)).withColumn("load_no", lit(load_no))
        )
    return table.read()
