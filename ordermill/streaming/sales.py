"""Streaming sales metrics computed from the item stream alone.

Items can arrive weeks late and must not be dropped, so a watermark cannot bound the state store.
Running aggregates are stored in Parquet instead, and each micro-batch rewrites only affected months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, to_date
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, IntegerType

from ordermill.datasets import INTEGER, TEXT, TIME, build_schema
from ordermill.functions.money import MONEY_TOTAL, total, sum_or_zero
from ordermill.functions.times import hour_start
from ordermill.operators.keys import (
    max_in_latest_version,
    null_safe_semi_join,
    build_id_range_filter,
)
from ordermill.operators.ranking import top_per_group
from ordermill.storage.folder import Folder
from ordermill.storage.scratch import ScratchSpace, materialize
from ordermill.storage.table import Partitioning, Table
from ordermill.streaming.job import MergingJob


class HourlyKpis(MergingJob):
    """Aggregates revenue, item count and exact distinct order count by item creation hour."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        kpi_schema = build_schema(
            sale_hour=TIME,
            revenue=MONEY_TOTAL,
            items_sold=INTEGER,
            total_orders=INTEGER,
        )
        self._hours = Table(
            folder / "hours", kpi_schema, Partitioning.monthly("sale_hour")
        )
        self._counted = Table(
            folder / "counted", build_schema(sale_hour=TIME, order_id=INTEGER)
        )

    def writer(self, items: DataFrame) -> DataStreamWriter:
        return self._merging(items.where(col("created_at").isNotNull()))

    def result(self) -> DataFrame:
        return self._hours.read()

    def _merge(self, batch_df: DataFrame, step: int, scratch: ScratchSpace) -> None:
        kpi_table = self._hours.at_step(step)
        counted_table = self._counted.at_step(step)
        order_totals = scratch.keep(
            batch_df.groupBy(
                hour_start("created_at").alias("sale_hour"), "order_id"
            ).agg(
                total("sale_price").alias("revenue"), F.count("id").alias("items_sold")
            )
        )
        order_keys = order_totals.select("sale_hour", "order_id").dropna()
        existing_keys = counted_table.read().where(
            build_id_range_filter(order_keys.select("order_id"))
        )
        new_keys = order_keys.join(existing_keys, order_keys.columns, "left_anti")
        new_orders = counted_table.append(new_keys).withColumn("total_orders", lit(1))

        affected_hours = order_totals.select("sale_hour").distinct()
        updated_kpis = (
            null_safe_semi_join(kpi_table.read(), affected_hours)
            .unionByName(
                order_totals.withColumn("total_orders", lit(0)),
                allowMissingColumns=True,
            )
            .unionByName(new_orders, allowMissingColumns=True)
            .groupBy("sale_hour")
            .agg(
                total("revenue").alias("revenue"),
                *(F.sum(name).alias(name) for name in ("items_sold", "total_orders")),
            )
        )
        kpi_table.replace(affected_hours, updated_kpis)


class BrandLeaderboard(MergingJob):
    """Ranks each day's top brands by revenue, using each product's latest catalogue upload."""

    def __init__(self, folder: Folder, products: DataFrame, count: int = 10):
        super().__init__(folder)
        self._count = count
        self._brands = materialize(
            products.groupBy(col("id").alias("product_id"))
            .agg(max_in_latest_version("brand").alias("brand"))
            .dropna()
        )
        partitioning = Partitioning.monthly("sale_date")
        revenue_schema = build_schema(
            sale_date=DateType(), brand=TEXT, revenue=MONEY_TOTAL
        )
        leaderboard_schema = build_schema(
            sale_date=DateType(),
            brand_rank=IntegerType(),
            brand=TEXT,
            revenue=MONEY_TOTAL,
        )
        # Store revenue for all brands, since late-arriving items can move any brand into the top N.
        self._revenue = Table(folder / "revenue", revenue_schema, partitioning)
        self._leaderboard = Table(
            folder / "leaderboard", leaderboard_schema, partitioning
        )

    def writer(self, items: DataFrame) -> DataStreamWriter:
        return self._merging(items.where(col("created_at").isNotNull()))

    def result(self) -> DataFrame:
        return self._leaderboard.read()

    def _merge(self, batch_df: DataFrame, step: int, scratch: ScratchSpace) -> None:
        batch_revenue = scratch.keep(
            batch_df.join(self._brands, "product_id")
            .groupBy(to_date("created_at").alias("sale_date"), "brand")
            .agg(sum_or_zero("sale_price").alias("revenue"))
        )
        affected_dates = batch_revenue.select("sale_date").distinct()
        revenue_table = self._revenue.at_step(step)
        grouped = (
            null_safe_semi_join(revenue_table.read(), affected_dates)
            .unionByName(batch_revenue)
            .groupBy("sale_date", "brand")
        )
        revenue_table.replace(
            affected_dates, grouped.agg(total("revenue").alias("revenue"))
        )

        brand_revenue = null_safe_semi_join(
            self._revenue.read_since(step), affected_dates
        )
        order_by = [desc("revenue"), "brand"]
        top_brands = top_per_group(
            brand_revenue, ["sale_date"], order_by, self._count, "brand_rank"
        )
        self._leaderboard.at_step(step).replace(affected_dates, top_brands)
