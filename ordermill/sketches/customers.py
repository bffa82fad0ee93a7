"""Approximate distinct customer counts for any period, using daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    year,
)
from pyspark.sql.types import BinaryType, DateType

from ordermill.datasets import INTEGER, ShopTables, build_schema
from ordermill.functions.times import month_start
from ordermill.kpis.sales import order_date, aggregate_sales_by_order
from ordermill.operators.frames import explode_structs, make_struct
from ordermill.storage.folder import Folder
from ordermill.storage.table import Partitioning, Table

# 2**14 registers: at most 16 KB per day, with a standard error of about 0.8%.
_LOG_REGISTERS = 14


class CustomerSketches:
    """A persisted table of daily sketches, merged for longer periods without rescanning orders."""

    def __init__(self, folder: Folder):
        schema = build_schema(
            order_date=DateType(), joined_rows=INTEGER, customers=BinaryType()
        )
        self._table = Table(folder, schema, Partitioning("year", year("order_date")))

    def update(self, shop: ShopTables) -> None:
        """Rebuild the sketches for ``shop``'s order dates, ignoring sales with a null user id."""
        daily_sketches = (
            aggregate_sales_by_order(shop, order=[order_date(), "user_id"])
            .dropna(subset=["order_date", "user_id"])
            .groupBy("order_date")
            .agg(
                F.sum("joined_rows").alias("joined_rows"),
                hll_sketch_agg("user_id", _LOG_REGISTERS).alias("customers"),
            )
        )
        self._table.replace(shop.orders.select(order_date()).distinct(), daily_sketches)

    def estimates(self) -> DataFrame:
        """Return estimated unique customers and exact sales row counts by day, month and overall."""
        day = col("order_date")
        period_starts = {"day": day, "month": month_start(day), "all": None}
        periods = explode_structs(
            make_struct(grain=grain, period_start=period_starts[grain])
            for grain in period_starts
        )
        return (
            self._table.read()
            .select("joined_rows", "customers", periods)
            .groupBy("grain", "period_start")
            .agg(
                F.sum("joined_rows").alias("joined_rows"),
                hll_sketch_estimate(hll_union_agg("customers")).alias(
                    "unique_customers"
                ),
            )
        )
