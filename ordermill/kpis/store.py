"""Persisted KPI tables with string keys and full-row upserts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring, when
from pyspark.sql.types import DoubleType, StructField, StructType

from ordermill.datasets import INTEGER, TEXT, build_schema
from ordermill.functions.money import MONEY_TOTAL
from ordermill.kpis.daily import (
    ROUNDED_RATE,
    rounded_return_rate,
    summarize_categories,
    summarize_orders,
)
from ordermill.kpis.sales import Basis, return_rate
from ordermill.storage.folder import Folder
from ordermill.storage.scratch import ScratchSpace
from ordermill.storage.table import Partitioning, Table

log = logging.getLogger(__name__)

_NULL_KEY_PARTITION = "set_aside"


@dataclass(frozen=True)
class KpiLayout:
    """Schema, keys and aggregation of a KPI table. Item attribution uses a rounded return rate."""

    name: str
    keys: tuple[str, str]
    rate_column: str
    columns: StructType
    summarize: Callable[[DataFrame, Callable[[], Column]], DataFrame]

    def schema(self, basis: Basis = Basis.ORDER) -> StructType:
        rate_field = StructField(self.rate_column, ROUNDED_RATE)
        return StructType(
            [
                (
                    rate_field
                    if basis is Basis.ITEM and field.name == rate_field.name
                    else field
                )
                for field in self.columns
            ]
        )

    def rows(self, sales_df: DataFrame, basis: Basis = Basis.ORDER) -> DataFrame:
        """Aggregate daily sales into KPI rows that match the table schema."""
        kpis_df = self.summarize(
            sales_df, rounded_return_rate if basis is Basis.ITEM else return_rate
        )
        return kpis_df.withColumnRenamed("return_rate", self.rate_column).withColumn(
            "order_date", col("order_date").cast("string")
        )


# Keys and schemas of the two published tables.
CATEGORY_KPIS = KpiLayout(
    name="category_kpis",
    keys=("category", "order_date"),
    rate_column="avg_return_rate",
    columns=build_schema(
        category=TEXT,
        order_date=TEXT,
        daily_revenue=MONEY_TOTAL,
        avg_order_value=DoubleType(),
        avg_return_rate=DoubleType(),
    ),
    summarize=summarize_categories,
)
ORDER_KPIS = KpiLayout(
    name="order_kpis",
    keys=("order_date", "summary"),
    rate_column="return_rate",
    columns=build_schema(
        order_date=TEXT,
        summary=TEXT,
        total_orders=INTEGER,
        total_revenue=MONEY_TOTAL,
        total_items_sold=INTEGER,
        return_rate=DoubleType(),
        unique_customers=INTEGER,
    ),
    summarize=summarize_orders,
)
KPI_LAYOUTS = (CATEGORY_KPIS, ORDER_KPIS)


class KpiTable:
    """A keyed table of daily KPIs, partitioned by month.

    Rows with a null key cannot be looked up. They are quarantined in a separate partition as part
    of the same write, so their revenue can be investigated instead of being silently dropped.
    """

    def __init__(self, folder: Folder, keys: tuple[str, str], schema: StructType):
        self.keys = keys
        first_key, second_key = (col(key) for key in keys)
        month = when(
            first_key.isNotNull() & second_key.isNotNull(),
            substring("order_date", 1, 7),
        )
        self.table = Table(
            folder, schema, Partitioning("month", month.otherwise(_NULL_KEY_PARTITION))
        )

    def read(self) -> DataFrame:
        return self.table.read(self.table.partitions() - {_NULL_KEY_PARTITION})

    def set_aside(self) -> DataFrame:
        """Return the rows quarantined for having a null key."""
        return self.table.read({_NULL_KEY_PARTITION})

    def upsert(self, updates_df: DataFrame) -> int:
        """Insert rows with new keys, fully replace matching rows and leave the rest unchanged.

        Return the number of rows in ``updates_df`` that were quarantined for having a null key.
        """
        with ScratchSpace(updates_df.sparkSession) as scratch:
            updates_df = scratch.keep(updates_df)
            self.table.replace(updates_df.select(*self.keys), updates_df)
            null_key_count = updates_df.where(
                self.table.partitioning.value == _NULL_KEY_PARTITION
            ).count()
        if null_key_count:
            log.warning(
                "Set aside %d rows with a null key in %s",
                null_key_count,
                self.table.folder.path,
            )
        return null_key_count

    def replace_dates(self, dates_df: DataFrame, updates_df: DataFrame) -> None:
        """Overwrite all rows for the dates in ``dates_df`` with ``updates_df``.

        ``updates_df`` must be complete for those dates, as any keys it omits are deleted.
        """
        self.table.replace(
            dates_df.select(col("order_date").cast("string")), updates_df
        )
