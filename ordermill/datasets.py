"""Schemas and foreign keys for the products, orders and order items datasets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
TEXT = StringType()
MONEY = DecimalType(18, 2)
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINEAGE_SCHEMA = build_schema(source_file=TEXT, uploaded_at=TIME)


@dataclass(frozen=True)
class Dataset:
    """A source dataset's folder name, table name and required schema."""

    name: str
    table: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def accepted_schema(self) -> StructType:
        """The source columns followed by the lineage columns (source file and upload time)."""
        return StructType(self.schema.fields + LINEAGE_SCHEMA.fields)


# Required columns for each dataset, in their default order. The first column is the id.
PRODUCTS = Dataset(
    name="products",
    table="products",
    schema=build_schema(
        id=INTEGER,
        sku=TEXT,
        cost=MONEY,
        category=TEXT,
        name=TEXT,
        brand=TEXT,
        retail_price=MONEY,
        department=TEXT,
    ),
)
ORDERS = Dataset(
    name="orders",
    table="shop_orders",
    schema=build_schema(
        order_id=INTEGER,
        user_id=INTEGER,
        status=TEXT,
        created_at=TIME,
        returned_at=TIME,
        shipped_at=TIME,
        delivered_at=TIME,
        num_of_item=INTEGER,
    ),
)
ORDER_ITEMS = Dataset(
    name="order_items",
    table="order_items",
    schema=build_schema(
        id=INTEGER,
        order_id=INTEGER,
        user_id=INTEGER,
        product_id=INTEGER,
        status=TEXT,
        created_at=TIME,
        shipped_at=TIME,
        delivered_at=TIME,
        returned_at=TIME,
        sale_price=MONEY,
    ),
)
DATASETS = (PRODUCTS, ORDERS, ORDER_ITEMS)

# Lifecycle timestamps of an order or item, in chronological order.
LIFECYCLE_COLUMNS = ("created_at", "shipped_at", "delivered_at", "returned_at")


@dataclass(frozen=True)
class ForeignKey:
    """An order items column that references the id of a parent dataset."""

    column: str
    parent: Dataset

    def aligned(self, parent_df: DataFrame) -> DataFrame:
        """Rename the parent's id column to match the foreign key column."""
        return parent_df.withColumnRenamed(self.parent.id_column, self.column)


ITEM_ORDER_FK = ForeignKey("order_id", ORDERS)
ITEM_PRODUCT_FK = ForeignKey("product_id", PRODUCTS)
FOREIGN_KEYS = (ITEM_ORDER_FK, ITEM_PRODUCT_FK)


@dataclass(frozen=True)
class ShopTables:
    """Typed, accepted rows of all three datasets. May still contain nulls and duplicates."""

    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    @classmethod
    def build(cls, get_df: Callable[[Dataset], DataFrame]) -> ShopTables:
        return cls(**{dataset.name: get_df(dataset) for dataset in DATASETS})

    def __getitem__(self, dataset: Dataset) -> DataFrame:
        return getattr(self, dataset.name)

    def where(self, condition: Column) -> ShopTables:
        return ShopTables.build(lambda dataset: self[dataset].where(condition))

    def union(self, other: ShopTables) -> ShopTables:
        return ShopTables.build(
            lambda dataset: self[dataset].unionByName(other[dataset])
        )

    def parents(self, foreign_key: ForeignKey) -> DataFrame:
        return foreign_key.aligned(self[foreign_key.parent])
