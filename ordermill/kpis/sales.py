"""Build the sales fact table by joining items to their orders and products.

Rows with null or unmatched join keys are dropped. Inputs are not deduplicated, so an item matching
two order rows and three product rows counts as six joined rows. Only ``enriched_items`` produces
all of those rows. Reports use ``build_sales_fact`` or ``aggregate_sales_by_order``, which count
duplicate parent rows before the join and use the count as a weight to avoid join fan-out from
redelivered parent records.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, when

from ordermill.datasets import ITEM_ORDER_FK, ITEM_PRODUCT_FK, ForeignKey, ShopTables
from ordermill.functions.money import MONEY_TOTAL, safe_divide, total
from ordermill.functions.times import month_start
from ordermill.operators.keys import build_lookup_table

Attributes = Sequence[Column | str]

# A status must match this value exactly to count as a return.
RETURNED = "returned"


class Basis(StrEnum):
    """Whether a sale takes its date, status and customer from the order or the item."""

    ORDER = "order"
    ITEM = "item"


def order_date() -> Column:
    return to_date("created_at").alias("order_date")


def order_month() -> Column:
    return month_start("created_at").alias("order_month")


def returned() -> Column:
    return col("status").eqNullSafe(RETURNED).alias("returned")


def items_with_orders(shop: ShopTables) -> DataFrame:
    """Join items to orders, returning one row per matching pair."""
    items_df = shop.order_items.select(
        col("id").alias("order_item_id"),
        "order_id",
        "product_id",
        "sale_price",
        col("user_id").alias("item_user_id"),
        col("status").alias("item_status"),
        col("created_at").alias("item_created_at"),
    )
    orders_df = shop.orders.select(
        "order_id",
        "user_id",
        col("status").alias("order_status"),
        col("created_at").alias("order_created_at"),
    )
    return items_df.join(orders_df, "order_id").select(
        *items_df.columns, *orders_df.columns[1:]
    )


def enriched_items(shop: ShopTables) -> DataFrame:
    """Join items to orders and products, returning one row per matching combination."""
    items_df = items_with_orders(shop)
    products_df = shop.parents(ITEM_PRODUCT_FK).select(
        "product_id", "category", "brand"
    )
    return items_df.join(products_df, "product_id").select(
        *items_df.columns, "category", "brand"
    )


def count_parent_rows(
    shop: ShopTables, fk: ForeignKey, attributes: Attributes = ()
) -> DataFrame:
    """Count parent rows per non-null id and ``attributes``, as ``<parent>_copies``."""
    parent_df = shop.parents(fk).select(fk.column, *attributes).dropna(subset=fk.column)
    return build_lookup_table(
        parent_df, parent_df.columns, count("*").alias(f"{fk.parent.name}_copies")
    )


def build_sales_fact(
    shop: ShopTables,
    *,
    order: Attributes = (),
    product: Attributes = (),
    item: Attributes = (),
) -> DataFrame:
    """Build the item-level sales fact with the requested order, product and item attributes.

    Besides ``order_id`` and ``product_id``, each row has four additive measures: ``revenue``,
    ``joined_rows``, ``priced_rows`` (non-null price) and ``items_sold`` (non-null item id).
    """
    joined_df = (
        _items(shop, item)
        .join(count_parent_rows(shop, ITEM_ORDER_FK, order), "order_id")
        .join(count_parent_rows(shop, ITEM_PRODUCT_FK, product), "product_id")
    )
    weight = col("orders_copies") * col("products_copies")
    return joined_df.withColumns(_measures(weight)).drop(
        "sale_price", "has_id", "orders_copies", "products_copies"
    )


def aggregate_sales_by_order(
    shop: ShopTables, *, order: Attributes = (), product: Sequence[str] = ()
) -> DataFrame:
    """Sum the sales fact measures per order and ``product`` attributes, then join to orders.

    Use this for reports that count orders or customers: partial aggregation reduces an order with
    millions of items to one row per input partition before the shuffle.
    """
    items_df = _items(shop).join(
        count_parent_rows(shop, ITEM_PRODUCT_FK, product), "product_id"
    )
    count_cols = ("joined_rows", "priced_rows", "items_sold")
    order_totals_df = (
        items_df.withColumns(_measures(col("products_copies")))
        .groupBy("order_id", *product)
        .agg(
            revenue().alias("revenue"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )
    weight = col("orders_copies")
    # The order counts are narrow and unskewed, so a shuffle hash join is cheaper than sort-merge.
    orders_df = count_parent_rows(shop, ITEM_ORDER_FK, order).hint("shuffle_hash")
    return (
        order_totals_df.join(orders_df, "order_id")
        .withColumn("revenue", weighted_amount(col("revenue"), weight))
        .withColumns({name: col(name) * weight for name in count_cols})
        .drop("orders_copies")
    )


def weighted_amount(amount: Column, weight: Column) -> Column:
    """Return ``amount * weight``, skipping the slow multiplication for the common weight of 1."""
    return when(weight == 1, amount.cast(MONEY_TOTAL)).otherwise(
        (amount * weight).cast(MONEY_TOTAL)
    )


def revenue() -> Column:
    """Sum gross revenue, including returns. The result is null if no row has a price."""
    return total("revenue")


def mean_price() -> Column:
    return safe_divide(revenue(), F.sum("priced_rows"))


def returned_rows() -> Column:
    return F.sum(when(col("returned"), col("joined_rows")).otherwise(0))


def return_rate() -> Column:
    """Compute the return rate as a fraction of joined rows, not of orders."""
    return safe_divide(returned_rows(), F.sum("joined_rows"))


def _items(shop: ShopTables, attributes: Attributes = ()) -> DataFrame:
    has_id = col("id").isNotNull().alias("has_id")
    return shop.order_items.select(
        "order_id", "product_id", "sale_price", has_id, *attributes
    )


def _measures(weight: Column) -> dict[str, Column]:
    return {
        "revenue": weighted_amount(col("sale_price"), weight),
        "joined_rows": weight,
        "priced_rows": when(col("sale_price").isNotNull(), weight).otherwise(0),
        "items_sold": when(col("has_id"), weight).otherwise(0),
    }
