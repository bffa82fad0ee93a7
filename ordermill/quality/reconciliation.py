"""Reconciliation of KPIs against uploaded data and across attribution bases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from ordermill.datasets import ITEM_ORDER_FK, ITEM_PRODUCT_FK, ShopTables
from ordermill.functions.money import sum_or_zero
from ordermill.kpis.sales import (
    Basis,
    order_date,
    count_parent_rows,
    returned,
    returned_rows,
    revenue,
    build_sales_fact,
    weighted_amount,
)
from ordermill.operators.frames import explode_structs, alias_columns


def revenue_bridge(shop: ShopTables) -> DataFrame:
    """Reconcile uploaded revenue with KPI revenue for each item batch.

    The joins drop orphan items and count items with duplicate parent rows more than once.
    """
    price = col("sale_price")
    order_rows = col("orders_copies")
    product_rows = col("products_copies")
    fanout = order_rows * product_rows
    return (
        shop.order_items.join(
            count_parent_rows(shop, ITEM_ORDER_FK), "order_id", "left"
        )
        .join(count_parent_rows(shop, ITEM_PRODUCT_FK), "product_id", "left")
        .groupBy("uploaded_at")
        .agg(
            *alias_columns(
                uploaded_revenue=sum_or_zero(price),
                lost_no_order=sum_or_zero(when(order_rows.isNull(), price)),
                lost_no_product=sum_or_zero(
                    when((order_rows > 0) & product_rows.isNull(), price)
                ),
                added_by_repeats=sum_or_zero(
                    when(fanout > 1, weighted_amount(price, fanout - 1))
                ),
                kpi_revenue=sum_or_zero(weighted_amount(price, fanout)),
            )
        )
    )


def reconcile_bases(shop: ShopTables) -> DataFrame:
    """Compare daily revenue, returns and customers on the order and item attribution bases."""
    fact = build_sales_fact(
        shop,
        order=[_attribution_struct(Basis.ORDER)],
        item=[_attribution_struct(Basis.ITEM)],
    )
    daily_kpis = (
        fact.select(
            "revenue",
            "joined_rows",
            explode_structs(col(basis.value) for basis in Basis),
        )
        .groupBy(col("order_date").alias("kpi_date"), "basis", "user_id")
        .agg(revenue().alias("revenue"), returned_rows().alias("returns"))
        .groupBy("kpi_date")
        .pivot("basis", [basis.value for basis in Basis])
        .agg(
            *alias_columns(
                revenue=revenue(), returns=F.sum("returns"), customers=count("user_id")
            )
        )
        .fillna(0)
    )
    columns, differs = [], lit(False)
    for measure in ("revenue", "returns", "customers"):
        by_order = col(f"order_{measure}")
        by_item = col(f"item_{measure}")
        columns += [by_order, by_item]
        differs |= by_order != by_item
    return daily_kpis.select("kpi_date", *columns, differs.alias("differs"))


def _attribution_struct(basis: Basis) -> Column:
    """Build a struct of a sale's attribution columns for ``basis``.

    Each fact row includes both structs, so one join serves both bases.
    """
    label = lit(basis.value).alias("basis")
    return struct(label, order_date(), returned(), "user_id").alias(basis.value)
