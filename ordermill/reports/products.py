"""Brand and product rankings by revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from ordermill.datasets import ITEM_ORDER_FK, ITEM_PRODUCT_FK, ShopTables
from ordermill.functions.money import MONEY_TOTAL, safe_divide, sum_or_zero
from ordermill.kpis.sales import (
    order_month,
    count_parent_rows,
    build_sales_fact,
    weighted_amount,
)
from ordermill.operators.ranking import add_running_totals, top_per_group
from ordermill.storage.scratch import materialize


def get_top_brands(shop: ShopTables, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` brands by revenue per month and category.

    Unbranded sales are included in the total used for ``revenue_share``.
    """
    group_cols = ["order_month", "category"]
    brand_revenue = materialize(
        build_sales_fact(shop, order=[order_month()], product=["category", "brand"])
        .dropna(subset=group_cols)
        .groupBy(*group_cols, "brand")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )
    totals = brand_revenue.groupBy(group_cols).agg(F.sum("revenue").alias("whole"))
    top_brands = top_per_group(
        brand_revenue.dropna(),
        group_cols,
        [desc("revenue"), "brand"],
        top_n,
        "brand_rank",
    )
    share = safe_divide(col("revenue"), col("whole")).alias("revenue_share")
    return top_brands.join(totals, group_cols).select(
        *group_cols, "brand_rank", "brand", "revenue", share
    )


def compute_revenue_pareto(shop: ShopTables) -> DataFrame:
    """Rank all sold products by revenue, with cumulative revenue and its share of the total."""
    product_revenue = (
        shop.order_items.join(count_parent_rows(shop, ITEM_ORDER_FK), "order_id")
        .groupBy("product_id")
        .agg(
            sum_or_zero(weighted_amount(col("sale_price"), col("orders_copies"))).alias(
                "revenue"
            )
        )
        .join(count_parent_rows(shop, ITEM_PRODUCT_FK), "product_id")
        .select(
            "product_id",
            weighted_amount(col("revenue"), col("products_copies")).alias("revenue"),
            lit(1).alias("products"),
        )
    )
    sort_cols = [desc("revenue"), "product_id"]
    return add_running_totals(
        product_revenue, [], sort_cols, ["products", "revenue"]
    ).select(
        "product_id",
        col("running_products").alias("product_rank"),
        "revenue",
        col("running_revenue").cast(MONEY_TOTAL).alias("cumulative_revenue"),
        safe_divide(col("running_revenue"), col("overall_revenue")).alias(
            "cumulative_share"
        ),
    )
