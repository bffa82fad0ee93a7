"""Market basket analysis. A basket is the set of distinct products in an order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size

from ordermill.operators.cooccurrence import (
    find_frequent_itemsets,
    count_baskets_per_item,
    find_top_cooccurring_items,
)
from ordermill.storage.scratch import ScratchSpace


def find_bought_together(
    items: DataFrame, top_n: int = 5, min_orders: int = 2
) -> DataFrame:
    """Return the ``top_n`` most frequently co-occurring products for each product.

    ``confidence`` is the share of the product's orders that also contain the partner product.
    ``lift`` is the confidence divided by the partner's share of all orders.
    """
    scratch = ScratchSpace(items.sparkSession)
    basket_items, total_orders = _build_baskets(items, scratch)
    basket_counts = count_baskets_per_item(basket_items)
    confidence = col("baskets") / col("item_baskets")
    return (
        find_top_cooccurring_items(basket_items, top_n, min_orders, scratch)
        .join(basket_counts.toDF("item", "item_baskets"), "item")
        .join(basket_counts.toDF("partner", "partner_baskets"), "partner")
        .select(
            col("item").alias("product_id"),
            col("rank").alias("partner_rank"),
            col("partner").alias("partner_id"),
            col("baskets").alias("pair_orders"),
            confidence.alias("confidence"),
            (confidence * total_orders / col("partner_baskets")).alias("lift"),
        )
    )


def find_bundle_candidates(
    items: DataFrame,
    max_size: int = 5,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 5000),
) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` products that meet ``min_orders`` and ``min_support``."""
    scratch = ScratchSpace(items.sparkSession)
    basket_items, total_orders = _build_baskets(items, scratch)
    min_support_count = max(min_orders, math.ceil(total_orders * min_support))
    return find_frequent_itemsets(
        basket_items, min_support_count, max_size, scratch
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        (col("baskets") / total_orders).alias("support"),
    )


def _build_baskets(items: DataFrame, scratch: ScratchSpace) -> tuple[DataFrame, int]:
    """Return the distinct non-null (basket, item) pairs and the number of baskets."""
    basket_items = items.select("order_id", "product_id").toDF("basket", "item")
    basket_items = scratch.keep(basket_items.dropna().distinct())
    return basket_items, basket_items.select("basket").distinct().count()
