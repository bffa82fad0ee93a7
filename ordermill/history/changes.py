"""Find the order dates affected by uploads and track KPI restatements over time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from ordermill.datasets import (
    ITEM_ORDER_FK,
    ITEM_PRODUCT_FK,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    ShopTables,
)
from ordermill.functions.money import MONEY_TOTAL, safe_divide, sum_or_zero
from ordermill.history.zones import Archive
from ordermill.kpis.sales import Basis, order_date, count_parent_rows, weighted_amount
from ordermill.operators.frames import union_all
from ordermill.operators.keys import get_latest_rows, build_lookup_table
from ordermill.session import run_concurrently
from ordermill.storage.scratch import ScratchSpace, materialize


def find_affected_dates(
    incoming: ShopTables,
    archive: Archive,
    basis: Basis,
    version_column: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the dates, including null, whose KPIs may change when ``incoming`` is archived.

    Superseded rows are included, so a correction affects both its old and its new date.
    """
    order_ids = incoming.orders.select("order_id")
    changed_product_ids = scratch.keep(
        _find_changed_products(
            incoming.products, archive.all_rows(PRODUCTS), version_column
        )
    )
    lookup_keys = [incoming.order_items.select("id"), changed_product_ids]
    if basis is Basis.ITEM:
        lookup_keys.append(order_ids)
    lookups = (partial(archive.rows_with, ORDER_ITEMS, ids) for ids in lookup_keys)
    affected_rows = union_all(
        [incoming.order_items, *run_concurrently(order_ids.sparkSession, lookups)]
    )
    if basis is Basis.ORDER:
        order_ids = scratch.keep(order_ids.union(affected_rows.select("order_id")))
        affected_rows = incoming.orders.unionByName(
            archive.rows_with(ORDERS, order_ids)
        )
    return scratch.keep(affected_rows.select("order_date").distinct())


def _find_changed_products(
    incoming: DataFrame, archived: DataFrame, version_column: str
) -> DataFrame:
    """Return product ids whose categories or row counts change. No other attribute affects KPIs."""
    before = get_latest_rows(
        archived.join(build_lookup_table(incoming, ["id"]), "id", "left_semi"),
        "id",
        version_column,
    )
    after = get_latest_rows(before.unionByName(incoming), "id", version_column)
    signed_rows = after.withColumn("sign", lit(1)).unionByName(
        before.withColumn("sign", lit(-1))
    )
    count_deltas = signed_rows.groupBy("id", "category").agg(
        F.sum("sign").alias("balance")
    )
    return count_deltas.where(col("balance") != 0).select(col("id").alias("product_id"))


def find_affected_dates_by_batch(shop: ShopTables) -> DataFrame:
    """Count the affected orders for each historical upload time and order date.

    This is ``find_affected_dates`` for all batches at once, each using only the rows available at
    its upload time. It shows how much an incremental refresh has to recompute.

    Uploads of each order's most frequently uploaded product are joined to pre-aggregated order
    counts. This avoids join fan-out when a bestseller is re-uploaded every night.
    """
    batch_time = col("uploaded_at")
    product_uploads = build_lookup_table(
        shop.parents(ITEM_PRODUCT_FK), ["product_id", "uploaded_at"]
    )
    product_links = materialize(_build_order_links(shop.order_items, "product_id"))
    top_product_links = materialize(
        _select_most_uploaded_product(product_links, product_uploads)
    )
    order_dates = build_lookup_table(
        shop.orders.select("order_id", order_date(), batch_time).dropna(),
        ["order_id", "order_date"],
        F.min(batch_time).alias("dated_at"),
    )
    top_product_counts = (
        top_product_links.join(order_dates, "order_id")
        .groupBy(
            "product_id", "order_date", greatest("linked_at", "dated_at").alias("since")
        )
        .agg(count("*").alias("orders"))
        .join(product_uploads, "product_id")
    )

    item_uploads = build_lookup_table(shop.order_items, ["id", "uploaded_at"])
    other_product_links = product_links.join(
        top_product_links, ["order_id", "product_id"], "left_anti"
    )
    affected_orders = union_all(
        [
            shop.orders.select("order_id", batch_time),
            shop.order_items.where(col("id").isNull()).select("order_id", batch_time),
            _find_affected_orders(
                _build_order_links(shop.order_items, "id"), item_uploads, "id"
            ),
            _find_affected_orders(other_product_links, product_uploads, "product_id"),
        ]
    )
    remaining_orders = (
        build_lookup_table(affected_orders, affected_orders.columns)
        .join(top_product_links, "order_id", "left")
        .join(order_dates, "order_id")
        .withColumn(
            "product_id", when(col("linked_at") <= batch_time, col("product_id"))
        )
        .join(product_uploads, ["product_id", "uploaded_at"], "left_anti")
        .select(
            batch_time,
            "order_date",
            col("dated_at").alias("since"),
            lit(1).alias("orders"),
        )
    )
    return (
        remaining_orders.union(top_product_counts.select(remaining_orders.columns))
        .where(col("since") <= batch_time)
        .groupBy(batch_time, "order_date")
        .agg(F.sum("orders").alias("touched_orders"))
    )


def _build_order_links(items: DataFrame, key: str) -> DataFrame:
    """Return the earliest upload time for each (``key``, ``order_id``) pair."""
    return build_lookup_table(
        items, [key, "order_id"], F.min("uploaded_at").alias("linked_at")
    )


def _select_most_uploaded_product(
    product_links: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Select each order's link to its most frequently uploaded product."""
    upload_counts = build_lookup_table(
        uploads, ["product_id"], count("*").alias("uploads")
    )
    return (
        product_links.join(upload_counts, "product_id")
        .groupBy("order_id")
        .agg(F.max(struct("uploads", "product_id", "linked_at")).alias("link"))
        .select("order_id", "link.product_id", "link.linked_at")
    )


def _find_affected_orders(
    links: DataFrame, uploads: DataFrame, join_key: str
) -> DataFrame:
    known_links = links.join(uploads, join_key).where(
        col("linked_at") <= col("uploaded_at")
    )
    return known_links.select("order_id", "uploaded_at")


def compute_restatements(shop: ShopTables) -> DataFrame:
    """Compute each date's cumulative revenue and order count after every contributing upload.

    A sale is counted once its item, order and product rows have all arrived.
    ``share_of_final`` shows how quickly a date's revenue converges to its final value.
    """
    uploaded_at = col("uploaded_at")
    orders = count_parent_rows(
        shop, ITEM_ORDER_FK, [order_date(), uploaded_at.alias("order_at")]
    )
    sales = materialize(
        shop.order_items.join(orders.dropna(subset="order_date"), "order_id").select(
            "order_date",
            "order_id",
            "product_id",
            greatest(uploaded_at, "order_at").alias("known_at"),
            weighted_amount(col("sale_price"), col("orders_copies")).alias("revenue"),
        )
    )
    products = shop.parents(ITEM_PRODUCT_FK)
    first_uploads = build_lookup_table(
        products, ["product_id"], F.min(uploaded_at).alias("first")
    )
    new_orders = (
        sales.join(first_uploads, "product_id")
        .groupBy("order_date", "order_id")
        .agg(F.min(greatest("known_at", "first")).alias("known_at"))
    )
    deltas = (
        _compute_revenue_deltas(sales, products)
        .unionByName(new_orders, allowMissingColumns=True)
        .groupBy("order_date", "known_at")
        .agg(
            sum_or_zero("revenue").alias("added_revenue"),
            count("order_id").alias("orders"),
        )
    )
    # These windows run over aggregates, so each partition has at most one row per upload time.
    date_window = Window.partitionBy("order_date")
    cumulative_window = date_window.orderBy("known_at")
    cumulative_revenue = (
        F.sum("added_revenue").over(cumulative_window).cast(MONEY_TOTAL)
    )
    return deltas.select(
        "order_date",
        "known_at",
        "added_revenue",
        cumulative_revenue.alias("revenue_so_far"),
        F.sum("orders").over(cumulative_window).alias("orders_so_far"),
        safe_divide(cumulative_revenue, F.sum("added_revenue").over(date_window)).alias(
            "share_of_final"
        ),
    )


def _compute_revenue_deltas(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the revenue added by newly joined rows per date, product and upload time.

    New sales count once per product row available at that time, and new product rows count once
    per earlier sale. Both use running totals, which avoids joining each item to every upload of
    its product.
    """
    key_columns = ["order_date", "product_id"]
    sales_totals = sales.groupBy(*key_columns, "known_at").agg(
        sum_or_zero("revenue").alias("revenue")
    )
    upload_counts = products.groupBy(
        "product_id", col("uploaded_at").alias("known_at")
    ).count()
    timeline = (
        sales_totals.select(key_columns)
        .distinct()
        .join(upload_counts, "product_id")
        .join(sales_totals, [*key_columns, "known_at"], "full")
    )
    cumulative_window = Window.partitionBy(key_columns).orderBy("known_at")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    sales_delta = weighted_amount(
        col("revenue"), F.sum("count").over(cumulative_window)
    )
    upload_delta = weighted_amount(
        F.sum("revenue").over(preceding_window).cast(MONEY_TOTAL), col("count")
    )
    deltas = timeline.withColumn(
        "added", array_compact(array(sales_delta, upload_delta))
    )
    return deltas.select("order_date", "known_at", explode("added").alias("revenue"))
