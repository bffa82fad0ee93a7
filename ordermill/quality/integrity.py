"""Referential integrity checks for items with no matching order or product.

An item with a null foreign key is always an orphan, consistent with the KPI joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, when

from ordermill.datasets import FOREIGN_KEYS, ORDER_ITEMS, ForeignKey, ShopTables
from ordermill.functions.times import SECONDS_PER_DAY, exact_seconds
from ordermill.operators.frames import alias_columns, union_all
from ordermill.operators.keys import build_lookup_table

INVALID_REFERENCES = "invalid_references"


def find_orphan_items(
    items: DataFrame, parents: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Return the item rows with no parent matching ``foreign_key``, including their source file."""
    parent_keys = build_lookup_table(foreign_key.aligned(parents), [foreign_key.column])
    return items.join(parent_keys, foreign_key.column, "left_anti").select(
        "id", "order_id", "product_id", "sale_price", "source_file", "uploaded_at"
    )


def build_integrity_report(
    shop: ShopTables, lookup_tables: ShopTables | None = None
) -> DataFrame:
    """Count orphan item rows per foreign key, omitting keys with no violations.

    Nothing is reported if a dataset is empty, since it has probably not arrived yet.
    ``lookup_tables`` is an optional subset of ``shop`` that must contain every referenced parent.
    """

    def count_orphans(foreign_key: ForeignKey) -> DataFrame:
        item_counts = shop.order_items.groupBy(foreign_key.column).count()
        parent_keys = (
            (lookup_tables or shop)
            .parents(foreign_key)
            .select(foreign_key.column)
            .distinct()
        )
        return item_counts.join(parent_keys, foreign_key.column, "left_anti").select(
            lit(ORDER_ITEMS.name).alias("dataset"),
            lit(INVALID_REFERENCES).alias("status"),
            lit(foreign_key.parent.name).alias("reference"),
            "count",
        )

    return (
        union_all(map(count_orphans, FOREIGN_KEYS))
        .groupBy("dataset", "status", "reference")
        .agg(F.sum("count").alias("invalid_count"))
        .where(shop.orders.exists() & shop.products.exists())
    )


def orphan_wait_times(shop: ShopTables) -> DataFrame:
    """Count item rows by parent dataset, arrival state (present, late or never) and wait in days."""
    wait_seconds = exact_seconds(col("uploaded_at"), col("parent_at"))
    state = (
        when(wait_seconds <= 0, "present")
        .when(wait_seconds > 0, "late")
        .otherwise("never")
    )
    wait_days = (
        when(wait_seconds <= 0, 0)
        .otherwise(ceil(wait_seconds / SECONDS_PER_DAY))
        .cast("int")
    )

    def compute_wait_times(foreign_key: ForeignKey) -> DataFrame:
        item_counts = shop.order_items.groupBy(
            foreign_key.column, "uploaded_at"
        ).count()
        parents = (
            shop.parents(foreign_key)
            .groupBy(foreign_key.column)
            .agg(F.min("uploaded_at").alias("parent_at"))
        )
        return item_counts.join(parents, foreign_key.column, "left").select(
            *alias_columns(
                reference=lit(foreign_key.parent.name), state=state, wait_days=wait_days
            ),
            "count",
        )

    return (
        union_all(map(compute_wait_times, FOREIGN_KEYS))
        .groupBy("reference", "state", "wait_days")
        .agg(F.sum("count").alias("item_rows"))
    )
