"""Readiness checks that report which of the three datasets required for KPIs are missing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count_if, lit, when

from ordermill.datasets import (
    DATASETS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Dataset,
    ShopTables,
)
from ordermill.operators.frames import union_all

_ROW_COUNT_COLUMNS = {
    PRODUCTS.name: "product_rows",
    ORDERS.name: "order_rows",
    ORDER_ITEMS.name: "item_rows",
}


def format_missing_datasets(is_present: Callable[[Dataset], Column]) -> Column:
    """Return the comma-separated names of datasets for which ``is_present`` is false or null."""
    return concat_ws(
        ",",
        *(
            when(is_present(dataset), None).otherwise(dataset.name)
            for dataset in DATASETS
        ),
    )


def check_batch_readiness(shop: ShopTables) -> DataFrame:
    """Count rows per dataset in each upload batch and mark batches with all datasets as ready."""
    uploaded_rows = union_all(
        shop[dataset].select("uploaded_at", lit(dataset.name).alias("dataset"))
        for dataset in DATASETS
    )
    counts = uploaded_rows.groupBy("uploaded_at").agg(
        *(
            count_if(col("dataset") == name).alias(column)
            for name, column in _ROW_COUNT_COLUMNS.items()
        )
    )
    missing = format_missing_datasets(
        lambda dataset: col(_ROW_COUNT_COLUMNS[dataset.name]) > 0
    )
    return counts.withColumns({"missing_datasets": missing, "ready": missing == ""})
