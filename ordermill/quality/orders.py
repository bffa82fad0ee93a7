"""Consistency checks within and between orders and order items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from ordermill.datasets import ORDER_ITEMS, ORDERS, LIFECYCLE_COLUMNS
from ordermill.operators.frames import union_all
from ordermill.operators.keys import max_in_latest_version


def find_item_count_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders with no items, or whose latest declared item count differs from the actual one.

    Items are deduplicated by id; each row with a null id is counted separately.
    """
    declared_count = col("declared_items")
    actual_count = col("found_items")
    declared_by_order = (
        orders.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(max_in_latest_version("num_of_item").alias("declared_items"))
    )
    actual_by_order = items.groupBy("order_id").agg(
        (count_distinct("id") + count_if(col("id").isNull())).alias("found_items")
    )
    mismatch_type = (
        when(actual_count == 0, "no_items")
        .when(declared_count.isNull(), "undeclared")
        .when(actual_count < declared_count, "too_few")
        .when(actual_count > declared_count, "too_many")
    )
    return (
        declared_by_order.join(actual_by_order, "order_id", "left")
        .fillna({"found_items": 0})
        .withColumn("problem", mismatch_type)
        .dropna(subset="problem")
    )


def find_timeline_violations(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return order and item rows with a null creation time or out-of-order lifecycle timestamps."""
    created_column, *later_columns = LIFECYCLE_COLUMNS
    violations = [when(col(created_column).isNull(), created_column)]
    for position, name in enumerate(later_columns, start=2):
        violations.append(
            when(col(name) < greatest(*LIFECYCLE_COLUMNS[:position]), name)
        )
    check_results = union_all(
        df.select(
            lit(dataset.name).alias("dataset"),
            col(dataset.id_column).alias("id"),
            "source_file",
            "uploaded_at",
            concat_ws(",", *violations).alias("faulty_columns"),
        )
        for dataset, df in ((ORDERS, orders), (ORDER_ITEMS, items))
    )
    return check_results.where(col("faulty_columns") != "")
