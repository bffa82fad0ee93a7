"""Daily net revenue and revenue anomaly detection by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    shiftright,
    size,
    sort_array,
    to_date,
    unix_date,
    weekday,
    when,
)

from ordermill.datasets import ShopTables
from ordermill.functions.money import MONEY_TOTAL, sum_or_zero
from ordermill.kpis.sales import RETURNED, order_date, returned, build_sales_fact
from ordermill.operators.frames import explode_structs, make_struct


def daily_category_revenue(shop: ShopTables) -> DataFrame:
    """Compute ``daily_revenue`` per non-null category and order date, treating null prices as 0."""
    return (
        build_sales_fact(shop, order=[order_date()], product=["category"])
        .where(col("category").isNotNull() & col("order_date").isNotNull())
        .groupBy("category", "order_date")
        .agg(sum_or_zero("revenue").alias("daily_revenue"))
    )


def net_revenue(shop: ShopTables) -> DataFrame:
    """Compute daily net revenue per category.

    Sales are booked on the order date and refunds on the return date (the order date if missing).
    """
    return_date = to_date(coalesce("returned_at", "created_at"))
    refund_date = when(col("status") == RETURNED, return_date).alias("refund_date")
    amount = col("revenue")
    is_refund = col("is_refund")
    bookings = explode_structs(
        [
            make_struct(booking_date=col("order_date"), is_refund=False),
            make_struct(booking_date=col("refund_date"), is_refund=True),
        ]
    )
    return (
        build_sales_fact(
            shop, order=[order_date(), returned(), refund_date], product=["category"]
        )
        .select("category", "returned", amount, bookings)
        .where(col("returned") | ~is_refund)
        .groupBy("category", "booking_date")
        .agg(
            sum_or_zero(when(~is_refund, amount)).alias("gross_revenue"),
            sum_or_zero(when(is_refund, amount)).alias("refunds"),
        )
        .withColumn(
            "net_revenue", (col("gross_revenue") - col("refunds")).cast(MONEY_TOTAL)
        )
    )


def detect_anomalies(
    shop: ShopTables, lookback_weeks: int = 8, min_weeks: int = 4, factor: int = 2
) -> DataFrame:
    """Compare daily category revenue with the same-weekday median of the prior ``lookback_weeks``.

    A day is ``low`` or ``high`` if it deviates by a ratio of ``factor`` or more, e.g. after a partial
    or duplicate upload. It is ``unknown`` without ``min_weeks`` of history or a positive baseline.
    """
    revenue = col("daily_revenue")
    history = col("history")
    lookback_window = (
        Window.partitionBy("category", weekday("order_date"))
        .orderBy(unix_date("order_date"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    history_size = size(history)
    middle_sum = (
        history[shiftright(history_size - 1, 1)] + history[shiftright(history_size, 1)]
    )
    median = when(history_size >= min_weeks, middle_sum / 2)
    anomaly_label = (
        when(median.isNull() | (median <= 0), "unknown")
        .when(revenue * factor <= median, "low")
        .when(revenue >= median * factor, "high")
        .otherwise("normal")
    )
    return (
        daily_category_revenue(shop)
        .withColumn("history", sort_array(collect_list(revenue).over(lookback_window)))
        .select(
            "category",
            "order_date",
            revenue,
            median.cast("double").alias("baseline"),
            anomaly_label.alias("verdict"),
        )
    )
