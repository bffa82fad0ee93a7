"""Order value and fulfilment time distributions, with exact percentiles."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ordermill.datasets import LIFECYCLE_COLUMNS, ShopTables
from ordermill.functions.times import week_start, whole_seconds
from ordermill.kpis.sales import order_month, aggregate_sales_by_order
from ordermill.operators.frames import explode_structs, make_struct
from ordermill.operators.keys import max_in_latest_version
from ordermill.operators.ranking import exact_percentiles

# One stage for each pair of consecutive timestamps in LIFECYCLE_COLUMNS.
STAGES = ("ship", "deliver", "return")


def compute_value_distribution(shop: ShopTables) -> DataFrame:
    """Compute the monthly mean, median, p90 and p99 of total order value."""
    orders = aggregate_sales_by_order(shop, order=[order_month()])
    percentiles = {f"p{percentile}_value": percentile for percentile in (50, 90, 99)}
    order_values = orders.select("order_month", "revenue").dropna()
    return exact_percentiles(
        order_values, ["order_month"], "revenue", percentiles
    ).withColumnsRenamed({"count": "total_orders", "mean": "mean_value"})


def fulfilment_times(orders: DataFrame) -> DataFrame:
    """Compute weekly duration statistics per stage, using the latest upload of each order.

    Stages with a missing timestamp or a negative duration are excluded.
    """
    latest_orders = (
        orders.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(*(max_in_latest_version(name).alias(name) for name in LIFECYCLE_COLUMNS))
    )
    stages = explode_structs(
        make_struct(stage=stage, seconds=when(start <= end, whole_seconds(start, end)))
        for stage, (start, end) in zip(
            STAGES, pairwise(map(col, LIFECYCLE_COLUMNS)), strict=True
        )
    )
    durations = latest_orders.select(
        week_start("created_at").alias("order_week"), stages
    ).dropna()
    percentiles = {f"p{percentile}_seconds": percentile for percentile in (50, 95)}
    weekly_stats = exact_percentiles(
        durations, ["order_week", "stage"], "seconds", percentiles
    )
    return weekly_stats.withColumnsRenamed(
        {"count": "order_count", "mean": "mean_seconds"}
    )
