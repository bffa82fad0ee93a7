"""Price quantiles and best sellers, each computed from a compact single-pass summary."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

from ordermill.datasets import ShopTables
from ordermill.kpis.sales import order_month, build_sales_fact
from ordermill.operators.frames import explode_structs, make_struct
from ordermill.operators.ranking import exact_percentiles

# Pre-merge per-partition sketches into this many groups to avoid merging them all in one task.
_MERGE_GROUPS = 256


def compute_price_quantiles(
    shop: ShopTables, percentiles: Sequence[int] = (50, 75, 95)
) -> DataFrame:
    """Compute the given sale price ``percentiles`` per month and category.

    Uses a histogram of sales per price. A shop has few distinct prices, so this is as compact as
    a quantile sketch. Unlike a sketch, it has no rank error and supports weighted rows.
    """
    group_cols = ["order_month", "category"]
    price = col("sale_price").alias("price")
    sales = build_sales_fact(
        shop, order=[order_month()], product=["category"], item=[price]
    )
    columns = {f"p{percentile}": percentile for percentile in percentiles}
    quantiles = exact_percentiles(
        sales.dropna(subset=["order_month", "price"]),
        group_cols,
        "price",
        columns,
        weight="joined_rows",
    )
    unpivot_expr = explode_structs(
        make_struct(percent=percentile, price_count=col("count"), price=col(name))
        for name, percentile in columns.items()
    )
    return quantiles.select(*group_cols, unpivot_expr)


def estimate_best_sellers(
    items: DataFrame, min_share: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Return products with at least ``min_share`` of all item rows, with estimated row counts.

    The estimation error is at most ``max_error`` times the total row count, regardless of row
    order. Products up to ``2 * max_error`` below ``min_share`` may also be returned.
    """
    threshold = min_share - max_error
    # A frequent-items sketch tracking n items has an error below 3.5 / n of the total row count.
    max_tracked = math.ceil(4 / max_error)
    k = math.ceil(1 / (threshold - max_error))
    sketch = call_function("approx_top_k_accumulate", "product_id", lit(max_tracked))
    merged_sketch = call_function("approx_top_k_combine", "summary", lit(max_tracked))
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(k))
    return (
        items.where(col("product_id").isNotNull())
        .select(
            "product_id", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(sketch.alias("summary"), count("*").alias("rows"))
        # Group by a constant: a global aggregation fails on tasks with no sketches to combine.
        .groupBy(lit("all"))
        .agg(top_k.alias("leaders"), F.sum("rows").alias("total_rows"))
        .select(inline("leaders").alias("product_id", "estimated_rows"), "total_rows")
        .where(col("estimated_rows") >= col("total_rows") * threshold)
    )
