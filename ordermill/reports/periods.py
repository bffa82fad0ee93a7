"""KPIs over weeks, months, quarters and trailing windows, with exact distinct counts.

Distinct counts are not additive across days, and recounting for every period and level would
replicate each sale dozens of times. Instead, each activity row of an entity (an order or customer)
records the entity's previous activity date. A row is the entity's first occurrence in a period if
that date is null or before the period start, and first-occurrence counts are additive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from ordermill.datasets import ShopTables
from ordermill.functions.money import safe_divide
from ordermill.kpis.sales import (
    order_date,
    aggregate_sales_by_order,
    returned,
    returned_rows,
    revenue,
)
from ordermill.operators.frames import explode_structs, alias_columns, make_struct
from ordermill.operators.sizing import repartition_by_hash

GRAINS = ("week", "month", "quarter")
_GROUP_COLUMNS = ("department", "category")
# Coarsest first, so that the other levels' windows reuse the first level's shuffle.
_ROLLUP_LEVELS = {
    "total": (),
    "department": _GROUP_COLUMNS[:1],
    "category": _GROUP_COLUMNS,
}
_SUM_COLUMNS = ("revenue", "joined_rows", "returned_rows")


def rollup(shop: ShopTables) -> DataFrame:
    """Compute KPIs per week (from Monday), month and quarter by category, department and overall."""
    day = col("order_date")
    activity = _aggregate_daily_activity(shop, _GROUP_COLUMNS).withColumns(
        {
            f"last_in_{level}": _previous_activity_date(group_cols)
            for level, group_cols in _ROLLUP_LEVELS.items()
        }
    )

    def count_first_occurrences(grain: str, level: str) -> Column:
        prev_date = col(f"last_in_{level}")
        return count_if(prev_date.isNull() | (prev_date < trunc(day, grain))).alias(
            f"{grain}_{level}"
        )

    def build_rollup_struct(grain: str, level: str) -> Column:
        return make_struct(
            grain=grain,
            period_start=trunc(day, grain),
            level=level,
            **{
                name: col(name) if name in _ROLLUP_LEVELS[level] else None
                for name in _GROUP_COLUMNS
            },
            newcomers=col(f"{grain}_{level}"),
        )

    groupings = [(grain, level) for grain in GRAINS for level in _ROLLUP_LEVELS]
    return (
        activity.groupBy(day, *_GROUP_COLUMNS, "is_order")
        .agg(
            *_sum_aggregates(),
            *(count_first_occurrences(*grouping) for grouping in groupings),
        )
        # Only the small daily aggregate is replicated for every grain and level.
        .select(
            "is_order",
            *_SUM_COLUMNS,
            explode_structs(build_rollup_struct(*grouping) for grouping in groupings),
        )
        .groupBy("grain", "period_start", "level", *_GROUP_COLUMNS)
        .agg(*_kpi_aggregates())
    )


def rolling(shop: ShopTables, window_days: Sequence[int] = (7, 28)) -> DataFrame:
    """Compute KPIs over trailing calendar-day windows ending on each date with sales, inclusive."""
    day = col("order_date")
    window_size = col("window_days")
    offset = col("offset")
    # A row with no previous activity, or after a long gap, is a first occurrence in every window.
    gap_days = least(datediff(day, _previous_activity_date(())), lit(max(window_days)))
    is_first_in_window = col("days_unseen") + offset >= window_size
    return (
        _aggregate_daily_activity(shop, ())
        .withColumn("days_unseen", gap_days)
        .groupBy(day, "is_order", "days_unseen")
        .agg(*_sum_aggregates(), count("*").alias("sightings"))
        # Each daily row belongs to the windows that end 0, 1, 2, ... days after it.
        .withColumn("window_days", explode(lit(list(window_days))))
        .withColumn("offset", explode(sequence(lit(0), window_size - 1)))
        .withColumn("newcomers", when(is_first_in_window, col("sightings")))
        .groupBy(date_add(day, offset).alias("order_date"), window_size)
        .agg(*_kpi_aggregates(), (F.min(offset) == 0).alias("has_sales"))
        .where(col("has_sales"))
        .drop("has_sales")
    )


def _aggregate_daily_activity(shop: ShopTables, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate sales to one row per entity (order or customer), date and product ``group_cols``.

    Only order rows hold the sums. The result is partitioned by entity, but is first aggregated on
    the full key to spread hot entities across tasks and limit skew.
    """
    orders = aggregate_sales_by_order(
        shop, order=[order_date(), returned(), "user_id"], product=group_cols
    )
    amount = col("revenue")
    rows = col("joined_rows")
    entities = explode_structs(
        [
            make_struct(
                is_order=True, member=col("order_id"), revenue=amount, joined_rows=rows
            ),
            make_struct(
                is_order=False, member=col("user_id"), revenue=None, joined_rows=None
            ),
        ]
    )
    activity = orders.select("order_date", "returned", *group_cols, entities)
    key_cols = ["is_order", "member", "order_date", *group_cols]
    row_count = 2 * shop.order_items.count()
    daily_activity = (
        repartition_by_hash(
            activity.dropna(subset=["order_date", "member"]), row_count, *key_cols
        )
        .groupBy(key_cols)
        .agg(
            revenue().alias("revenue"),
            F.sum("joined_rows").alias("joined_rows"),
            returned_rows().alias("returned_rows"),
        )
    )
    return repartition_by_hash(daily_activity, row_count, "is_order", "member")


def _previous_activity_date(group_cols: Sequence[str]) -> Column:
    """Return the entity's previous activity date within ``group_cols``.

    Window partitions stay small: even a hot entity has at most one row per day and category.
    """
    entity_window = Window.partitionBy("is_order", "member", *group_cols).orderBy(
        "order_date"
    )
    return lag("order_date").over(entity_window)


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _kpi_aggregates() -> list[Column]:
    def sum_first_occurrences(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("newcomers"))), lit(0))

    return alias_columns(
        revenue=revenue(),
        total_orders=sum_first_occurrences(col("is_order")),
        unique_customers=sum_first_occurrences(~col("is_order")),
        return_rate=safe_divide(F.sum("returned_rows"), F.sum("joined_rows")),
    )
