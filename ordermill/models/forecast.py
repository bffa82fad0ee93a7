"""Daily revenue forecasts per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
)

from ordermill.functions.money import MONEY_TOTAL
from ordermill.storage.scratch import materialize

# Cap daily revenue at this multiple of the median so that one outlier cannot distort the trend.
_PEAK_FACTOR = 3
# Variance floor, in squared days. Keeps the slope of a one-day history at zero.
_MIN_VARIANCE = 0.1


def forecast_revenue(
    daily: DataFrame, start: date, days: int = 28, half_life_days: float = 120
) -> DataFrame:
    """Forecast revenue for ``days`` days from ``start`` for every category with earlier sales.

    ``daily`` has ``category``, ``order_date`` and ``daily_revenue``. Trend and weekly seasonality
    are fitted shop-wide because small categories are too noisy. A category's forecast is its
    median share of the fitted curve, which is robust to promotions, outages and mistyped prices.
    Every day before ``start`` is used, with a weight that halves every ``half_life_days``.

    ``baseline_revenue`` repeats the last week before ``start`` and ``actual_revenue`` is the
    observed value. Both are for evaluation; no data from ``start`` onwards leaks into the forecast.
    """
    day, revenue = col("day"), col("revenue")
    daily = materialize(daily.withColumn("day", datediff("order_date", lit(start))))
    (first_day,) = daily.agg(least(F.min(day), lit(-7))).first()
    weight = F.pow(2.0, day / half_life_days)
    calendar = (
        daily.where(day < 0)
        .select("category")
        .distinct()
        .withColumn("day", explode(sequence(lit(first_day), lit(days - 1))))
        .join(daily, ["category", "day"], "left")
        .select(
            "category",
            day,
            coalesce("daily_revenue", lit(0)).cast(MONEY_TOTAL).alias("revenue"),
        )
    )
    share = when(day < 0, try_divide(revenue.cast("double"), col("shop_revenue")))
    by_category = Window.partitionBy("category")
    weight_sum = F.sum(when(share.isNotNull(), weight))
    reaches_median = 2 * weight_sum.over(by_category.orderBy(share)) >= weight_sum.over(
        by_category
    )
    forecast = F.min(when(col("past_half"), share)).over(by_category) * col(
        "shop_revenue"
    )
    by_weekday = Window.partitionBy("category", pmod(day, 7))
    last_week_revenue = F.max(when(day.between(-7, -1), revenue)).over(by_weekday)
    return (
        calendar.join(_fit_seasonal_trend(calendar, weight), "day", "left")
        .withColumn("past_half", reaches_median)
        .select(
            "category",
            date_add(lit(start), day).alias("forecast_date"),
            revenue.alias("actual_revenue"),
            last_week_revenue.alias("baseline_revenue"),
            greatest(forecast, lit(0.0)).alias("forecast_revenue"),
        )
        .where(col("forecast_date") >= start)
    )


def _fit_seasonal_trend(calendar: DataFrame, weight: Column) -> DataFrame:
    """Fit shop revenue per ``day`` since the first sale as a linear trend times a weekday factor.

    The windows run over one row per day.
    """
    day, revenue = col("day"), col("past")
    all_days = Window.partitionBy()
    by_weekday = Window.partitionBy(pmod(day, 7))

    def weighted_mean(value: Column) -> Column:
        row_weight = when(revenue.isNotNull(), weight)
        return try_divide(
            F.sum(row_weight * value).over(all_days), F.sum(row_weight).over(all_days)
        )

    t = day.cast("double")
    level = weighted_mean(revenue)
    mean_t = weighted_mean(t)
    variance = greatest(weighted_mean(t * t) - mean_t * mean_t, lit(_MIN_VARIANCE))
    linear_fit = level + (weighted_mean(t * revenue) - mean_t * level) / variance * (
        t - mean_t
    )
    # Clamp the trend so that a short or noisy history cannot extrapolate to extreme values.
    trend = least(greatest(coalesce(linear_fit, level), level / 2), level * 2)
    median_revenue = median(revenue).over(all_days)
    weekday_factor = try_divide(median(revenue).over(by_weekday), median_revenue)
    cap = median_revenue * _PEAK_FACTOR
    return (
        calendar.groupBy(day)
        .agg(F.sum(when(day < 0, col("revenue"))).cast("double").alias("past"))
        .withColumn("opened", F.min(when(revenue != 0, day)).over(all_days))
        .where(day >= col("opened"))
        .withColumn(
            "past", when((median_revenue > 0) & (revenue > cap), cap).otherwise(revenue)
        )
        .select(day, (trend * coalesce(weekday_factor, lit(1.0))).alias("shop_revenue"))
    )
