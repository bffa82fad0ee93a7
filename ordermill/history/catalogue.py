"""Product catalogue history (SCD Type 2) and point-in-time sales margins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    row_number,
    sequence,
    struct,
)

from ordermill.datasets import ITEM_PRODUCT_FK
from ordermill.functions.money import total
from ordermill.functions.times import epoch_micros, month_start
from ordermill.storage.scratch import materialize

TRACKED_COLUMNS = ("category", "brand", "cost", "retail_price")


def build_product_versions(
    products: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with a new product version whenever ``tracked_columns`` change.

    Conflicting rows with the same id and upload time resolve to the maximum struct of tracked
    values. ``valid_to`` is exclusive, and null for the current version. Each window partition has
    at most one row per upload time.
    """
    uploads = (
        products.dropna(subset="id")
        .groupBy("id", "uploaded_at")
        .agg(F.max(struct(*tracked_columns)).alias("state"))
    )
    version_window = Window.partitionBy("id").orderBy("uploaded_at")
    return (
        uploads.withColumn(
            "unchanged", col("state").eqNullSafe(lag("state").over(version_window))
        )
        .where(~col("unchanged"))
        .select(
            "id",
            row_number().over(version_window).alias("version_no"),
            "state.*",
            col("uploaded_at").alias("valid_from"),
            lead("uploaded_at").over(version_window).alias("valid_to"),
        )
    )


def category_margins(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly revenue and margin by category, using the category and cost as of each sale.

    Items sold before their product's first upload use its first version. To bin the range join,
    each product's history is split into as many equal-width periods as it has versions, and the
    join key is product and period. Each item is therefore compared with two versions on average,
    regardless of how many its product has.
    """
    sold_at = col("created_at")
    versions = ITEM_PRODUCT_FK.aligned(
        build_product_versions(products, ["category", "cost"])
    )
    start_micros = epoch_micros(col("valid_from"))
    product_window = Window.partitionBy("product_id")
    period_aggs = {
        "first": F.min(start_micros),
        "last": F.max(start_micros),
        "periods": count("*"),
    }
    versions = materialize(
        versions.withColumns(
            {name: agg.over(product_window) for name, agg in period_aggs.items()}
        )
    )
    history_bounds = versions.where(col("version_no") == 1).select(
        "product_id", *period_aggs
    )

    def get_period_index(timestamp: Column) -> Column:
        first, last = col("first"), col("last")
        fraction = (greatest(least(epoch_micros(timestamp), last), first) - first) / (
            last - first + 1
        )
        return floor(fraction * col("periods"))

    spanned_periods = explode(
        sequence(get_period_index(col("valid_from")), get_period_index(col("valid_to")))
    )
    has_started = (col("version_no") == 1) | (col("valid_from") <= sold_at)
    not_expired = col("valid_to").isNull() | (sold_at < col("valid_to"))
    return (
        items.where(sold_at.isNotNull())
        .join(history_bounds, "product_id")
        .withColumn("period", get_period_index(sold_at))
        .join(versions.withColumn("period", spanned_periods), ["product_id", "period"])
        .where(has_started & not_expired)
        .groupBy(month_start(sold_at).alias("sale_month"), "category")
        .agg(
            count("*").alias("item_rows"),
            total("sale_price").alias("revenue"),
            total(col("sale_price") - col("cost")).alias("margin"),
        )
    )
