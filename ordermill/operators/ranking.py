"""Ranks, running totals and exact percentiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from ordermill.storage.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit in every input partition before it shuffles, so even a huge group sends
    only ``count`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= count)


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Sequence[str],
) -> DataFrame:
    """Add ``running_<amount>`` and ``overall_<amount>`` per group, or globally if ungrouped.

    Rows are range-partitioned and summed in parallel. Only the subtotals, one row per shuffle
    partition and group, are combined to compute each range's starting offset.
    ``order_by`` must be unique within a group, and amounts must not be null.
    """
    # Range boundaries come from sampling, so materialize them before anything depends on them.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", struct(*group_by, spark_partition_id().alias("_number"))
        )
    )
    group_window = Window.partitionBy(*(f"_range.{name}" for name in group_by))
    running_window = group_window.orderBy("_range._number")
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            "_range",
            *(
                (F.sum(name).over(running_window) - col(name)).alias(f"_start_{name}")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"overall_{name}")
                for name in amounts
            ),
        )
    )
    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(offsets, "_range").select(
        *df.columns,
        *(
            (col(f"_start_{name}") + F.sum(name).over(partition_window)).alias(
                f"running_{name}"
            )
            for name in amounts
        ),
        *(f"overall_{name}" for name in amounts),
    )


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
) -> DataFrame:
    """Compute ``count``, ``mean`` and each of the nearest-rank ``percentiles`` per group.

    The p-th percentile of n values is the one at position p * n / 100, rounded up. Equal values
    are counted first, and the positions come from a running total of those counts. Each row counts
    once unless ``weight`` names a frequency column.
    """
    histogram = df.groupBy(*group_by, value_column).agg(
        F.sum(weight or lit(1)).alias("rows")
    )
    cumulative = add_running_totals(histogram, group_by, [value_column], ["rows"])
    weighted_sum = F.sum(col(value_column) * col("rows").cast("decimal(18,0)"))

    def percentile(percent: int) -> Column:
        reaches_rank = col("running_rows") * 100 >= col("overall_rows") * percent
        return F.min(when(reaches_rank, col(value_column)))

    return cumulative.groupBy(*group_by).agg(
        F.sum("rows").alias("count"),
        (weighted_sum.cast("double") / F.sum("rows")).alias("mean"),
        *(percentile(percent).alias(name) for name, percent in percentiles.items()),
    )
