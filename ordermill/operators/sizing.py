"""Repartitioning helpers that size tasks by row count.

Adaptive execution sizes tasks by compressed bytes. Rows that compress well or fan out later then
take tens of times that size in a task's sorts and hash tables.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROWS_PER_TASK_KEY = "spark.ordermill.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_CORE = 10_000
# Above this many partitions, Spark's shuffle writers buffer their output in memory by default.
_UNBUFFERED_PARTITIONS = 200


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Tasks for so many rows. Only ``spark.sql.shuffle.partitions`` or the cores allow over 200."""
    target_tasks = ceil(
        row_count / int(spark.conf.get(_ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))
    )
    max_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _UNBUFFERED_PARTITIONS
    )
    usable_cores = min(
        spark.sparkContext.defaultParallelism, ceil(row_count / _MIN_ROWS_PER_CORE)
    )
    return max(min(target_tasks, max_tasks), usable_cores, 1)


def repartition_by_hash(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Hash-partition about ``row_count`` rows for groupings and windows that include ``keys``."""
    return df.repartition(estimate_task_count(df.sparkSession, row_count), *keys)


def repartition_by_range(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Range-partition about ``row_count`` rows evenly by ``keys``. Hot keys span partitions."""
    num_partitions = estimate_task_count(df.sparkSession, row_count)
    return df.repartitionByRange(num_partitions, *keys, F.hash(*df.columns))
