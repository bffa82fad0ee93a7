"""Split a large backlog of uploads into smaller incremental loads."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill.functions.times import epoch_micros, from_epoch_micros
from ordermill.operators.frames import union_all

DEFAULT_LOADS = 3


def build_upload_period_filters(
    tables: Iterable[DataFrame],
    num_periods: int = DEFAULT_LOADS,
    arrival_time: Column | None = None,
) -> list[Column]:
    """Build filters that split the rows into ``num_periods`` equal-length periods, oldest first.

    Rows with the same ``arrival_time`` (``uploaded_at`` by default) fall in the same period. Rows
    with a null arrival time fall in the first period.
    """
    arrival_time = col("uploaded_at") if arrival_time is None else arrival_time
    timestamps = union_all(table.select(arrival_time.alias("time")) for table in tables)
    time_range = timestamps.agg(
        epoch_micros(F.min("time")), epoch_micros(F.max("time"))
    ).first()
    first, last = (micros or 0 for micros in time_range)
    boundaries = [
        from_epoch_micros(first + (last + 1 - first) * n // num_periods)
        for n in range(num_periods + 1)
    ]
    first_filter, *later_filters = (
        (arrival_time >= start) & (arrival_time < end)
        for start, end in pairwise(boundaries)
    )
    return [arrival_time.isNull() | first_filter, *later_filters]
