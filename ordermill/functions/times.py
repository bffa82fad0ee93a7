"""Arithmetic on timezone-naive UTC timestamps.

Several built-ins (``date_trunc``, ``unix_timestamp``, ``timestampdiff``) convert these values using
the session time zone, which shifts them around DST transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, timestamp_add, to_date, trunc

from ordermill.datasets import TIME

SECONDS_PER_DAY = 86_400
_EPOCH = date(1970, 1, 1)


def timestamp_literal(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a timestamp literal."""
    return lit(value.isoformat()).cast(TIME)


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_add("HOUR", hour(timestamp), to_date(timestamp).cast(TIME))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


def exact_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def whole_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Return epoch microseconds, which avoid time zone and calendar conversion in Python."""
    return (exact_seconds(timestamp_literal(_EPOCH), timestamp) * 1_000_000).cast(
        "long"
    )


def from_epoch_micros(micros: Column | int | None) -> Column:
    return timestamp_add(
        "MICROSECOND", lit(micros).cast("long"), timestamp_literal(_EPOCH)
    )
