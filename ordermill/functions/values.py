"""Strict parsing of CSV fields into typed values. Invalid values become null and never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, lit, substring, when
from pyspark.sql.types import DataType

from ordermill.datasets import INTEGER, MONEY, TEXT, TIME

# Accepted formats. A plain cast would also accept padding, exponents and partial dates.
_INTEGER = r"\A-?\d+\z"
_MONEY = r"\A-?\d+(?:\.\d\d?)?\z"
_TIME = (
    r"\A\d{4}-(?:0[1-9]|1[0-2])-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
)


def parse_text(field: Column) -> Column:
    return when(field != "", field)


def parse_integer(field: Column) -> Column:
    return when(field.rlike(_INTEGER), field.try_cast(INTEGER))


def parse_money(field: Column) -> Column:
    return when(field.rlike(_MONEY), field.try_cast(MONEY))


def parse_time(field: Column) -> Column:
    """Parse a timestamp and convert it to UTC. Values without an offset are assumed to be UTC."""
    local_time = field.try_cast(TIME)
    offset = substring(field, -6, 6)
    has_offset = substring(field, -6, 1).isin("+", "-")
    utc_time = when(has_offset, convert_timezone(offset, lit("UTC"), local_time))
    return when(field.rlike(_TIME), utc_time.otherwise(local_time))


_PARSERS = {
    TEXT: parse_text,
    INTEGER: parse_integer,
    MONEY: parse_money,
    TIME: parse_time,
}


def parse_as(field: Column, data_type: DataType) -> Column:
    """Parse a field as one of the four data types used in dataset schemas."""
    return _PARSERS[data_type](field)
