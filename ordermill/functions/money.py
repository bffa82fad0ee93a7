"""Exact sums and division for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, signum, try_divide, try_mod, when
from pyspark.sql.types import DecimalType

MONEY_TOTAL = DecimalType(28, 2)


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are none."""
    return coalesce(total(amount), lit(0).cast(MONEY_TOTAL))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(amount: Column, count: Column, result_type: DecimalType) -> Column:
    """Return ``amount / count`` rounded once to the scale of ``result_type``, half away from zero.

    Floating-point and decimal division already round their result, which can create or remove a
    tie. To avoid double rounding, the direction is taken from the integer division remainder.
    """
    scale_factor = 10**result_type.scale
    scaled = (amount.cast(MONEY_TOTAL) * scale_factor).cast("decimal(32,0)")
    remainder = try_mod(scaled, count)
    carry = when(F.abs(remainder) * 2 >= count, signum(scaled).cast("int")).otherwise(0)
    rounded_quotient = (
        try_divide(scaled - remainder, count).cast("decimal(30,0)") + carry
    )
    return (rounded_quotient / scale_factor).cast(result_type)
