"""Exact arithmetic that avoids floating-point precision loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, when


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer divisor, rounding towards negative infinity."""
    divisor = lit(divisor).cast("long")
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return -floor_div(-dividend, divisor)


def average(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half away from zero to two decimals, or 0 unless `count` is positive."""
    quotient = total.cast("decimal(20,0)") / count.cast("decimal(20,0)")
    return when(count > 0, F.round(quotient, 2).cast("double")).otherwise(0.0)
