"""Exact integer arithmetic. Timestamps use all 64 bits, so these functions avoid casting to double."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod


def floor_div(value: Column, divisor: int) -> Column:
    """Divide ``value`` by a positive ``divisor``, rounding toward negative infinity."""
    quotient = call_function("div", value, lit(divisor))
    return quotient - (value % divisor < 0).cast("long")


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def proportional_bucket_index(value: Column, total: int, num_buckets: int) -> Column:
    """Compute ``floor(num_buckets * value / total)`` for a non-negative value without overflow."""
    scaled = value.cast("decimal(19,0)") * num_buckets
    return call_function("div", scaled, lit(max(total, 1))).cast("int")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
