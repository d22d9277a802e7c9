"""Per-key min and max aggregations that can be joined back to their input despite key skew.

Spark only splits a skewed join if both sides come directly from a shuffle, which a plain aggregation
does not. These helpers extract the key from the aggregated struct, forcing a reshuffle of the small result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def min_per_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Return the ``key`` and ``order_by`` columns of each key's first row in ascending order, nulls first."""
    return (
        df.groupBy(key)
        .agg(F.min(struct(key, *order_by)).alias("extreme"))
        .select("extreme.*")
    )


def max_per_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Return the ``key`` and ``order_by`` columns of each key's last row in ascending order."""
    return (
        df.groupBy(key)
        .agg(F.max(struct(key, *order_by)).alias("extreme"))
        .select("extreme.*")
    )
