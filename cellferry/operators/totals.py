"""Row, cell and byte totals. Both steps use map-side partial aggregation, so hot rows cause no skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cellferry.functions.cells import cell_size
from cellferry.functions.numbers import sum_or_zero


def with_cell_sizes(cells: DataFrame) -> DataFrame:
    """Add each cell's size as ``bytes`` and drop ``cell_value`` so that values are never shuffled."""
    return cells.withColumn("bytes", cell_size()).drop("cell_value")


def compute_row_totals(sized_cells: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``cells`` and sum ``bytes``, grouped by row key and ``group_cols``."""
    return sized_cells.groupBy("row_key", *group_cols).agg(
        count("*").alias("cells"), F.sum("bytes").alias("bytes")
    )


def volume_aggregates() -> list[Column]:
    """Return aggregates that roll up :func:`compute_row_totals` into ``put_rows``, ``cells`` and ``bytes``."""
    return [
        count("row_key").alias("put_rows"),
        sum_or_zero("cells").alias("cells"),
        sum_or_zero("bytes").alias("bytes"),
    ]


def key_range_aggregates() -> list[Column]:
    """Return aggregates for the minimum and maximum row key, as ``first_key`` and ``last_key``."""
    return [F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key")]


def aggregate_with_empty_groups(
    df: DataFrame, groups: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate by the columns of ``groups``, including groups that have no rows in ``df``.

    Each group is padded with one row of nulls, so the aggregates must ignore nulls.
    """
    padded_df = df.unionByName(groups, allowMissingColumns=True)
    return padded_df.groupBy(*groups.columns).agg(*aggregates)
