"""Split a copy into tasks by region, or into key or time ranges balanced by byte size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, row_number, when

from cellferry.functions.numbers import proportional_bucket_index, sum_or_zero
from cellferry.operators.ordered import Lanes, total
from cellferry.operators.ranges import (
    BOUNDS,
    RangeLookup,
    clip_ranges,
    split_ranges,
    sum_by_range,
)
from cellferry.operators.search import SortedList
from cellferry.operators.totals import (
    compute_row_totals,
    volume_aggregates,
    with_cell_sizes,
)
from cellferry.operators.visibility import get_current_cells, live_cells, standing_cells
from cellferry.sources.files import materialize, stored_result


def plan_region_tasks(
    regions: DataFrame, start_row: bytes = b"", stop_row: bytes = b""
) -> DataFrame:
    """Return one task per region overlapping the row range, clipped to it and numbered per table."""
    table_window = Window.partitionBy("table_name").orderBy("start_key", "region_id")
    clipped_regions = clip_ranges(regions, start_row, stop_row)
    return clipped_regions.withColumn("task_no", row_number().over(table_window) - 1)


def assign_rows(cells: DataFrame, regions: DataFrame, split_count: int) -> DataFrame:
    """Return each row key with its ``stored_cells`` count, region and split (``piece``)."""
    split_lookup = RangeLookup(
        split_ranges(regions.select("region_id", *BOUNDS), split_count)
    )
    return split_lookup.label(
        cells.groupBy("row_key").agg(F.count("*").alias("stored_cells"))
    )


def compute_live_row_sizes(cells: DataFrame) -> DataFrame:
    """Sum the ``bytes`` of live cells per row key, omitting rows with no live cells."""
    return compute_row_totals(live_cells(with_cell_sizes(cells))).drop("cells")


def with_bytes_before(
    materialized_sizes: DataFrame, key_column: str
) -> tuple[DataFrame, int]:
    """Add ``bytes_before``, the cumulative ``bytes`` of all smaller keys. Also return the total bytes."""
    total_bytes = materialized_sizes.agg(sum_or_zero("bytes")).first()[0]
    range_partitions = Lanes.cut(materialized_sizes, [key_column], stored=True)
    return (
        range_partitions.before(bytes_before=total(col("bytes"))).result(),
        total_bytes,
    )


@stored_result
def balanced_key_ranges(cells: DataFrame, count: int) -> DataFrame:
    """Split the full key space into at most ``count`` ranges with roughly equal bytes of live cells.

    Rows are never split, so ``range_no`` skips values after a very large row.
    """
    bucket_window = Window.orderBy("share_no")
    unbounded = lit(b"")
    is_first = row_number().over(bucket_window) == 1
    return _split_by_equal_bytes(
        compute_live_row_sizes(cells), "row_key", count
    ).select(
        col("share_no").alias("range_no"),
        when(is_first, unbounded).otherwise(col("start")).alias("start_key"),
        coalesce(lead("start").over(bucket_window), unbounded).alias("stop_key"),
        col("keys").alias("row_keys"),
        "bytes",
    )


@stored_result
def balanced_time_windows(cells: DataFrame, count: int) -> DataFrame:
    """Return at most ``count`` timestamp ranges with roughly equal bytes of deduplicated cells."""
    deduplicated_cells = materialize(
        standing_cells(with_cell_sizes(cells)).select("row_key", "ts", "bytes")
    )
    bytes_per_ts = deduplicated_cells.groupBy("ts").agg(F.sum("bytes").alias("bytes"))
    buckets = _split_by_equal_bytes(bytes_per_ts, "ts", count).select(
        "start", "share_no"
    )
    windows = SortedList(sorted(buckets.collect()), buckets.schema)
    position = col("place")
    return (
        compute_row_totals(
            windows.count_up_to(deduplicated_cells, ["ts"], "place"), "place"
        )
        .groupBy(position)
        .agg(*volume_aggregates())
        .select(
            windows.value("share_no", position).alias("window_no"),
            windows.value("start", position).alias("start_ts"),
            windows.value("start", position + 1).alias("end_ts"),
            "cells",
            col("put_rows").alias("row_keys"),
            "bytes",
        )
    )


@stored_result
def requested_volumes(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Count the rows, cells and bytes that a default copy of each requested key range would transfer."""
    row_totals = compute_row_totals(get_current_cells(with_cell_sizes(cells)))
    row_metrics = row_totals.select(
        "row_key", lit(1).alias("put_rows"), "cells", "bytes"
    )
    return sum_by_range(requests, "request_id", row_metrics)


def _split_by_equal_bytes(sizes: DataFrame, key_column: str, count: int) -> DataFrame:
    """Group keys into at most ``count`` non-empty, byte-balanced buckets, each with its minimum key as ``start``."""
    cumulative_sizes, total_bytes = with_bytes_before(materialize(sizes), key_column)
    bucket_index = proportional_bucket_index(col("bytes_before"), total_bytes, count)
    return cumulative_sizes.groupBy(bucket_index.alias("share_no")).agg(
        F.min(key_column).alias("start"),
        F.count("*").alias("keys"),
        F.sum("bytes").alias("bytes"),
    )
