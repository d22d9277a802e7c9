"""Queries that partition the migration into tasks, batches and files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cellferry.jobs.copy import cells_to_write
from cellferry.jobs.delivery import summarize_batches, write_batches, write_region_files
from cellferry.operators.ranges import merge_ranges, split_ranges
from cellferry.plans.halving import halve_heavy_regions
from cellferry.plans.load import compute_transfer_matrix
from cellferry.plans.options import CopyOptions
from cellferry.plans.splits import (
    assign_rows,
    balanced_key_ranges,
    balanced_time_windows,
    plan_region_tasks,
    requested_volumes,
)
from cellferry.queries.move import (
    SALT_BYTES,
    SALTED,
    SOURCE,
    TARGET,
    select_output,
    source_cells,
)
from cellferry.sources.files import new_scratch_folder
from cellferry.sources.inputs import RANGE_REQUEST_SCHEMA
from cellferry.sources.stores import Store


def key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the copy tasks for the key range ['acct:2', 'tag:m') of every table.

    Returns one row per overlapping region, clipped to that range.
    """
    tasks = plan_region_tasks(Store(spark, data_dir).regions(), b"acct:2", b"tag:m")
    return select_output(
        tasks, "region_id", "table_name", "task_no", "start_hex", "stop_hex", "host"
    )


def range_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every region into four uniform key ranges, for jobs that need more tasks than regions.

    Returns one row per split. A region too narrow to split is left intact.
    """
    splits = split_ranges(Store(spark, data_dir).regions(), split_count=3)
    return select_output(
        splits, "region_id", "piece", "table_name", "start_hex", "stop_hex", "host"
    )


def range_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each region into 16 key ranges and assign every source row to the one containing it.

    Returns one row per row key, with its number of stored cells.
    """
    store = Store(spark, data_dir)
    rows = assign_rows(store.cells(SOURCE), store.regions(SOURCE), split_count=15)
    return select_output(rows, "row_hex", "region_id", "piece", "stored_cells")


def adaptive_range_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatedly bisect oversized regions, where key skew makes uniform splits unbalanced.

    Returns the final ranges. Each contains a single row or at most 1/1000 of the live bytes.
    """
    store = Store(spark, data_dir)
    tasks = halve_heavy_regions(store.cells(SOURCE), store.regions(SOURCE), tasks=1000)
    return select_output(
        tasks, "region_id", "start_hex", "stop_hex", "depth", "row_keys", "bytes"
    )


def balanced_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute up to 64 key ranges balanced by live bytes, for pre-splitting the target table."""
    ranges = balanced_key_ranges(source_cells(spark, data_dir), count=64)
    return select_output(
        ranges, "range_no", "start_hex", "stop_hex", "row_keys", "bytes"
    )


def time_window_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute up to 24 time windows balanced by bytes, for running a raw copy incrementally."""
    return balanced_time_windows(source_cells(spark, data_dir), count=24)


def range_request_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the requested key ranges into a minimal disjoint set, with a request count for each."""
    merged = merge_ranges(
        Store(spark, data_dir).read("range_requests", RANGE_REQUEST_SCHEMA)
    )
    return select_output(merged, "start_hex", "stop_hex", "ranges AS requests")


def range_request_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data volume that a default copy would write for each requested key range."""
    store = Store(spark, data_dir)
    return requested_volumes(
        store.read("range_requests", RANGE_REQUEST_SCHEMA), store.cells(SOURCE)
    )


def server_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data volume that each source server would send to each target server."""
    store = Store(spark, data_dir)
    return compute_transfer_matrix(
        store.cells(SOURCE), store.regions(SOURCE), store.regions(TARGET)
    )


def target_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a default copy in batches of 10,001 rows per source region, grouped by target server.

    Returns the row count, cell count and key range for each written batch and target server.
    """
    store = Store(spark, data_dir)
    output_dir = new_scratch_folder(spark, "target_batches")
    cells = cells_to_write(store.cells(SOURCE), CopyOptions())
    batches = write_batches(
        cells, store.regions(SOURCE), store.regions(TARGET), output_dir
    )
    key_cols = ("region_id", "batch_no", "target_host")
    return select_output(
        summarize_batches(batches.rows),
        *key_cols,
        "put_rows",
        "cells",
        "first_hex",
        "last_hex"
    )


def region_sorted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a salted copy as sorted files that can be bulk-loaded into the target.

    Returns the manifest, aggregated by target region and family.
    """
    store = Store(spark, data_dir)
    output_dir = new_scratch_folder(spark, "region_sorted_files")
    cells = cells_to_write(store.cells(SOURCE), CopyOptions(salt_bytes=SALT_BYTES))
    manifest = write_region_files(cells, store.regions(SALTED), output_dir)
    summary = manifest.groupBy("region_id", "family").agg(
        F.sum("cells").alias("cells"),
        F.sum("bytes").alias("bytes"),
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
        count("*").alias("files"),
    )
    return select_output(
        summary,
        "region_id",
        "family",
        "cells",
        "bytes",
        "first_hex",
        "last_hex",
        "files",
    )
