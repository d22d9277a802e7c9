"""Fan out one source to several tables in a single job, without an extra scan per copy."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from cellferry.functions.cells import has_cell_type
from cellferry.functions.salt import salted
from cellferry.jobs.copy import is_in_scope
from cellferry.model import PUT
from cellferry.operators.selection import explode_by_conditions
from cellferry.operators.skew import HotSpots, input_bytes
from cellferry.operators.visibility import Scan, last_writes, get_puts_by_scan
from cellferry.plans.options import CopyOptions
from cellferry.settings import (
    ADVISORY_PARTITION_BYTES,
    FAN_OUT_TASK_BYTES,
    get_advisory_partition_bytes,
    session_settings,
    get_shuffle_partitions,
)
from cellferry.sources.files import Draft, Location, scratch_scope
from cellferry.sources.layouts import Layout
from cellferry.sources.tables import CellTable, Counters

_COPY_NO_COLUMN = "copy_no"

# Shuffle data is less compact than the source Parquet files.
_SHUFFLED_BYTES_PER_FILE_BYTE = 2


@scratch_scope()
def copy_to_new_tables(
    source: DataFrame,
    copies: Sequence[tuple[CellTable, CopyOptions]],
    staging_dir: Location,
    hot_spots: HotSpots | None = None,
) -> list[Counters]:
    """Copy into several new tables, with the same result as :func:`~cellferry.jobs.copy.copy_cells` for each.

    The source is shuffled once, then each cell is replicated for the copies that select it. Copies that
    merge families share a separate pass, as only their cells need a second shuffle. All output is staged
    in ``staging_dir``, which must be on the same file system as the tables, and then published one
    table at a time.
    """
    options = [opts for _, opts in copies]
    cells = _build_cells_per_copy(source, options, hot_spots or HotSpots.of(source))
    with Draft(staging_dir) as staging, session_settings(
        source.sparkSession, _get_shuffle_settings(source, len(copies))
    ):
        Layout(
            ranged=any(opts.ranged_files for opts in options),
            folders=(_COPY_NO_COLUMN,),
        ).write(cells, staging.folder)
        written = source.sparkSession.read.schema(cells.schema).parquet(
            staging.folder.path
        )
        totals = {
            copy_no: Counters(*counts)
            for copy_no, *counts in written.groupBy(_COPY_NO_COLUMN)
            .agg(*Counters.aggregates())
            .collect()
        }
        counters = [totals.get(copy_no, Counters()) for copy_no in range(len(copies))]
        for copy_no, (table, _) in enumerate(copies):
            table.start_with(
                staging,
                staging.folder / f"{_COPY_NO_COLUMN}={copy_no}",
                counters[copy_no],
            )
    return counters


def _get_shuffle_settings(source: DataFrame, num_copies: int) -> dict[str, int]:
    """Return shuffle settings that keep tasks small enough to sort their cells after replication.

    Spark sizes tasks by shuffle bytes, measured before cells are replicated for each copy. The partition
    count scales with the source size, up to the session's setting times ``num_copies``. AQE still
    coalesces small partitions.
    """
    spark = source.sparkSession
    task_bytes = max(FAN_OUT_TASK_BYTES.get(spark) // num_copies, 1)
    default_partitions = get_shuffle_partitions(spark)
    required_partitions = (
        _SHUFFLED_BYTES_PER_FILE_BYTE * input_bytes(source) // task_bytes + 1
    )
    num_partitions = min(
        max(required_partitions, default_partitions), default_partitions * num_copies
    )
    return {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        ADVISORY_PARTITION_BYTES: min(task_bytes, get_advisory_partition_bytes(spark)),
    }


def _build_cells_per_copy(
    source: DataFrame, options: Sequence[CopyOptions], hot_spots: HotSpots
) -> DataFrame:
    non_merging_copies = {
        copy_no: opts
        for copy_no, opts in enumerate(options)
        if not opts.merges_families
    }
    merging_copies = {
        copy_no: opts for copy_no, opts in enumerate(options) if opts.merges_families
    }
    dfs = (
        [_select_and_rename_families(source, non_merging_copies, hot_spots)]
        if non_merging_copies
        else []
    )
    if merging_copies:
        dfs.append(
            last_writes(
                _select_and_rename_families(source, merging_copies, hot_spots),
                scope=[_COPY_NO_COLUMN],
            )
        )
    salted_keys = {
        copy_no: salted(col("row_key"), opts.salt_bytes)
        for copy_no, opts in enumerate(options)
        if opts.salt_bytes
    }
    return _override_column_per_copy(
        reduce(DataFrame.unionByName, dfs), "row_key", salted_keys
    )


def _select_and_rename_families(
    source: DataFrame, copies: Mapping[int, CopyOptions], hot_spots: HotSpots
) -> DataFrame:
    """Select the cells for each copy and apply its family renames."""
    scans = {
        copy_no: Scan(
            is_in_scope(opts, later_markers=False),
            opts.end_ts,
            opts.versions,
            opts.all_cells,
        )
        for copy_no, opts in copies.items()
    }
    in_any_scope = reduce(
        or_,
        (
            is_in_scope(opts, later_markers=not opts.all_cells)
            for opts in copies.values()
        ),
    )
    cells = get_puts_by_scan(
        source.where(in_any_scope), scans, _COPY_NO_COLUMN, hot_spots
    )
    if raw_scan_filters := {
        copy_no: scan.selects for copy_no, scan in scans.items() if scan.raw
    }:
        markers = last_writes(
            source.where(~has_cell_type(PUT) & reduce(or_, raw_scan_filters.values()))
        )
        cells = cells.unionByName(
            explode_by_conditions(markers, raw_scan_filters, _COPY_NO_COLUMN)
        )
    return _override_column_per_copy(
        cells,
        "family",
        {
            copy_no: _target_family_expr(opts)
            for copy_no, opts in copies.items()
            if opts.renames
        },
    )


def _override_column_per_copy(
    cells: DataFrame, column_name: str, overrides: Mapping[int, Column]
) -> DataFrame:
    """Override a column's value for the copies listed in ``overrides``."""
    cases = (
        when(col(_COPY_NO_COLUMN) == copy_no, value)
        for copy_no, value in overrides.items()
    )
    return cells.withColumn(column_name, coalesce(*cases, column_name))


def _target_family_expr(options: CopyOptions) -> Column:
    family = col("family")
    return coalesce(
        *(when(family == old, new) for old, new in options.renames.items()), family
    )
