"""Queries that write into non-empty tables, usually the target. Each uses a working copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, when

from cellferry.functions.cells import has_cell_type
from cellferry.jobs.copy import copy_cells
from cellferry.jobs.delivery import put_probe
from cellferry.jobs.instalments import resume_copy
from cellferry.jobs.migration import migrate
from cellferry.jobs.restructure import merge_newest
from cellferry.model import ALL_VERSIONS, HOUR_MS, PUT
from cellferry.operators.compare import classify_merge_outcomes
from cellferry.operators.visibility import (
    get_current_cells,
    is_hidden,
    judged_puts,
    last_writes,
    standing_cells,
)
from cellferry.plans.options import CopyOptions
from cellferry.queries.move import (
    CELL_HEX,
    COLUMN_HEX,
    EDIT_LOG,
    FEBRUARY_8,
    MERGED_FAMILIES,
    MOVED_FAMILIES,
    MOVED_VERSIONS,
    PUT_HEX,
    SOURCE,
    TARGET,
    create_scratch_table,
    select_output,
    clone_target_table,
)
from cellferry.sources.files import new_scratch_folder
from cellferry.sources.inputs import STOPPED_TASK_SCHEMA
from cellferry.sources.stores import Store

# Start of the one-hour replication gap.
GAP_START_TS = 1_265_875_194_289

_MOVE = CopyOptions(families=",".join(MOVED_FAMILIES), versions=MOVED_VERSIONS)


def put_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test the write path before a copy by writing one fixed cell to the target.

    Returns that cell as read back, with the table's stored cell count after the write.
    """
    target = clone_target_table(Store(spark, data_dir), "put_cell")
    probe = put_probe(target).withColumn(
        "stored_cells", target.read().agg(count("*")).scalar()
    )
    return select_output(
        probe, *COLUMN_HEX, "cell_type", "value_hex", "stored_cells", "ts"
    )


def cell_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the edit log, unmodified, to a working copy of the source.

    Returns every cell stored in the working copy after the append.
    """
    store = Store(spark, data_dir)
    table = store.table(SOURCE).working_copy(new_scratch_folder(spark, "cell_append"))
    table.append(store.cells(EDIT_LOG))
    return select_output(table.read(), "seq", *CELL_HEX)


def cell_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the edit log into the target, replacing cells with matching coordinates.

    Returns the target's deduplicated cells after the upsert.
    """
    store = Store(spark, data_dir)
    target = clone_target_table(store, "cell_upsert")
    target.put(standing_cells(store.cells(EDIT_LOG)))
    return select_output(standing_cells(target.read()), *CELL_HEX)


def copy_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a one-hour replication gap for selected families, renaming one of them.

    Returns the copied cells: each column's latest live cell within that hour.
    """
    store = Store(spark, data_dir)
    options = CopyOptions(
        start_ts=GAP_START_TS,
        end_ts=GAP_START_TS + HOUR_MS,
        families="old:meta,d,stats",
    )
    load = copy_cells(
        store.cells(SOURCE), clone_target_table(store, "copy_window"), options
    )
    return select_output(load.cells, *PUT_HEX)


def copy_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full migration copy as an upsert into the partially populated target.

    Returns the target's deduplicated cells after the upsert, each with its merge outcome: inserted,
    updated, unchanged or kept.
    """
    store = Store(spark, data_dir)
    target = clone_target_table(store, "copy_upsert")
    load = copy_cells(store.cells(SOURCE), target, _MOVE)
    return select_output(
        classify_merge_outcomes(target.read(), load.wrote), *CELL_HEX, "outcome"
    )


def copy_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the target with everything written since the initial copy.

    The copy is raw, so deletes are propagated too. Returns the target's current cells after the copy,
    each with its origin table.
    """
    store = Store(spark, data_dir)
    target = clone_target_table(store, "copy_catch_up")
    options = CopyOptions(
        start_ts=FEBRUARY_8,
        families=_MOVE.families,
        versions=ALL_VERSIONS,
        all_cells=True,
    )
    load = copy_cells(store.cells(SOURCE), target, options)
    origin = when(load.wrote, "source").otherwise("target")
    return select_output(
        get_current_cells(target.read()).withColumn("origin", origin),
        *PUT_HEX,
        "origin",
    )


def copy_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the interrupted migration by copying only the key ranges that no task completed.

    Returns the target's deduplicated cells after the copy, flagging those written by this run.
    """
    store = Store(spark, data_dir)
    target = clone_target_table(store, "copy_resume")
    attempts = store.read("stopped_tasks", STOPPED_TASK_SCHEMA)
    is_copied = lit(False)
    for load in resume_copy(store.cells(SOURCE), target, attempts, _MOVE):
        is_copied |= load.wrote
    return select_output(
        standing_cells(target.read()).withColumn("copied", is_copied),
        *CELL_HEX,
        "copied",
    )


def migrate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full migration into the target: a raw bulk copy, edit log replay and verification of both.

    Returns the target's deduplicated cells afterwards, each with its origin and whether it is live.
    """
    store = Store(spark, data_dir)
    target = clone_target_table(store, "migrate_table")
    options = CopyOptions(
        families=MERGED_FAMILIES, versions=ALL_VERSIONS, all_cells=True
    )
    migration = migrate(store.table(SOURCE), store.table(EDIT_LOG), target, options)
    cells = target.read()
    puts = judged_puts(cells).select(*cells.columns, (~is_hidden()).alias("live"))
    non_puts = last_writes(cells.where(~has_cell_type(PUT))).withColumn(
        "live", lit(False)
    )
    return select_output(
        puts.unionByName(non_puts).withColumn("origin", migration.origin),
        *CELL_HEX,
        "origin",
        "live",
    )


def merge_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge source and target after both have received writes, keeping the latest cell per column.

    Returns one row per column, with the selected cell's origin and whether the two values conflicted.
    Conflicting cells that were not selected are written to a separate output.
    """
    store = Store(spark, data_dir)
    merged_table = create_scratch_table(spark, "merge_tables")
    conflicts_dir = new_scratch_folder(spark, "conflict_losers")
    cells = merge_newest(
        store.cells(SOURCE), store.cells(TARGET), merged_table, conflicts_dir
    )
    return select_output(cells, *PUT_HEX, "origin", "conflict")
