"""Point-in-time, change history and late-arriving data queries on the source table."""

from pyspark.sql import DataFrame, SparkSession

from cellferry.operators.history import (
    flag_deleted_since,
    late_hidden_puts,
    compute_net_changes,
    state_at,
    build_value_history,
)
from cellferry.plans.load import find_hours_with_late_edits
from cellferry.queries.move import (
    COLUMN_HEX,
    EDIT_LOG,
    FEBRUARY_1,
    FEBRUARY_8,
    PUT_HEX,
    create_scratch_table,
    select_output,
    source_cells,
)
from cellferry.sources.files import new_scratch_folder
from cellferry.sources.inputs import EDIT_SCHEMA
from cellferry.sources.parts import publish
from cellferry.sources.stores import Store


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a snapshot of the source as of February 1, including cells deleted since.

    Returns the restored table, one row per column, with those cells flagged.
    """
    source = source_cells(spark, data_dir)
    restored_cells = (
        create_scratch_table(spark, "snapshot_as_of")
        .put(state_at(source, FEBRUARY_1))
        .cells
    )
    return select_output(
        flag_deleted_since(restored_cells, source, FEBRUARY_1),
        *PUT_HEX,
        "deleted_since",
    )


def changes_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net changes in the first week of February, for change data capture (CDC) consumers.

    Returns one row per column that was inserted, updated or deleted, with its old and new cell.
    """
    changes = compute_net_changes(source_cells(spark, data_dir), FEBRUARY_1, FEBRUARY_8)
    return select_output(
        changes, *COLUMN_HEX, "change_type", "old_ts", "old_hex", "new_ts", "new_hex"
    )


def version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table of each value's validity interval from cell versions and delete markers.

    Returns the written table. Current values have a null ``valid_to``.
    """
    output_dir = new_scratch_folder(spark, "version_intervals")
    history = publish(build_value_history(source_cells(spark, data_dir)), output_dir)
    return select_output(history.rows, *PUT_HEX, "valid_to", "ended_by")


def masked_late_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Puts masked by delete markers written before them, which a regular copy silently drops.

    Returns each such Put with the ``seq`` of the last delete marker that masks it.
    """
    return select_output(
        late_hidden_puts(source_cells(spark, data_dir)), *PUT_HEX, "marker_seq"
    )


def window_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hourly windows that need a backfill if each is copied ten minutes after it closes.

    Returns one row per hour that received late-arriving edits after that cutoff, with their count.
    """
    return find_hours_with_late_edits(
        Store(spark, data_dir).read(EDIT_LOG, EDIT_SCHEMA), delay_ms=600_000
    )
