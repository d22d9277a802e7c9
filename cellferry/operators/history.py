"""Table history: point-in-time snapshots, changes between them, and value validity intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, max_by, when

from cellferry.functions.cells import age, has_cell_type
from cellferry.model import (
    COLUMN_KEY_FIELDS,
    COORDINATE,
    DELETE,
    DELETE_COLUMN,
    DELETE_FAMILY,
    PUT,
    ROW_KEY_FIELDS,
    FAMILY_KEY_FIELDS,
)
from cellferry.operators.compare import align_current_cells, has_same_value
from cellferry.operators.ordered import (
    RunningAggregate,
    Lanes,
    running_max,
    running_min,
)
from cellferry.operators.selection import filter_time_range
from cellferry.operators.skew import HotSpots, process_hot_rows_separately
from cellferry.operators.visibility import (
    get_current_cells,
    is_hidden,
    judged_puts,
    select_puts_and_markers,
    union_with_markers,
)
from cellferry.sources.files import materialize, stored_result


def state_at(cells: DataFrame, ts: int) -> DataFrame:
    """Return a snapshot of the cells that were current just before ``ts``, ignoring later deletes."""
    return get_current_cells(filter_time_range(cells, end_ts=ts))


def flag_deleted_since(snapshot: DataFrame, cells: DataFrame, ts: int) -> DataFrame:
    """Add ``deleted_since`` to a :func:`state_at` snapshot at ``ts``: true if a later delete masks the cell."""
    annotated = judged_puts(
        union_with_markers(snapshot, filter_time_range(cells, start_ts=ts))
    )
    return annotated.select(*snapshot.columns, is_hidden().alias("deleted_since"))


def compute_net_changes(cells: DataFrame, old_ts: int, new_ts: int) -> DataFrame:
    """Return one insert, update or delete for each column whose value differs between two snapshots."""
    paired = align_current_cells(
        old=filter_time_range(cells, end_ts=old_ts),
        new=filter_time_range(cells, end_ts=new_ts),
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(~has_same_value("old", "new"), "update")
    )
    return paired.select(
        *COLUMN_KEY_FIELDS,
        change_type.alias("change_type"),
        col("old.ts").alias("old_ts"),
        col("old.cell_value").alias("old_value"),
        col("new.ts").alias("new_ts"),
        col("new.cell_value").alias("new_value"),
    ).where(col("change_type").isNotNull())


def build_value_history(cells: DataFrame) -> DataFrame:
    """Return each value with its validity interval, from ``ts`` to ``valid_to`` (null while current).

    ``ended_by`` indicates whether a newer ``put`` or a ``delete`` closed the interval. Values
    deleted by version, or at their own timestamp, were never valid and are excluded.
    """

    def build_intervals(df: DataFrame, hot_spots: HotSpots) -> DataFrame:
        ts = col("ts")
        has_value = col("seq").isNotNull() & col("version_marker").isNull()
        events = _aggregate_newer_events(
            df,
            hot_spots,
            in_family={
                "family_end": running_min(when(col("family_marker").isNotNull(), ts))
            },
            in_column={
                "column_end": running_min(when(col("column_marker").isNotNull(), ts)),
                "next_put": running_min(when(has_value, ts)),
            },
        )
        deleted_at = least("family_end", "column_end")
        valid_to = least(deleted_at, "next_put")
        ended_by = when(deleted_at == valid_to, "delete").when(
            valid_to.isNotNull(), "put"
        )
        was_valid = has_value & col("column_marker").isNull() & ~valid_to.eqNullSafe(ts)
        return events.where(was_valid).select(
            *COORDINATE,
            "cell_value",
            valid_to.alias("valid_to"),
            ended_by.alias("ended_by"),
        )

    return process_hot_rows_separately(cells, build_intervals)


@stored_result
def late_hidden_puts(cells: DataFrame) -> DataFrame:
    """Find deduplicated Puts written after every delete marker that masks them.

    These writes were never visible to readers. ``marker_seq`` is the highest ``seq`` of those markers.
    """

    def find_late_puts(df: DataFrame, hot_spots: HotSpots) -> DataFrame:
        events = _aggregate_newer_events(
            df,
            hot_spots,
            in_family={"by_family": running_max(col("family_marker"))},
            in_column={"by_column": running_max(col("column_marker"))},
        )
        marker_seq = greatest(
            "by_family", "by_column", "column_marker", "version_marker"
        )
        return events.where(col("seq") > marker_seq).select(
            *COORDINATE, "cell_value", marker_seq.alias("marker_seq")
        )

    hidden_puts = judged_puts(cells).where(is_hidden()).select(*cells.columns)
    return process_hot_rows_separately(
        materialize(union_with_markers(hidden_puts, cells)), find_late_puts
    )


def _aggregate_newer_events(
    cells: DataFrame,
    hot_spots: HotSpots,
    in_family: dict[str, RunningAggregate],
    in_column: dict[str, RunningAggregate],
) -> DataFrame:
    """Return one event per coordinate, with running aggregates over newer events in its family and column.

    An event has the ``seq`` and ``cell_value`` of its last-written Put, and the highest ``seq`` of
    each delete marker type at that coordinate. Family markers form separate events with a null
    qualifier, which are treated as newer than other events with the same timestamp.
    """

    def get_seq(cell_type: str) -> Column:
        return when(has_cell_type(cell_type), col("seq"))

    build_window = Lanes.cut if hot_spots.rows else Lanes
    events = (
        select_puts_and_markers(
            cells if hot_spots.rows else cells.repartition(*ROW_KEY_FIELDS)
        )
        .groupBy(*FAMILY_KEY_FIELDS, age().alias("age"), "qualifier", "ts")
        .agg(
            F.max(get_seq(PUT)).alias("seq"),
            max_by("cell_value", get_seq(PUT)).alias("cell_value"),
            F.max(get_seq(DELETE)).alias("version_marker"),
            F.max(get_seq(DELETE_COLUMN)).alias("column_marker"),
            F.max(get_seq(DELETE_FAMILY)).alias("family_marker"),
        )
    )
    events = (
        build_window(events, ["age", "qualifier"], FAMILY_KEY_FIELDS)
        .before(**in_family)
        .result()
    )
    events = events.where(col("qualifier").isNotNull())
    return build_window(events, ["age"], COLUMN_KEY_FIELDS).before(**in_column).result()
