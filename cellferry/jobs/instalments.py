"""Resumable copy jobs.

Progress is checkpointed in the target table, in the same load as the cells it covers, so the cells of a
window or key range are committed atomically with their checkpoint.

Each checkpoint belongs to one copy, identified by its settings and its source's files and query plan. A
copy with a different source or settings starts from the beginning. To resume after files have been
added to the source, pass the same ``source_name`` in every call.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, lit, when

from cellferry.functions.cells import has_cell_type
from cellferry.functions.numbers import floor_div
from cellferry.jobs.copy import cells_to_write
from cellferry.model import DAY_MS, PUT
from cellferry.operators.ordered import Lanes, total
from cellferry.operators.ranges import BOUNDS, RangeLookup, clip_ranges, find_range_gaps
from cellferry.operators.selection import filter_row_range, filter_time_range
from cellferry.operators.skew import HotSpots
from cellferry.operators.totals import aggregate_with_empty_groups
from cellferry.operators.visibility import rank_live_versions
from cellferry.plans.options import CopyOptions
from cellferry.plans.runs import SUCCEEDED
from cellferry.sources.files import materialize, scratch_scope
from cellferry.sources.inputs import (
    BYTES,
    INT,
    LONG,
    TEXT,
    create_literal_df,
    schema_of,
)
from cellferry.sources.tables import CellTable, Load

_WINDOWS_RECORD = "windows"
_RANGES_RECORD = "ranges"

_WINDOW_SCHEMA = schema_of(
    window_no=INT, start_ts=LONG, end_ts=LONG, row_keys=LONG, copy_id=TEXT
)
_RANGE_SCHEMA = schema_of(start_key=BYTES, stop_key=BYTES, copy_id=TEXT)


@dataclass(frozen=True)
class TimeWindows:
    """A sequence of ``count`` tumbling time windows, numbered from 0."""

    start_ts: int
    count: int
    length_ms: int = DAY_MS

    def __post_init__(self) -> None:
        if self.count < 1 or self.length_ms < 1:
            raise ValueError(
                "there must be at least one window, of at least one millisecond"
            )

    def start_of(self, window_no: int | Column) -> int | Column:
        return self.start_ts + window_no * self.length_ms

    @property
    def number(self) -> Column:
        """The number of the window containing a cell's ``ts``, or null if there is none."""
        ts = col("ts")
        in_range = (ts >= self.start_ts) & (ts < self.start_of(self.count))
        return when(in_range, floor_div(ts - self.start_ts, self.length_ms).cast("int"))


def get_completed_windows(target: CellTable) -> DataFrame:
    """Return the time windows already copied into a table, with their ``row_keys`` and ``copy_id``."""
    return target.records(_WINDOWS_RECORD, _WINDOW_SCHEMA)


@scratch_scope()
def copy_by_windows(
    source: DataFrame,
    target: CellTable,
    windows: TimeWindows,
    versions: int = 1,
    windows_per_load: int = 15,
    source_name: str | None = None,
) -> list[Load]:
    """Copy the latest live ``versions`` of each column in every pending window.

    Windows are batched to share one scan and one load. A higher ``windows_per_load`` means fewer
    source scans, but more lost work if the job is interrupted.
    """
    copy_id = _compute_copy_id(source, source_name, versions)
    completed_windows = get_completed_windows(target).where(col("copy_id") == copy_id)
    completed_bounds = {
        (row.start_ts, row.end_ts) for row in completed_windows.collect()
    }
    pending_windows = [
        window_no
        for window_no in range(windows.count)
        if (windows.start_of(window_no), windows.start_of(window_no + 1))
        not in completed_bounds
    ]
    hot_spots = HotSpots.of(source) if pending_windows else HotSpots()
    return [
        _copy_windows(
            source, target, windows, window_numbers, versions, hot_spots, copy_id
        )
        for window_numbers in batched(pending_windows, windows_per_load)
    ]


def get_completed_ranges(target: CellTable) -> DataFrame:
    """Return the key ranges that :func:`resume_copy` has completed in a table, with their ``copy_id``."""
    return target.records(_RANGES_RECORD, _RANGE_SCHEMA)


@scratch_scope()
def resume_copy(
    source: DataFrame,
    target: CellTable,
    attempts: DataFrame,
    options: CopyOptions,
    commit_at: Sequence[bytes] | None = None,
    num_loads: int = 3,
    source_name: str | None = None,
) -> list[Load]:
    """Copy the key ranges not yet completed by a successful task in ``attempts`` or an earlier call.

    One load is committed per segment between the row keys in ``commit_at``, so another interruption
    loses at most one segment. By default the pending ranges are split across ``num_loads`` loads.
    """
    copy_id = _compute_copy_id(source, source_name, options)
    succeeded = attempts.where(col("status") == SUCCEEDED).select(*BOUNDS)
    checkpointed = (
        get_completed_ranges(target).where(col("copy_id") == copy_id).select(*BOUNDS)
    )
    gaps = find_range_gaps(succeeded.unionByName(checkpointed))
    pending_ranges = materialize(clip_ranges(gaps, options.start_row, options.stop_row))
    if pending_ranges.isEmpty():
        return []
    if commit_at is None:
        commit_at = _select_commit_boundaries(pending_ranges, num_loads)
    hot_spots = HotSpots.of(source)

    def copy_segment(start_row: bytes, stop_row: bytes) -> Load | None:
        ranges = clip_ranges(pending_ranges, start_row, stop_row)
        if ranges.isEmpty():
            return None
        cells = RangeLookup(ranges).inside(
            filter_row_range(source, start_row, stop_row), hot_spots.rows
        )
        records = {
            _RANGES_RECORD: lambda written: ranges.withColumn("copy_id", lit(copy_id))
        }
        return target.put(
            cells_to_write(cells, options, hot_spots), options.layout, records=records
        )

    segments = pairwise([b"", *sorted(filter(None, commit_at)), b""])
    return [load for segment in segments if (load := copy_segment(*segment))]


def _compute_copy_id(
    source: DataFrame, source_name: str | None, settings: object
) -> str:
    """Return a copy ID that is stable across sessions."""
    if source_name is not None:
        identity = source_name
    elif files := sorted(source.inputFiles()):
        identity = (
            files,
            source._jdf.queryExecution().analyzed().canonicalized().toString(),
        )
    else:
        identity = source.semanticHash()
    return hashlib.sha256(repr((identity, settings)).encode()).hexdigest()


def _select_commit_boundaries(ranges: DataFrame, num_loads: int) -> list[bytes]:
    """Return at most ``num_loads`` start keys, spaced an equal number of ranges apart."""
    indexed_ranges = (
        Lanes.cut(ranges, ["start_key"], stored=True)
        .before(place=total(lit(1)))
        .result()
    )
    boundaries = indexed_ranges.where(
        col("place") % math.ceil(ranges.count() / num_loads) == 0
    )
    return [bytes(row.start_key) for row in boundaries.collect()]


def _copy_windows(
    source: DataFrame,
    target: CellTable,
    windows: TimeWindows,
    window_numbers: Sequence[int],
    versions: int,
    hot_spots: HotSpots,
    copy_id: str,
) -> Load:
    def build_checkpoint(written: DataFrame) -> DataFrame:
        batch_windows = create_literal_df(
            target.spark,
            [(window_no,) for window_no in window_numbers],
            _WINDOW_SCHEMA[:1],
        )
        keys = written.select(windows.number.alias("window_no"), "row_key")
        start_ts = windows.start_of(col("window_no").cast("long"))
        return aggregate_with_empty_groups(
            keys, batch_windows, count_distinct("row_key").alias("row_keys")
        ).withColumns(
            {
                "start_ts": start_ts,
                "end_ts": start_ts + windows.length_ms,
                "copy_id": lit(copy_id),
            }
        )

    time_range = windows.start_of(window_numbers[0]), windows.start_of(
        window_numbers[-1] + 1
    )
    cells = (
        filter_time_range(source, *time_range, later_markers=True)
        .withColumn("window_no", windows.number)
        .where(~has_cell_type(PUT) | col("window_no").isin(*window_numbers))
    )
    latest_versions = rank_live_versions(
        cells, versions, per=["window_no"], hot=hot_spots
    )
    return target.put(latest_versions, records={_WINDOWS_RECORD: build_checkpoint})
