"""Count differences between the current cells of two tables per row key, in one pass over sorted cells.

Spark shuffles and sorts the cells, and each task processes them in batches. The state carried between
batches is at most eight cells and one row's counts, regardless of the number of columns or versions.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, when

from cellferry.functions.cells import has_cell_type
from cellferry.model import COLUMN_KEY_FIELDS, DELETE, DELETE_COLUMN, DELETE_FAMILY, PUT
from cellferry.operators.skew import HotSpots
from cellferry.operators.visibility import partition_candidate_puts
from cellferry.sources.inputs import BYTES, LONG, schema_of

# Delete markers sort before Puts at the same coordinate.
_CELL_TYPE_ORDER = (DELETE_FAMILY, DELETE_COLUMN, DELETE, PUT)

_COUNTS = ("columns", "missing", "extra", "changed")


def count_row_diffs(cells: DataFrame, hot_spots: HotSpots) -> DataFrame:
    """Compare the current cells of ``side`` 1 against ``side`` 0, applying each side's own delete markers.

    For each row key, count the ``columns`` with a current cell on either side, and how many of
    them are ``missing``, ``extra`` or ``changed`` (different ts or value) on side 1.
    """
    type_rank = coalesce(
        *(
            when(has_cell_type(cell_type), i)
            for i, cell_type in enumerate(_CELL_TYPE_ORDER)
        )
    )
    diff_counts = (
        partition_candidate_puts(cells, ["side"], hot_spots)
        .result()
        .select(
            *COLUMN_KEY_FIELDS,
            "side",
            "ts",
            type_rank.alias("kind"),
            "seq",
            "cell_value"
        )
        .sortWithinPartitions(
            *COLUMN_KEY_FIELDS, "side", desc("ts"), "kind", desc("seq")
        )
        .drop("seq")
        .mapInArrow(
            _count_diffs_in_batches,
            schema_of(row_key=BYTES, **dict.fromkeys(_COUNTS, LONG)),
        )
    )
    if not hot_spots.rows:
        return diff_counts
    return diff_counts.groupBy("row_key").agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )


def _count_diffs_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield diff counts per row key, buffering each batch's last column and row as they may span batches."""
    pending_cells, pending_row = [], []
    for batch in batches:
        cells = pa.concat_tables([*pending_cells, pa.table(batch)]).combine_chunks()
        current_indices, pending_indices, marker_indices = _find_current_indices(cells)
        pending_cells = [cells.take(np.union1d(pending_indices, marker_indices))]
        row_counts = _sum_by_row(
            [*pending_row, _count_by_column(cells.take(current_indices))]
        )
        pending_row = [row_counts[-1:]]
        yield from row_counts[:-1].to_batches()
    if pending_cells:
        yield from _sum_by_row(
            [*pending_row, _count_by_column(cells.take(pending_indices))]
        ).to_batches()


def _find_current_indices(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of current cells before the last column, those in it, and still-active delete markers."""
    side = cells["side"].to_numpy()
    type_rank = cells["kind"].to_numpy()
    ts = cells["ts"].fill_null(0).to_numpy()
    has_ts = cells["ts"].is_valid().to_numpy()
    has_coordinate = has_ts & cells["qualifier"].is_valid().to_numpy()
    _, family_ids, column_ids, version_ids = (
        np.cumsum(starts) for starts in _starts(cells, *COLUMN_KEY_FIELDS, "ts")
    )
    is_live = type_rank == _CELL_TYPE_ORDER.index(PUT)
    active_markers = []
    for marker_type, scope_ids, is_applicable in (
        (DELETE_FAMILY, family_ids, has_ts),
        (DELETE_COLUMN, column_ids, has_coordinate),
        (DELETE, version_ids, has_coordinate),
    ):
        group_ids = 2 * scope_ids + side
        marker_indices = _first_index_per_group(
            is_applicable & (type_rank == _CELL_TYPE_ORDER.index(marker_type)),
            group_ids,
        )
        latest_marker_by_group = np.full(2 * scope_ids[-1] + 2, -1)
        latest_marker_by_group[group_ids[marker_indices]] = marker_indices
        marker_by_cell = latest_marker_by_group[group_ids]
        is_live &= ~(is_applicable & (marker_by_cell >= 0) & (ts[marker_by_cell] >= ts))
        active_markers.extend(
            index for index in latest_marker_by_group[-2:] if index >= 0
        )
    current_indices = _first_index_per_group(is_live, 2 * column_ids + side)
    in_last_column = column_ids[current_indices] == column_ids[-1]
    return (
        current_indices[~in_last_column],
        current_indices[in_last_column],
        np.array(active_markers, np.int64),
    )


def _count_by_column(current_cells: pa.Table) -> pa.Table:
    """Compute each column's diff counts from its one or two current cells."""
    _, _, is_new_column, _, content_differs = _starts(
        current_cells, *COLUMN_KEY_FIELDS, "ts", "cell_value"
    )
    offsets = np.flatnonzero(is_new_column)
    is_pair = np.diff(offsets, append=len(current_cells)) > 1
    side = current_cells["side"].to_numpy()[offsets]
    flags = (
        np.ones(len(offsets)),
        ~is_pair & (side == 0),
        side == 1,
        is_pair & content_differs[offsets + is_pair],
    )
    return pa.table(
        [
            current_cells["row_key"].take(offsets),
            *(flag.astype(np.int64) for flag in flags),
        ],
        ["row_key", *_COUNTS],
    )


def _sum_by_row(partial_counts: list[pa.Table]) -> pa.Table:
    counts = pa.concat_tables(partial_counts)
    offsets = np.flatnonzero(*_starts(counts, "row_key"))
    sums = (np.add.reduceat(counts[name].to_numpy(), offsets) for name in _COUNTS)
    return pa.table([counts["row_key"].take(offsets), *sums], counts.column_names)


def _starts(table: pa.Table, *cols: str) -> Iterator[np.ndarray]:
    """For each prefix of ``cols``, yield a mask of rows that differ from the previous row (null-safe)."""

    def detect_changes(name: str) -> np.ndarray:
        current = table[name][1:]
        previous = table[name][:-1]
        differs = np.ones(len(table), bool)
        if len(table) > 1:
            differs[1:] = pc.coalesce(
                pc.not_equal(current, previous),
                pc.xor(current.is_null(), previous.is_null()),
            ).to_numpy()
        return differs

    return accumulate(map(detect_changes, cols), np.logical_or)


def _first_index_per_group(mask: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the index of the first row in each group where ``mask`` is true."""
    indices = np.flatnonzero(mask)
    return indices[np.diff(group_ids[indices], prepend=-1) != 0]
