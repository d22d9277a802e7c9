"""Test cell visibility with overwrites, delete markers and version limits."""

import random
from collections import Counter

import pytest

from cellferry import ALL_VERSIONS, CopyOptions
from cellferry.jobs.copy import cells_to_write
from cellferry.operators.visibility import rank_live_versions, standing_cells
from cellferry.settings import session_settings
from tests import brute_force as brute
from tests.awkward_tables import random_cells
from tests.brute_force import Cell
from tests.helpers import create_cell_df, collect_cells, collect_rows

CELLS = [
    Cell(1, b"r1", "f", b"q", 10),
    Cell(2, b"r1", "f", b"q", 20),
    Cell(3, b"r1", "f", b"q", 30),
    Cell(4, b"r1", "f", b"q2", 10),
    Cell(5, b"r1", "f", b"q2", 10, "Delete"),
    Cell(6, b"r1", "f", b"q2", 20),
    Cell(7, b"r2", "f", b"q", 10),
    Cell(8, b"r2", "f", b"q", 20),
    Cell(9, b"r2", "f", b"q", 30),
    Cell(10, b"r2", "f", b"q", 20, "DeleteColumn"),
    Cell(11, b"r3", "f", b"q", 10),
    Cell(12, b"r3", "f", b"p", 20),
    Cell(13, b"r3", "g", b"p", 20),
    Cell(14, b"r3", "f", b"zz", 15, "DeleteFamily"),
    Cell(15, b"r4", "f", b"q", 10),
    Cell(16, b"r4", "f", b"q", 10),
    Cell(17, b"r5", "f", b"q", 40, "DeleteColumn"),
    Cell(18, b"r5", "f", b"q", 10),
]

SELECTION_CASES = {
    "current cells by default": (CopyOptions(), {3, 6, 9, 12, 13, 16}),
    "three versions": (CopyOptions(versions=3), {1, 2, 3, 6, 9, 12, 13, 16}),
    "no versions": (CopyOptions(versions=0), set()),
    "markers after the time range still hide": (
        CopyOptions(start_ts=5, end_ts=30),
        {2, 6, 12, 13, 16},
    ),
    "an empty time range": (CopyOptions(start_ts=10, end_ts=10), set()),
    "the stop row is left out": (
        CopyOptions(start_row=b"r2", stop_row=b"r4"),
        {9, 12, 13},
    ),
    "the later write wins where families merge": (
        CopyOptions(families="f,g:f"),
        {3, 6, 9, 13, 16},
    ),
    "raw": (
        CopyOptions(all_cells=True, versions=ALL_VERSIONS),
        set(range(1, 19)) - {15},
    ),
    "raw with a limit": (
        CopyOptions(all_cells=True),
        {3, 5, 6, 9, 10, 11, 12, 13, 14, 16, 17, 18},
    ),
}


@pytest.mark.parametrize(
    ("options", "writes"), SELECTION_CASES.values(), ids=SELECTION_CASES
)
def test_copy_selects_expected_cells(spark, options, writes):
    selected_rows = cells_to_write(create_cell_df(spark, CELLS), options).collect()
    assert sorted(row.seq for row in selected_rows) == sorted(writes)


def test_families_can_swap_names(spark):
    swapped_df = cells_to_write(
        create_cell_df(spark, CELLS[11:13]), CopyOptions(families="f:g,g:f")
    )
    assert {row.seq: row.family for row in swapped_df.collect()} == {12: "g", 13: "f"}


@pytest.mark.parametrize("versions", [2, ALL_VERSIONS])
def test_scans_match_reference_implementation(spark, either_plans, versions):
    cells = random_cells(random.Random(versions), 1500)
    cells_df = create_cell_df(spark, cells)
    expected_ranked = Counter(
        (*cell, rank)
        for cell, rank in brute.rank_versions(brute.live(cells))
        if rank <= versions
    )
    assert collect_rows(rank_live_versions(cells_df, versions)) == expected_ranked

    deduplicated = brute.deduplicate_cells(cells)
    puts = brute.get_latest_versions(
        [cell for cell in deduplicated if cell.cell_type == "Put"], versions
    )
    non_puts = [cell for cell in deduplicated if cell.cell_type != "Put"]
    assert collect_cells(standing_cells(cells_df, versions)) == Counter(puts + non_puts)


def test_version_limit_above_window_group_limit_threshold_applies_to_hot_columns(
    spark, large_table_plans
):
    cells = random_cells(random.Random(0), 1500)
    with session_settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 4}):
        limited_df = rank_live_versions(create_cell_df(spark, cells), 5)
        assert collect_cells(limited_df) == Counter(
            brute.get_latest_versions(brute.live(cells), 5)
        )
