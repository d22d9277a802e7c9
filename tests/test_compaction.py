"""Tests that compaction accounts for every stored cell and classifies each one exactly once."""

import random
from collections import Counter

import pytest

from cellferry import CellTable
from cellferry.jobs.compaction import _rank_put_versions, compact
from cellferry.operators.skew import HotSpots
from cellferry.plans.families import FamilySettings
from cellferry.sources.files import get_shared_folder
from cellferry.sources.inputs import FAMILY_SCHEMA, create_literal_df
from tests import brute_force as brute
from tests.awkward_tables import random_cells
from tests.brute_force import Cell
from tests.helpers import (
    create_cell_df,
    collect_cells,
    with_row_counter,
    count_plan_operators,
    collect_rows,
)

NOW_MS = 1050


@pytest.fixture
def table(spark, folder) -> CellTable:
    return CellTable(spark, folder / "table")


@pytest.fixture
def settings(spark) -> FamilySettings:
    return FamilySettings.of(
        create_literal_df(spark, [("t", "d", 2, 1)], FAMILY_SCHEMA)
    )


def test_report_accounts_for_every_stored_cell(
    spark, folder, table, settings, either_plans
):
    rng = random.Random(3)
    cell_types = ["Put"] * 6 + ["Delete"]
    hot_cells = [
        Cell(-i, b"deep", "d", b"q", rng.randrange(300), rng.choice(cell_types), b"v")
        for i in range(400)
    ]
    cells = [
        cell._replace(seq=i)
        for i, cell in enumerate(random_cells(rng, 400) + hot_cells)
    ]
    cells += cells[::5]
    statuses = {
        cell: "deleted" if cell.cell_type == "Put" else "marker"
        for cell in brute.deduplicate_cells(cells)
    }
    for put, version_rank in brute.rank_versions(brute.live(cells)):
        retention_status = (
            "expired"
            if put.ts < NOW_MS - 1000
            else "old_version" if version_rank > 2 else "kept"
        )
        statuses[put] = retention_status if put.family == "d" else "kept"
    overwritten = [
        (cell, "overwritten")
        for cell in (Counter(cells) - Counter(list(statuses))).elements()
    ]
    counts, sizes = Counter(), Counter()
    for cell, reason in [*statuses.items(), *overwritten]:
        counts[cell.family, reason] += 1
        sizes[cell.family, reason] += cell.size

    table.append(create_cell_df(spark, cells))
    result = compact(table, settings, NOW_MS, folder / "report")
    assert collect_rows(result.fates) == Counter(
        (*cell[:-1], cell.size, status) for cell, status in statuses.items()
    )
    assert collect_rows(result.dropped) == Counter(
        (*key, counts[key], sizes[key]) for key in counts if key[1] != "kept"
    )
    assert collect_cells(table.read()) == Counter(
        cell for cell, status in statuses.items() if status == "kept"
    )
    assert not get_shared_folder(spark).names("_draft-*")


def test_cells_with_null_fields_are_retained_or_reported_as_dropped(
    spark, folder, table, settings
):
    put = Cell(0, b"r", "d", b"q", NOW_MS, "Put", b"v")
    retained = [
        put._replace(seq=i, **{name: None})
        for i, name in enumerate(["row_key", "family", "qualifier", "ts"])
    ]
    delete_marker = Cell(4, None, "e", b"q", 1, "Delete")
    null_type_cell = put._replace(seq=5, cell_type=None)
    table.append(
        create_cell_df(spark, [*retained, delete_marker, delete_marker, null_type_cell])
    )
    dropped_df = compact(table, settings, NOW_MS, folder / "report").dropped
    assert collect_cells(table.read()) == Counter(retained)
    expected = [
        ("d", "overwritten", 1, put.size),
        ("e", "marker", 1, None),
        ("e", "overwritten", 1, None),
    ]
    assert collect_rows(dropped_df) == Counter(expected)


def test_missing_table_raises_and_empty_table_stays_empty(folder, table, settings):
    with pytest.raises(FileNotFoundError):
        compact(table, settings, NOW_MS, folder / "report")
    assert not table.location.exists()
    table.create()
    result = compact(table, settings, NOW_MS, folder / "report")
    assert (
        result.fates.isEmpty() and result.dropped.isEmpty() and table.read().isEmpty()
    )


def test_scans_table_once_for_puts_and_once_for_other_cells(
    spark, folder, table, settings, monkeypatch
):
    table.put(
        create_cell_df(
            spark,
            [
                Cell(i, b"r", "d", b"q", i, "Put" if i % 9 else "Delete")
                for i in range(100)
            ],
        )
    )
    rows_read = spark.sparkContext.accumulator(0)
    cells_df = with_row_counter(table.read(), rows_read)
    monkeypatch.setattr(table, "read", lambda: cells_df)
    compact(table, settings, NOW_MS, folder / "report")
    assert rows_read.value == 2 * 100


def test_ranking_put_versions_uses_one_shuffle_and_one_sort(spark):
    ranked_df = _rank_put_versions(
        create_cell_df(spark, [Cell(i, b"r", "d", b"q", i) for i in range(3)]),
        HotSpots(),
    )
    assert (
        count_plan_operators(ranked_df, "Exchange")
        == count_plan_operators(ranked_df, "Sort")
        == 1
    )
