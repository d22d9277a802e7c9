"""Tests that resumed copies produce the same result as uninterrupted ones."""

import random
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import pytest

from cellferry import CellTable, CopyOptions, Store
from cellferry.jobs.instalments import (
    TimeWindows,
    copy_by_windows,
    get_completed_ranges,
    get_completed_windows,
    resume_copy,
)
from cellferry.model import DAY_MS
from cellferry.queries.move import JANUARY_15
from cellferry.sources.files import Draft
from cellferry.sources.inputs import STOPPED_TASK_SCHEMA, create_literal_df
from tests import brute_force as brute
from tests.awkward_tables import random_cells
from tests.helpers import (
    create_cell_df,
    collect_cells,
    count_cells_ignoring_seq,
    collect_rows,
    write_rows,
)

CELLS = random_cells(random.Random(3), 600)


@contextmanager
def stopped_while_writing_second_load() -> Iterator[None]:
    """Interrupt the job after the second load's files are written, just before they are published."""
    original_publish, published = Draft.publish, []

    def publish_once(draft, *folders):
        if published:
            raise KeyboardInterrupt
        published.append(original_publish(draft, *folders))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Draft, "publish", publish_once)
        yield


def test_restart_copies_only_incomplete_windows(spark, folder):
    source_df = create_cell_df(spark, CELLS)
    target = CellTable(spark, folder / "target")
    weeks = TimeWindows(JANUARY_15 - 7 * DAY_MS, count=4, length_ms=7 * DAY_MS)
    with stopped_while_writing_second_load():
        copy_by_windows(source_df, target, weeks, windows_per_load=2)
    assert sorted(row.window_no for row in get_completed_windows(target).collect()) == [
        0,
        1,
    ]

    assert len(copy_by_windows(source_df, target, weeks, windows_per_load=2)) == 1
    assert copy_by_windows(source_df, target, weeks) == []

    live_cells = brute.live(CELLS)
    expected = [
        brute.get_latest_versions(
            [
                cell
                for cell in live_cells
                if weeks.start_of(i) <= cell.ts < weeks.start_of(i + 1)
            ],
            1,
        )
        for i in range(weeks.count)
    ]
    assert count_cells_ignoring_seq(
        collect_cells(target.read()).elements()
    ) == count_cells_ignoring_seq(chain.from_iterable(expected))
    completed_windows = collect_rows(
        get_completed_windows(target).select("window_no", "row_keys")
    )
    assert completed_windows == Counter(
        enumerate(len(brute.weights(week_cells)) for week_cells in expected)
    )


def test_resumed_copy_recovers_from_second_interruption(spark, folder):
    source_df = create_cell_df(spark, CELLS)
    target = CellTable(spark, folder / "target")
    tasks = [
        (b"\x01", b"acct:3", "SUCCEEDED"),
        (b"acct:3", b"tag:", "KILLED"),
        (b"tag:", b"u", "SUCCEEDED"),
    ]
    attempts_df = create_literal_df(spark, tasks, STOPPED_TASK_SCHEMA)
    with stopped_while_writing_second_load():
        resume_copy(source_df, target, attempts_df, CopyOptions(), commit_at=[b"idx:"])
    assert collect_rows(get_completed_ranges(target).drop("copy_id")) == Counter(
        [(b"", b"\x01"), (b"acct:3", b"idx:")]
    )

    assert (
        len(
            resume_copy(
                source_df, target, attempts_df, CopyOptions(), commit_at=[b"idx:"]
            )
        )
        == 1
    )
    assert resume_copy(source_df, target, attempts_df, CopyOptions()) == []

    expected = [
        cell
        for cell in brute.current(CELLS)
        if not any(
            brute.holds(start, stop, cell.row_key) for start, stop, _ in tasks[::2]
        )
    ]
    assert count_cells_ignoring_seq(
        collect_cells(target.read()).elements()
    ) == count_cells_ignoring_seq(expected)


def test_checkpoints_are_scoped_to_source_and_options(spark, folder, tmp_path):
    first_cells = [
        brute.Cell(1, b"a", "d", b"q", JANUARY_15),
        brute.Cell(2, b"a", "stats", b"q", JANUARY_15),
    ]
    second_cells = [brute.Cell(1, b"b", "d", b"q", JANUARY_15)]
    write_rows(tmp_path / "first.parquet", first_cells)
    write_rows(tmp_path / "second.parquet", second_cells)
    store = Store(spark, folder)
    attempts_df = create_literal_df(spark, [], STOPPED_TASK_SCHEMA)

    def resume_family_copy(family: str) -> list:
        return resume_copy(
            store.cells("first"),
            store.table("resumed"),
            attempts_df,
            CopyOptions(families=family),
        )

    def run_windowed_copy(source_name: str) -> list:
        return copy_by_windows(
            store.cells(source_name),
            store.table("daily"),
            TimeWindows(JANUARY_15, count=1),
        )

    assert [len(resume_family_copy(family)) for family in ("d", "stats", "d")] == [
        1,
        1,
        0,
    ]
    assert [
        len(run_windowed_copy(source_name))
        for source_name in ("first", "second", "first")
    ] == [1, 1, 0]
    assert count_cells_ignoring_seq(
        collect_cells(store.cells("resumed"))
    ) == count_cells_ignoring_seq(first_cells)
    assert count_cells_ignoring_seq(
        collect_cells(store.cells("daily"))
    ) == count_cells_ignoring_seq(first_cells + second_cells)


def test_resumed_copy_commits_multiple_loads_by_default(spark, folder):
    attempts_df = create_literal_df(
        spark, [(b"\x01", b"acct:3", "SUCCEEDED")], STOPPED_TASK_SCHEMA
    )
    assert (
        len(
            resume_copy(
                create_cell_df(spark, CELLS),
                CellTable(spark, folder),
                attempts_df,
                CopyOptions(),
            )
        )
        == 2
    )
