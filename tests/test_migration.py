"""Tests for post-migration verification: lost edit detection and how much of the target is compared."""

from pyspark.sql.functions import col

from cellferry import CopyOptions, Store
from cellferry.jobs import migration
from tests.brute_force import Cell
from tests.helpers import create_cell_df, write_rows


def test_successful_migration_verification_skips_bulk_copied_cells(
    spark, folder, tmp_path, monkeypatch
):
    write_rows(
        tmp_path / "source.parquet",
        [Cell(i, b"%d" % i, "d", b"q", 1, "Put", b"old") for i in range(500)],
    )
    write_rows(
        tmp_path / "feed/1.parquet",
        [Cell(i, b"%d" % i, "d", b"q", 1, "Put", b"new") for i in range(3)],
    )
    compared_counts = []
    original_lost_edits = migration.lost_edits

    def lost_edits_spy(edits, target):
        compared_counts.append(target.count())
        return original_lost_edits(edits, target)

    monkeypatch.setattr(migration, "lost_edits", lost_edits_spy)
    result = migration.migrate(
        *map(Store(spark, folder).table, ("source", "feed", "target")), CopyOptions()
    )
    assert (result.rows_copied, result.edits_forwarded, result.passed) == (500, 3, True)
    assert compared_counts == [3]


def test_edit_without_recent_cell_is_checked_against_older_cells(spark):
    def make_put(seq, row_key, value):
        return Cell(seq, row_key, "d", b"q", 1, "Put", value)

    edits = [
        make_put(i, key, b"edit")
        for i, key in enumerate([b"sent", b"undone", b"alike", b"stale", b"absent"])
    ]
    older = [
        make_put(1, b"sent", b"old"),
        make_put(2, b"alike", b"edit"),
        make_put(3, b"stale", b"old"),
    ]
    recent = [
        make_put(10, b"sent", b"edit"),
        make_put(11, b"undone", b"edit"),
        make_put(12, b"undone", b"later"),
    ]
    dfs = create_cell_df(spark, edits), create_cell_df(spark, older + recent)
    assert migration.count_lost_edits(*dfs, col("seq") >= 10) == 3
