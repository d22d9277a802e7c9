"""Tests for job output on disk: side outputs, file layouts, and rerun behavior."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import BooleanType

from cellferry import CellTable, CopyOptions, Store
from cellferry.jobs.compaction import compact
from cellferry.jobs.copy import (
    cells_to_write,
    copy_cells,
    copy_checked,
    copy_listed_rows,
    copy_retained,
    copy_raw_cells,
    redo_piece,
)
from cellferry.jobs.delivery import write_batches, write_region_files
from cellferry.jobs.fan_out import copy_to_new_tables
from cellferry.jobs.migration import migrate
from cellferry.jobs.repair import recopy, restore_markers, synchronize
from cellferry.jobs.restructure import (
    export_records,
    export_wide,
    import_records,
    merge_newest,
    resalt,
    split_by_family,
    split_by_key,
)
from cellferry.operators.skew import HotSpots
from cellferry.plans.families import FamilySettings
from cellferry.plans.shaping import CopyPartitioning
from cellferry.queries.move import FEBRUARY_1
from cellferry.queries.reshaping import POST_FIELDS
from cellferry.settings import session_settings
from cellferry.sources.inputs import (
    BYTES,
    FAMILY_SCHEMA,
    REGION_SCHEMA,
    ROW_EXPORT_SCHEMA,
    create_literal_df,
    schema_of,
)
from cellferry.sources.parts import read_latest
from tests import brute_force as brute
from tests.awkward_tables import random_cells
from tests.brute_force import Cell
from tests.helpers import (
    create_cell_df,
    collect_cells,
    count_cells_ignoring_seq,
    read_regions,
    collect_rows,
    write_rows,
)

CELLS = random_cells(random.Random(7), 800)


@pytest.fixture
def target(spark, folder) -> CellTable:
    return CellTable(spark, folder / "target")


@pytest.fixture
def only_family_d(spark) -> FamilySettings:
    return FamilySettings.of(
        create_literal_df(spark, [("t", "d", 1, None)], FAMILY_SCHEMA)
    )


def read_parquet_files(folder: Path) -> list[list[dict]]:
    return [
        pq.ParquetFile(path).read().to_pylist() for path in folder.rglob("*.parquet")
    ]


def test_copy_listed_rows_reports_missing_keys(spark, target, folder):
    keys_df = create_literal_df(
        spark, [(b"ab",), (b"a",), (b"a",), (None,)], schema_of(row_key=BYTES)
    )
    source_df = create_cell_df(
        spark, [Cell(1, b"ab", "d", b"q", 1), Cell(2, b"c", "d", b"q", 1)]
    )
    load = copy_listed_rows(
        source_df, keys_df, target, folder / "missing", CopyOptions(salt_bytes=1)
    )
    assert load.counters.row_keys == 1
    assert collect_rows(read_latest(folder / "missing")) == Counter([(b"a",)])


def test_raw_copy_returns_cell_count_and_rejects_rerun(spark, target):
    source_df = create_cell_df(spark, CELLS)
    assert copy_raw_cells(source_df, target, CopyOptions()) == len(CELLS)
    with pytest.raises(FileExistsError):
        copy_raw_cells(source_df, target, CopyOptions())
    assert collect_cells(target.read()) == Counter(CELLS)


def test_copy_checked_quarantines_invalid_cells_unchanged(
    spark, target, folder, only_family_d
):
    cells = {
        "ok": Cell(1, b"k" * 32_763, "d", b"q", 0, "Put", bytes(65_536)),
        "bad_key": Cell(2, b"k" * 32_764, "x", b"q", -1),
        "unknown_family": Cell(3, b"k", "D", b"q", -1),
        "negative_ts": Cell(4, b"k", "d", b"q", -1, "Put", bytes(65_537)),
        "too_large": Cell(5, b"k", "d", b"r", 1, "Put", bytes(65_537)),
    }
    source_df = create_cell_df(spark, cells.values())
    result = copy_checked(
        source_df, target, folder / "refused", only_family_d, CopyOptions(salt_bytes=4)
    )
    assert result.verdict_counts == dict.fromkeys(cells, 1)
    valid_cell = cells.pop("ok")
    assert collect_cells(target.read()) == Counter(
        [
            valid_cell._replace(
                row_key=brute.salt(valid_cell.row_key, 4) + valid_cell.row_key
            )
        ]
    )
    assert collect_rows(read_latest(folder / "refused")) == Counter(
        (*cell, reason) for reason, cell in cells.items()
    )


def test_copy_retained_reports_undeclared_families(
    spark, target, folder, only_family_d
):
    result = copy_retained(
        create_cell_df(spark, CELLS), target, folder / "report", only_family_d, now_ms=0
    )
    expected = Counter(cell.family for cell in CELLS if cell.family != "d")
    assert dict(result.undeclared_families.collect()) == expected


def test_split_by_family_writes_one_table_per_family(spark, folder):
    tables = split_by_family(create_cell_df(spark, CELLS), folder)
    actual = {
        row.family: collect_cells(tables.table(row.table).read())
        for row in tables.figures.collect()
    }
    live_cells = brute.live(CELLS)
    families = {cell.family for cell in live_cells}
    assert actual == {
        name: Counter(cell for cell in live_cells if cell.family == name)
        for name in families
    }


def test_split_by_key_is_idempotent_and_creates_empty_shards(spark, folder):
    split_points = [b"b", b"c", b"tag:m"]
    split_by_key(create_cell_df(spark, CELLS), split_points, folder)
    tables = split_by_key(create_cell_df(spark, CELLS), split_points, folder)
    for shard in range(4):
        expected = [
            c
            for c in brute.deduplicate_cells(CELLS)
            if sum(point <= c.row_key for point in split_points) == shard
        ]
        assert collect_cells(tables.table(shard).read()) == Counter(expected)


def test_merge_reports_cells_discarded_in_conflicts(spark, target, folder):
    source_cells = [
        Cell(1, b"a", "d", b"q", 5, "Put", b"x"),
        Cell(2, b"b", "d", b"q", 1, "Put", b"same"),
    ]
    target_cells = [
        Cell(2, b"a", "d", b"q", 5, "Put", None),
        Cell(1, b"b", "d", b"q", 9, "Put", b"same"),
    ]
    merge_newest(
        create_cell_df(spark, source_cells),
        create_cell_df(spark, target_cells),
        target,
        folder / "losers",
    )
    merged = collect_cells(target.read())
    assert count_cells_ignoring_seq(merged) == count_cells_ignoring_seq(
        [source_cells[0], target_cells[1]]
    )
    assert len({cell.seq for cell in merged}) == 2
    assert collect_rows(read_latest(folder / "losers")) == Counter(
        [(*target_cells[0][1:], "target")]
    )


def test_resalt_quarantines_salt_only_keys(spark, target, folder):
    salt_only_cell = Cell(1, b"xx", "d", b"q", 1)
    colliding_cells = [Cell(2, b"xxk", "d", b"q", 1), Cell(3, b"yyk", "d", b"q", 1)]
    resalt(
        create_cell_df(spark, [salt_only_cell, *colliding_cells]),
        target,
        folder / "short",
        old_bytes=2,
        new_bytes=3,
    )
    assert collect_cells(target.read()) == Counter(
        [colliding_cells[1]._replace(row_key=brute.salt(b"k", 3) + b"k")]
    )
    assert collect_cells(read_latest(folder / "short")) == Counter([salt_only_cell])


def test_exported_records_are_in_storage_order_and_round_trip(
    spark, either_plans, target, folder
):
    export = export_records(
        create_cell_df(spark, CELLS), folder / "export", versions=2, max_cells=7
    )
    expected = sorted(
        brute.get_latest_versions(brute.live(CELLS), 2),
        key=lambda cell: (cell.column, -cell.ts),
    )
    records = export.records.orderBy("row_key", "piece").collect()
    assert [(record.row_key, *cell) for record in records for cell in record.cells] == [
        (*cell.column, cell.ts, cell.cell_value) for cell in expected
    ]
    assert all(
        len(record.cells) == 7
        for record, next_record in zip(records, records[1:])
        if next_record.piece
    )
    assert export.row_keys == len(brute.weights(expected))
    load = import_records(export.records, target, folder / "rejected")
    assert count_cells_ignoring_seq(
        collect_cells(load.cells)
    ) == count_cells_ignoring_seq(cell for cell in expected if cell.row_key)
    rejected_df = read_latest(folder / "rejected").drop("record_id", "position")
    assert collect_rows(rejected_df) == Counter(
        (*cell.column, cell.ts, cell.cell_value, "no_row_key")
        for cell in expected
        if not cell.row_key
    )


def test_import_quarantines_malformed_elements_with_reason(spark, target, folder):
    valid_element = ("d", b"", 1, None)
    elements = [
        valid_element,
        None,
        (None, b"q", 1, b""),
        ("d", None, 1, b""),
        ("d", b"q", None, b""),
    ]
    records = [
        (1, b"k", elements),
        (1, b"k", elements),
        (2, b"", [valid_element]),
        (3, None, None),
    ]
    load = import_records(
        create_literal_df(spark, records, ROW_EXPORT_SCHEMA),
        target,
        folder / "rejected",
    )
    assert load.counters.cells == 1
    assert collect_rows(
        read_latest(folder / "rejected").select("record_id", "reason")
    ) == Counter(
        [
            (1, "null_element"),
            (1, "no_family"),
            (1, "no_qualifier"),
            (1, "no_ts"),
            (2, "no_row_key"),
        ]
    )


def test_wide_export_counts_undecodable_values(spark, folder):
    # The text value is deliberately truncated in the middle of a UTF-8 sequence.
    cells = [
        Cell(1, b"p", "d", b"text", 1, "Put", b"\xc5"),
        Cell(2, b"p", "stats", b"likes", 2, "Put", b"12"),
        Cell(3, b"p", "d", b"lang", 3, "Put", None),
        Cell(4, b"p", "d", b"author", 4, "Put", b"me"),
    ]
    export = export_wide(create_cell_df(spark, cells), POST_FIELDS, folder)
    assert export.undecoded_values == 2
    assert collect_rows(export.rows) == Counter(
        [(b"p", "me", None, None, None, None, 4)]
    )


def test_batches_contain_complete_rows_in_key_order(
    spark, awkward_dir, folder, tmp_path
):
    store = Store(spark, awkward_dir)
    cells = brute.live(CELLS)
    regions = store.regions("source_cells"), store.regions("target_cells")
    batches = write_batches(
        create_cell_df(spark, cells), *regions, folder, batch_rows=3
    )

    batch_by_key, all_keys = {}, sorted(brute.weights(cells))
    for region in read_regions(awkward_dir):
        keys = [
            key
            for key in all_keys
            if brute.holds(region["start_key"], region["stop_key"], key)
        ]
        batch_by_key |= {
            key: (region["region_id"], index // 3) for index, key in enumerate(keys)
        }
    actual = collect_rows(batches.rows.select("seq", "region_id", "batch_no"))
    assert actual == Counter((cell.seq, *batch_by_key[cell.row_key]) for cell in cells)
    for rows in read_parquet_files(tmp_path):
        assert len({row["target_host"] for row in rows}) == 1
        assert rows == sorted(rows, key=lambda row: row["row_key"])


def test_region_files_are_sorted_and_listed_in_manifest(
    spark, awkward_dir, folder, tmp_path
):
    regions = Store(spark, awkward_dir).regions("target_cells")
    manifest = write_region_files(
        create_cell_df(spark, brute.live(CELLS)), regions, folder
    ).collect()
    files = read_parquet_files(tmp_path / "files")
    for rows in files:
        assert len({row["family"] for row in rows}) == 1
        assert rows == sorted(
            rows, key=lambda row: (row["row_key"], row["qualifier"], -row["ts"])
        )
    manifest_entries = Counter(
        (row.family, row.cells, row.first_key, row.last_key) for row in manifest
    )
    assert manifest_entries == Counter(
        (f[0]["family"], len(f), f[0]["row_key"], f[-1]["row_key"]) for f in files
    )


def test_synchronize_leaves_only_blocked_cells_unresolved(spark, awkward_dir, folder):
    store = Store(spark, awkward_dir)
    source_df = store.cells("source_cells")
    target = store.table("target_cells").working_copy(folder / "t")
    first_run = synchronize(
        source_df, target, folder / "report", families=None, versions=3
    )
    synced_cells = collect_cells(target.read())
    second_run = synchronize(
        source_df, target, folder / "report", families=None, versions=3
    )
    assert first_run.load.counters.cells > 0 == second_run.load.counters.cells
    assert collect_rows(second_run.findings) == collect_rows(
        first_run.findings.where("action = 'blocked'")
    )
    assert collect_cells(target.read()) == synced_cells


def test_restore_markers_replaces_spurious_puts_and_is_idempotent(
    spark, target, folder
):
    delete_marker = Cell(1, b"a", "d", b"q", 5, "DeleteColumn")
    masked_put = Cell(1, b"a", "d", b"q", 4, "Put", b"v")
    genuine_put = Cell(3, b"b", "d", b"q", 5, "Put", b"")
    source_df = create_cell_df(
        spark,
        [delete_marker, genuine_put, genuine_put._replace(seq=4, cell_type="Delete")],
    )
    drifted_df = create_cell_df(
        spark, [masked_put, genuine_put, Cell(2, b"a", "d", b"q", 5, "Put", b"")]
    )
    repair = restore_markers(source_df, drifted_df, target)
    assert collect_rows(repair.findings.select("ts", "reason")) == Counter(
        [(5, "false_put"), (4, "hidden")]
    )
    assert restore_markers(source_df, target.read(), target).findings.isEmpty()
    assert count_cells_ignoring_seq(
        collect_cells(target.read()).elements()
    ) == count_cells_ignoring_seq([delete_marker, masked_put, genuine_put])


@pytest.mark.parametrize("salt_bytes", [0, 2])
def test_range_partitioned_files_do_not_overlap(spark, target, tmp_path, salt_bytes):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        copy_cells(
            create_cell_df(spark, CELLS),
            target,
            CopyOptions(salt_bytes=salt_bytes, ranged_files=True),
        )
    files = [
        [(row["family"].encode(), row["row_key"]) for row in rows]
        for rows in read_parquet_files(tmp_path)
    ]
    keys = [key for file in sorted(files) for key in file]
    assert (
        len(files) > 4
        and keys == sorted(keys)
        and len(keys) == len(brute.current(CELLS))
    )


def test_partitioned_copy_batches_by_unsalted_key_and_reruns_single_split(
    spark, target, tmp_path
):
    def create_regions_df(*rows: tuple):
        return create_literal_df(spark, rows, REGION_SCHEMA)

    target_regions_df = create_regions_df(
        (1, "t", b"", b"\x80", "low"), (2, "t", b"\x80", b"", None)
    )
    partitioning = CopyPartitioning(
        create_regions_df((5, "s", b"", b"", None)), target_regions_df, batch_rows=9
    )
    source_df = create_cell_df(spark, CELLS)
    options = CopyOptions(salt_bytes=1, region_split=1)
    placement_df = partitioning.placement(
        copy_cells(source_df, target, options, shaping=partitioning).cells
    )

    keys = sorted(brute.weights(brute.current(CELLS)))
    expected = {
        (
            brute.salt(key, 1) + key,
            split_index,
            row_index // 9,
            "low" if brute.salt(key, 1) < b"\x80" else "unknown",
        )
        for split_index, bounds in enumerate(brute.pieces(b"", b"", 2))
        for row_index, key in enumerate(
            key for key in keys if brute.holds(*bounds, key)
        )
    }
    assert (
        set(
            collect_rows(
                placement_df.select("row_key", "piece", "batch_no", "target_host")
            )
        )
        == expected
    )
    assert all(
        rows == sorted(rows, key=lambda row: row["row_key"])
        for rows in read_parquet_files(tmp_path)
    )

    original_cells = collect_cells(target.read())
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    rerun_load = redo_piece(
        source_df, target, options, partitioning, region_id=5, piece=1
    )
    assert (
        rerun_load.counters.row_keys
        == sum(split_index == 1 for _, split_index, _, _ in expected)
        > 0
    )
    assert count_cells_ignoring_seq(
        brute.deduplicate_cells(collect_cells(target.read()))
    ) == count_cells_ignoring_seq(original_cells)
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_fan_out_copies_match_standalone_copies(spark, either_plans, folder):
    options_per_copy = [
        CopyOptions(),
        CopyOptions(start_row=b"acct:2", families="old:d,d", versions=3, salt_bytes=2),
        CopyOptions(start_ts=0, end_ts=FEBRUARY_1, versions=2, all_cells=True),
        CopyOptions(families="absent"),
    ]
    source_df = create_cell_df(spark, CELLS)
    tables = [CellTable(spark, folder / f"t{i}") for i in range(len(options_per_copy))]
    counters_per_copy = copy_to_new_tables(
        source_df, list(zip(tables, options_per_copy, strict=True)), folder
    )
    expected = [
        collect_cells(cells_to_write(source_df, options, HotSpots()))
        for options in options_per_copy
    ]
    assert [collect_cells(table.read()) for table in tables] == expected
    assert [counters.cells for counters in counters_per_copy] == [
        cells.total() for cells in expected
    ]


def test_compaction_writes_single_self_contained_load(
    spark, folder, tmp_path, only_family_d
):
    write_rows(tmp_path / "original.parquet", CELLS)
    table = CellTable(spark, tmp_path / "original.parquet").working_copy(
        folder / "table"
    )
    first_run = compact(table, only_family_d, now_ms=0, report=folder / "report")
    retained = {cell for cell in brute.live(CELLS) if cell.family != "d"} | set(
        brute.current(CELLS)
    )
    assert collect_cells(table.read()) == Counter(retained)
    assert all("/table/part=000000/" in path for path in table.read().inputFiles())
    assert sum(row.cells for row in first_run.dropped.collect()) == len(CELLS) - len(
        retained
    )
    assert compact(
        table, only_family_d, now_ms=0, report=folder / "report"
    ).dropped.isEmpty()
    assert collect_cells(table.read()) == Counter(retained)


def test_recopy_selects_rows_by_prefix(spark, target):
    keys = [b"a", b"ab", b"b", b"b\xff", b"b\xff\xff", b"c", b"\xfe", b"\xff\x00"]
    prefixes = [(b"a", True), (b"b\xff", False), (b"\xff", False)]
    prefixes_df = create_literal_df(
        spark, prefixes, schema_of(prefix=BYTES, single_key=BooleanType())
    )
    load = recopy(
        create_cell_df(
            spark, [Cell(i, key, "d", b"q", 1) for i, key in enumerate(keys)]
        ),
        target,
        prefixes_df,
    )
    assert sorted(cell.row_key for cell in collect_cells(load.cells)) == [
        b"a",
        b"b\xff",
        b"b\xff\xff",
        b"\xff\x00",
    ]


def test_restarted_migration_preserves_edits_and_detects_lost_updates(
    spark, folder, tmp_path, target
):
    source_cell = Cell(7, b"a", "d", b"q", 1, "Put", b"copied")
    edit = Cell(3, b"a", "d", b"q", 1, "Put", b"edit")
    write_rows(tmp_path / "source.parquet", [source_cell])
    write_rows(tmp_path / "feed/1.parquet", [edit])
    store = Store(spark, folder)
    tables = store.table("source"), store.table("feed"), target
    for _ in range(2):
        result = migrate(*tables, CopyOptions())
        assert (result.rows_copied, result.edits_forwarded, result.passed) == (
            1,
            1,
            True,
        )
    target.put(create_cell_df(spark, [source_cell]))
    assert not migrate(*tables, CopyOptions()).passed
    with pytest.raises(ValueError, match="another move"):
        migrate(*tables, CopyOptions(salt_bytes=1))
