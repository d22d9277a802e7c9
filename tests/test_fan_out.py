"""Tests that fan-out copies match standalone copies without shuffling extra data."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    collect_list,
    input_file_name,
    regexp_extract,
    sort_array,
)

from cellferry import ALL_VERSIONS, CellTable, CopyOptions
from cellferry.jobs.fan_out import (
    _build_cells_per_copy,
    _get_shuffle_settings,
    copy_to_new_tables,
)
from cellferry.operators.skew import HotSpots
from cellferry.settings import (
    ADVISORY_PARTITION_BYTES,
    FAN_OUT_TASK_BYTES,
    session_settings,
    get_shuffle_partitions,
)
from tests import brute_force as brute
from tests.brute_force import Cell
from tests.helpers import (
    create_cell_df,
    collect_cells,
    count_plan_operators,
    get_query_plan,
    collect_rows,
)


def test_cells_are_exploded_per_copy_after_shuffle(spark):
    source_df = create_cell_df(spark, [Cell(i, b"r", "f", b"q", i) for i in range(9)])
    cells_df = _build_cells_per_copy(
        source_df,
        [CopyOptions(end_ts=i + 3, versions=i) for i in range(1, 4)],
        HotSpots(),
    )
    plan = get_query_plan(cells_df)
    assert plan.index("Generate") < plan.index("Exchange")
    assert (
        count_plan_operators(cells_df, "Exchange")
        == count_plan_operators(cells_df, "Sort")
        == 1
    )
    versions_df = cells_df.groupBy("copy_no").agg(sort_array(collect_list("ts")))
    assert dict(versions_df.collect()) == {0: [3], 1: [3, 4], 2: [3, 4, 5]}


def test_version_limit_applies_per_copy_on_hot_column(spark, folder, either_plans):
    rng = random.Random(0)
    cell_types = ["Put"] * 6 + ["Delete"]
    keys = [b"deep"] * 8 + [b"a", b"b"]
    cells = [
        Cell(i, rng.choice(keys), "f", b"q", rng.randrange(300), rng.choice(cell_types))
        for i in range(600)
    ]
    cells += [
        Cell(600, b"deep", "f", b"q", 40, "DeleteColumn"),
        Cell(601, b"a", "f", b"", 250, "DeleteFamily"),
    ]
    options_per_copy = [
        CopyOptions(start_ts=start, end_ts=end, versions=versions, all_cells=all_cells)
        for start, end, versions in [
            (0, 300, 1),
            (20, 60, 30),
            (100, 200, 3),
            (30, 200, ALL_VERSIONS),
        ]
        for all_cells in (False, True)
    ]
    copies = [
        (CellTable(spark, folder / f"copy_{i}"), options)
        for i, options in enumerate(options_per_copy)
    ]
    copy_to_new_tables(create_cell_df(spark, cells), copies, folder)
    for table, options in copies:
        scanned = (
            brute.deduplicate_cells(cells) if options.all_cells else brute.live(cells)
        )
        scanned = [
            cell for cell in scanned if options.start_ts <= cell.ts < options.end_ts
        ]
        puts = brute.get_latest_versions(
            [cell for cell in scanned if cell.cell_type == "Put"], options.versions
        )
        assert collect_cells(table.read()) == Counter(
            puts + [cell for cell in scanned if cell.cell_type != "Put"]
        )


@pytest.mark.parametrize(("size", "copies"), [(2000, 2), (4000, 6)])
def test_task_size_stays_bounded_as_cells_and_copies_increase(
    spark, folder, size, copies
):
    rng = random.Random(0)
    source = CellTable(spark, folder / "source")
    task_bytes = 300_000
    cells = [
        Cell(i, b"%d" % i, "f", b"q", 1, "Put", rng.randbytes(200)) for i in range(size)
    ]
    source.append(create_cell_df(spark, cells))
    tables = [CellTable(spark, folder / f"copy_{i}") for i in range(copies)]
    small_task_conf = {
        FAN_OUT_TASK_BYTES.key: task_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    with session_settings(spark, small_task_conf):
        copy_to_new_tables(
            source.read(), [(table, CopyOptions()) for table in tables], folder
        )
    task_id = regexp_extract(input_file_name(), r"/part-(\d+)", 1)
    cells_by_task = sum(
        (collect_rows(table.read().select(task_id)) for table in tables), Counter()
    )
    assert cells_by_task.total() == size * copies
    assert max(cells_by_task.values()) * 200 <= task_bytes


def test_partition_size_does_not_exceed_session_setting(spark):
    with session_settings(spark, {ADVISORY_PARTITION_BYTES: "1m"}):
        shuffle_settings = _get_shuffle_settings(create_cell_df(spark, []), 2)
    assert shuffle_settings[ADVISORY_PARTITION_BYTES] == 1 << 20
    assert shuffle_settings["spark.sql.shuffle.partitions"] == get_shuffle_partitions(
        spark
    )


def test_handles_null_keys_and_duplicates_and_restores_session_conf(spark, folder):
    cells = [Cell(1, None, "f", b"q", 1), Cell(2, b"", "f", b"q", 1)]
    copies = [
        (CellTable(spark, folder / name), CopyOptions(families=name))
        for name in ("f", "absent")
    ]
    original_conf = spark.conf.getAll
    counters_per_copy = copy_to_new_tables(
        create_cell_df(spark, cells * 2), copies, folder
    )
    assert [(counters.row_keys, counters.cells) for counters in counters_per_copy] == [
        (1, 2),
        (0, 0),
    ]
    assert [collect_cells(table.read()) for table, _ in copies] == [
        Counter(cells),
        Counter(),
    ]
    assert spark.conf.getAll == original_conf
