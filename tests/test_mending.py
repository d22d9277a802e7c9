"""Tests for recopying mismatched rows: reported verdicts and the number of source scans."""

from cellferry import CellTable
from cellferry.jobs.repair import recopy_mismatched_rows
from cellferry.operators.compare import find_comparison_hot_spots
from cellferry.operators.skew import HotSpots, materialize_sample
from cellferry.settings import (
    HOT_KEY_MIN_INPUT_BYTES,
    HOT_KEY_MIN_ROWS,
    session_settings,
)
from tests.brute_force import Cell
from tests.helpers import create_cell_df, collect_cells, with_row_counter


def test_counts_verdicts_with_null_keys_and_duplicate_cells(
    spark, folder, either_plans
):
    keys = [b"equal", b"changed", b"missing", None]
    cells = [Cell(i, key, "d", b"q", 1) for i, key in enumerate(keys)]
    versioned_cells = [Cell(i, b"equal", "d", b"deep", i) for i in range(10, 110)]
    drifted_cells = [
        cells[0],
        cells[1]._replace(cell_value=b""),
        Cell(9, b"extra", "d", b"q", 1),
    ]
    source_df = create_cell_df(spark, cells * 2 + versioned_cells)
    target = CellTable(spark, folder / "target")
    target.put(create_cell_df(spark, drifted_cells + versioned_cells))
    result = recopy_mismatched_rows(source_df, target, ["d"], folder / "report")
    assert result.before.verdict_counts == {
        "equal": 1,
        "different": 1,
        "only_source": 2,
        "only_target": 1,
    }
    assert result.after.verdict_counts == {
        "equal": 3,
        "only_source": 1,
        "only_target": 1,
    }
    stored_cells = collect_cells(target.read())
    assert not recopy_mismatched_rows(
        source_df, target, ["d"], folder / "report"
    ).after.passed
    assert collect_cells(target.read()) == stored_cells


def test_empty_tables_pass_verification(spark, folder, either_plans):
    target = CellTable(spark, folder / "target")
    target.create()
    result = recopy_mismatched_rows(
        create_cell_df(spark, []), target, None, folder / "report"
    )
    assert result.before.verdict_counts == result.after.verdict_counts == {}
    assert result.after.passed


def test_scans_source_for_one_sample_one_copy_and_two_verifications(spark, folder):
    cells = [Cell(i, bytes([i]), "d", b"q", 1) for i in range(50)]
    rows_read = spark.sparkContext.accumulator(0)
    target = CellTable(spark, folder / "target")
    target.put(create_cell_df(spark, cells[:20]))
    with session_settings(spark, {HOT_KEY_MIN_INPUT_BYTES.key: 0}):
        assert recopy_mismatched_rows(
            with_row_counter(create_cell_df(spark, cells), rows_read),
            target,
            None,
            folder / "report",
        ).after.passed
    assert rows_read.value == 4 * len(cells)


def test_single_sample_distinguishes_cell_count_skew_from_value_size_skew(spark):
    cells_df = spark.range(30_000, numPartitions=4).selectExpr(
        "id AS seq",
        "binary(CASE WHEN id < 10000 THEN 'wide' WHEN id < 10020 THEN 'heavy' ELSE string(id) END) AS row_key",
        "'d' AS family",
        "binary(string(id)) AS qualifier",
        "0L AS ts",
        "'Put' AS cell_type",
        "binary(repeat('v', IF(id BETWEEN 10000 AND 10019, 200000, 1))) AS cell_value",
    )
    with session_settings(
        spark, {HOT_KEY_MIN_INPUT_BYTES.key: 0, HOT_KEY_MIN_ROWS.key: 250}
    ):
        sample_df = materialize_sample(cells_df)
        assert "cell_value" not in sample_df.columns and sample_df.count() < 4000
        assert HotSpots.of(sample_df) == HotSpots.of(cells_df)
        assert HotSpots.of(sample_df).rows.row_keys == {b"wide", b"heavy"}
        assert find_comparison_hot_spots(sample_df, sample_df).rows.row_keys == {
            b"wide"
        }
