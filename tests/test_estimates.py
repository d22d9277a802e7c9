"""Tests that estimates match exact values within their stated error bounds."""

import math
import os
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from cellferry import Store
from cellferry.model import DAY_MS
from cellferry.operators.estimates import (
    estimate_daily_row_counts,
    estimate_put_overlap,
    estimate_hot_rows,
    sampled_split_points,
)
from cellferry.plans.durations import DurationModel, get_timed_attempts
from cellferry.queries import estimates
from cellferry.sources.inputs import TASK_HISTORY_SCHEMA
from tests import brute_force as brute
from tests.helpers import read_cells, read_rows, collect_rows


def is_quantile(
    value, sorted_values: list, probability: float, tolerance: float
) -> bool:
    lower_rank, upper_rank = (
        search(sorted_values, value) / len(sorted_values)
        for search in (bisect_left, bisect_right)
    )
    return (
        lower_rank < upper_rank
        and lower_rank - tolerance <= probability <= upper_rank + tolerance
    )


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def approx_fraction(fraction: float):
    return pytest.approx(fraction, abs=0.03)


def generate_puts(spark, start: int, end: int, key_expr: str = "id"):
    return spark.range(start, end).selectExpr(
        f"binary(lpad({key_expr}, 9, '0')) AS row_key",
        "'d' AS family",
        "binary('') AS qualifier",
        "0L AS ts",
        "'Put' AS cell_type",
        "binary('') AS cell_value",
    )


def test_row_counts(spark, tables_dir):
    keys_by_group = defaultdict(list)
    for cell in read_cells(tables_dir):
        keys_by_group[cell.family, cell.ts // DAY_MS].append(cell.row_key)
    result = {
        row[:2]: row[2:]
        for row in estimates.approx_put_count(spark, tables_dir).collect()
    }
    assert result == {
        group: (len(keys), about(len(set(keys))))
        for group, keys in keys_by_group.items()
    }


def test_split_points(spark, tables_dir):
    keys = sorted(cell.row_key for cell in read_cells(tables_dir))
    split_points = sorted(estimates.approx_split_points(spark, tables_dir).collect())
    assert [point.cut_no for point in split_points] == list(range(1, 64))
    assert all(
        is_quantile(bytes.fromhex(point.key_hex), keys, point.cut_no / 64, 0.002)
        for point in split_points
    )


def test_size_quantiles(spark, tables_dir):
    cells = read_cells(tables_dir)
    quantiles = estimates.approx_size_quantiles(spark, tables_dir).collect()
    assert len(quantiles) == 4 * len({cell.family for cell in cells})
    for family, permille, row_bytes in quantiles:
        sizes = sorted(
            brute.weights(cell for cell in cells if cell.family == family).values()
        )
        assert is_quantile(row_bytes, sizes, permille / 1000, 0.0005)


def test_hot_rows(spark, tables_dir):
    cell_counts = Counter(cell.row_key.hex().upper() for cell in read_cells(tables_dir))
    hot_rows = dict(estimates.approx_hot_rows(spark, tables_dir).collect())
    tolerance = 0.001 * cell_counts.total()
    assert {key for key, count in cell_counts.items() if count >= 2 * tolerance} <= set(
        hot_rows
    )
    assert all(
        cell_counts[key] >= tolerance and abs(count - cell_counts[key]) <= tolerance
        for key, count in hot_rows.items()
    )


def test_copy_drift(spark, tables_dir):
    source_puts, target_puts = (
        {cell[1:] for cell in read_cells(tables_dir, name) if cell.cell_type == "Put"}
        for name in ("source_cells", "target_cells")
    )
    source_counts, target_counts, intersection_counts, union_counts = (
        Counter(put[1] for put in puts)
        for puts in (
            source_puts,
            target_puts,
            source_puts & target_puts,
            source_puts | target_puts,
        )
    )
    assert {
        row[0]: row[1:]
        for row in estimates.approx_copy_drift(spark, tables_dir).collect()
    } == {
        family: (
            about(source_counts[family]),
            about(target_counts[family]),
            approx_fraction(intersection_counts[family] / union_count),
        )
        for family, union_count in union_counts.items()
    }


def test_sketches_stay_accurate_when_saturated(spark):
    source_df = generate_puts(spark, 0, 600_000)
    target_df = generate_puts(spark, 300_000, 1_000_000)
    assert estimate_daily_row_counts(source_df).first().put_rows == about(600_000)
    assert estimate_put_overlap(source_df, target_df).first()[1:] == (
        about(600_000),
        about(700_000),
        approx_fraction(0.3),
    )


def test_estimates_stay_accurate_with_small_sample_fraction(spark):
    skewed_key_expr = "CASE WHEN id < 300000 THEN 0 WHEN id < 319000 THEN 1 ELSE id END"
    cells_df = generate_puts(spark, 0, 900_000, skewed_key_expr)
    ((hot_key, cell_count),) = estimate_hot_rows(cells_df, share=0.05).collect()
    assert int(hot_key) == 0 and cell_count == pytest.approx(
        300_000, abs=0.025 * 900_000
    )
    split_points = [
        int(key)
        for _, key in sorted(
            sampled_split_points(cells_df, ranges=4, tolerance=0.02).collect()
        )
    ]
    assert split_points == [
        0,
        pytest.approx(450_000, abs=18_000),
        pytest.approx(675_000, abs=18_000),
    ]


def test_duration_model_beats_constant_baseline_on_holdout_set(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
    durations = {
        row["attempt_id"]: row["duration_s"]
        for row in read_rows(data_dir, "task_history")
        if row["status"] == "SUCCEEDED" and 0 < (row["duration_s"] or 0) < math.inf
    }
    baseline = statistics.geometric_mean(
        duration for attempt_id, duration in durations.items() if attempt_id % 5
    )
    holdout_rows = estimates.task_duration_model(spark, data_dir).collect()
    assert sorted(row[:2] for row in holdout_rows) == sorted(
        item for item in durations.items() if item[0] % 5 == 0
    )
    model_error = math.hypot(
        *(math.log(row.predicted_s / row.duration_s) for row in holdout_rows)
    )
    assert model_error < 0.35 * math.hypot(
        *(math.log(baseline / row.duration_s) for row in holdout_rows)
    )


def test_predicted_durations_are_finite_and_positive_for_edge_case_features(
    spark, awkward_dir
):
    predictions = estimates.task_duration_model(spark, awkward_dir).collect()
    assert predictions and all(0 < row.predicted_s < math.inf for row in predictions)


@pytest.mark.parametrize("examples", [0, 1000])
def test_model_save_and_load_preserves_predictions(spark, data_dir, folder, examples):
    attempts_df = get_timed_attempts(
        Store(spark, data_dir).read("task_history", TASK_HISTORY_SCHEMA)
    )
    planned_tasks_df = attempts_df.selectExpr(
        "input_bytes",
        "input_rows",
        "scanner_caching",
        "salt_bytes",
        "'unseen.example' AS host",
    )
    model = DurationModel.fit(attempts_df.limit(examples))
    model.save(folder)
    assert collect_rows(
        DurationModel.load(folder).predict(planned_tasks_df)
    ) == collect_rows(model.predict(planned_tasks_df))
