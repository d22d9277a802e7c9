"""Estimates for migration planning. They are checked against error bounds, so have no SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellferry.operators.estimates import (
    estimate_daily_row_counts,
    estimate_put_overlap,
    estimate_row_size_quantiles,
    estimate_hot_rows,
    sampled_split_points,
)
from cellferry.plans.durations import DurationModel, get_timed_attempts
from cellferry.queries.move import SOURCE, TARGET, select_output, source_cells
from cellferry.sources.files import new_scratch_folder
from cellferry.sources.inputs import TASK_HISTORY_SCHEMA
from cellferry.sources.stores import Store


def approx_put_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of rows a raw copy would write per family and day."""
    return estimate_daily_row_counts(source_cells(spark, data_dir))


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row keys that split the source into 64 ranges with roughly equal stored cell counts."""
    split_points = sampled_split_points(
        source_cells(spark, data_dir), ranges=64, tolerance=0.002
    )
    return select_output(split_points, "cut_no", "key_hex")


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail row size quantiles per family, for tuning fetch and batch sizes."""
    return estimate_row_size_quantiles(
        source_cells(spark, data_dir), permilles=[500, 900, 990, 999]
    )


def approx_hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot rows holding roughly 0.2% or more of all stored cells. Salting cannot fix this skew."""
    hot_rows = estimate_hot_rows(source_cells(spark, data_dir), share=0.002)
    return select_output(hot_rows, "row_hex", "stored_cells")


def approx_copy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap between source and target per family."""
    store = Store(spark, data_dir)
    return estimate_put_overlap(store.cells(SOURCE), store.cells(TARGET))


def task_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a task duration model on past runs, to plan split counts and maintenance windows.

    Every fifth attempt is held out of training. The model is saved and its error logged. Returns the
    actual and predicted durations, in seconds, for the holdout set.
    """
    attempts = get_timed_attempts(
        Store(spark, data_dir).read("task_history", TASK_HISTORY_SCHEMA)
    )
    is_holdout = col("attempt_id") % 5 == 0
    model = DurationModel.fit(attempts.where(~is_holdout))
    model.save(new_scratch_folder(spark, "task_duration_model"))
    predictions = model.predict(attempts.where(is_holdout))
    model.errors(predictions)
    return predictions.select("attempt_id", "duration_s", "predicted_s")
