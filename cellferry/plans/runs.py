"""Aggregate the task attempts of past copy runs into run summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    when,
)

from cellferry.functions.numbers import sum_or_zero

SUCCEEDED = "SUCCEEDED"
RUNNING = "RUNNING"


def summarize_runs(attempts: DataFrame) -> DataFrame:
    """Return each run's outcome and counters. Each task counts once, using its first successful attempt."""
    is_successful = col("status") == SUCCEEDED
    is_done = col("done")
    tasks = attempts.groupBy("run_id", "task_no").agg(
        count_distinct("attempt_id").alias("attempts"),
        bool_or(is_successful).alias("done"),
        bool_or(col("status") == RUNNING).alias("running"),
        min_by("put_rows", when(is_successful, col("attempt_id"))).alias("put_rows"),
    )
    outcome = (
        when(bool_and(is_done), "succeeded")
        .when(bool_or(~is_done & col("running")), "running")
        .otherwise("failed")
    )
    return tasks.groupBy("run_id").agg(
        outcome.alias("outcome"),
        count("*").alias("tasks"),
        count_if(is_done).alias("done_tasks"),
        F.sum("attempts").alias("attempts"),
        sum_or_zero("put_rows").alias("put_rows"),
    )
