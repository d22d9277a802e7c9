"""Exact statistics on the tables and on past runs, used to choose copy options."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cellferry.model import ALL_VERSIONS
from cellferry.operators.profile import (
    summarize_cell_dispositions,
    profile_columns,
    dry_run,
    get_largest_rows,
    profile_stored_cells,
    compute_version_costs,
)
from cellferry.plans.load import forecast_volume
from cellferry.plans.runs import summarize_runs
from cellferry.queries.move import (
    JANUARY_15,
    SOURCE,
    TARGET,
    select_output,
    source_cells,
)
from cellferry.sources.inputs import TASK_HISTORY_SCHEMA
from cellferry.sources.stores import Store


def put_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a copy with default options, writing nothing.

    Returns the row, cell and byte counts that it would write, per family and in total.
    """
    return dry_run(source_cells(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source and target tables, to compare them before and after the migration.

    Returns one row per table, family and cell type. A table that doesn't match the cell schema is
    rejected.
    """
    store = Store(spark, data_dir)
    source, target = (
        store.cells(name).withColumn("table_name", lit(name))
        for name in (SOURCE, TARGET)
    )
    return profile_stored_cells(source.unionByName(target), "table_name")


def qualifier_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source's dynamic column qualifiers: usage, version counts and value sizes."""
    column_stats = profile_columns(source_cells(spark, data_dir))
    metric_cols = (
        "row_keys",
        "cells",
        "max_versions",
        "min_value_bytes",
        "max_value_bytes",
    )
    return select_output(column_stats, "family", "qualifier_hex", *metric_cols)


def widest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest rows. Range splitting cannot divide a single row."""
    rows = get_largest_rows(source_cells(spark, data_dir), count=100)
    return select_output(rows, "row_hex", "place", "bytes", "cells", "column_count")


def version_limit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume copied and the columns truncated at common version limits, per family."""
    return compute_version_costs(
        source_cells(spark, data_dir), [1, 2, 3, 5, 10, 100, ALL_VERSIONS]
    )


def cell_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all stored cells by disposition: included in a default copy, or why excluded."""
    return summarize_cell_dispositions(source_cells(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and row count of each past run, counting retried tasks once."""
    return summarize_runs(
        Store(spark, data_dir).read("task_history", TASK_HISTORY_SCHEMA)
    )


def write_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each family's daily write volume for the next 7 days from its 30-day linear trend."""
    return forecast_volume(
        source_cells(spark, data_dir), JANUARY_15, days=30, days_ahead=7
    )
