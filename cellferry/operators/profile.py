"""Exact profiling of table contents and copy volume. Cell values are never shuffled."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    assert_true,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    length,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from cellferry.functions.cells import cell_size, has_cell_type, value_bytes
from cellferry.functions.numbers import sum_or_zero
from cellferry.model import COLUMN_KEY_FIELDS, PUT, TYPED_COORDINATE
from cellferry.operators.totals import (
    aggregate_with_empty_groups,
    compute_row_totals,
    volume_aggregates,
    with_cell_sizes,
)
from cellferry.operators.visibility import (
    get_current_cells,
    judged_puts,
    last_writes,
    live_cells,
    rank_live_versions,
    standing_cells,
)


def profile_stored_cells(cells: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute metrics over the raw cells, grouped by family, cell type and ``extra_group_cols``.

    Duplicate rows are counted, except in ``writes`` and ``row_keys``. The scan fails if a required
    field is null, which also detects an individual file with a missing column.
    """
    not_null_condition = " AND ".join(
        f"{name} IS NOT NULL" for name in ("seq", *TYPED_COORDINATE)
    )
    cells = cells.where(
        assert_true(expr(not_null_condition), "a cell lacks a required field").isNull()
    )
    group_cols = [*extra_group_cols, "family", "cell_type"]
    # Metric name -> (aggregate function, input expression). The same function merges partial results.
    metrics = {
        "stored_cells": (F.sum, lit(1)),
        "null_values": (F.sum, col("cell_value").isNull().cast("long")),
        "bytes": (F.sum, cell_size()),
        "max_value_bytes": (F.max, length("cell_value").cast("long")),
        "min_ts": (F.min, col("ts")),
        "max_ts": (F.max, col("ts")),
    }
    row_stats = cells.groupBy(*group_cols, "row_key").agg(
        count_distinct("seq").alias("writes"),
        *(aggregate(value).alias(name) for name, (aggregate, value) in metrics.items()),
    )
    stored_cells, *other_metrics = (
        aggregate(name).alias(name) for name, (aggregate, _) in metrics.items()
    )
    return row_stats.groupBy(*group_cols).agg(
        stored_cells,
        F.sum("writes").alias("writes"),
        F.count("*").alias("row_keys"),
        *other_metrics,
    )


def dry_run(cells: DataFrame) -> DataFrame:
    """Count the rows, cells and bytes that a default copy would write, per family and in ``total``."""
    family_scope = struct(lit("family").alias("count_scope"), "family")
    total_scope = struct(lit("total").alias("count_scope"), lit("").alias("family"))
    scoped_cells = get_current_cells(with_cell_sizes(cells)).select(
        "row_key", "bytes", inline(array(family_scope, total_scope))
    )
    required_groups = cells.sparkSession.range(1, numPartitions=1).select(
        inline(array(total_scope))
    )
    return aggregate_with_empty_groups(
        compute_row_totals(scoped_cells, *required_groups.columns),
        required_groups,
        *volume_aggregates(),
    )


def profile_columns(cells: DataFrame) -> DataFrame:
    """Compute row counts, version counts and value sizes of live cells per family and qualifier."""
    live_df = live_cells(cells.withColumn("length", value_bytes()).drop("cell_value"))
    column_stats = live_df.groupBy(*COLUMN_KEY_FIELDS).agg(
        F.count("*").alias("versions"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
    )
    return column_stats.groupBy("family", "qualifier").agg(
        F.count("*").alias("row_keys"),
        F.sum("versions").alias("cells"),
        F.max("versions").alias("max_versions"),
        F.min("shortest").alias("min_value_bytes"),
        F.max("longest").alias("max_value_bytes"),
    )


def get_largest_rows(cells: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` rows by deduplicated cell bytes, breaking ties by ascending row key."""
    row_totals = (
        compute_row_totals(
            standing_cells(with_cell_sizes(cells)), "family", "qualifier"
        )
        .groupBy("row_key")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.sum("cells").alias("cells"),
            F.count("*").alias("column_count"),
        )
    )
    sort_order = [desc("bytes"), asc("row_key")]
    rank = row_number().over(Window.orderBy(*sort_order)).alias("place")
    return (
        row_totals.orderBy(*sort_order)
        .limit(count)
        .select("row_key", rank, "bytes", "cells", "column_count")
    )


def compute_version_costs(cells: DataFrame, version_limits: Sequence[int]) -> DataFrame:
    """Count the cells and bytes a copy retains and the columns it truncates, per family and version limit."""
    version_rank = col("version_no")
    version_limit = col("versions")
    is_retained = version_rank <= version_limit
    return (
        rank_live_versions(with_cell_sizes(cells), max(version_limits) + 1)
        .withColumn("versions", explode(lit(sorted(set(version_limits)))))
        .groupBy("family", "versions")
        .agg(
            count_if(is_retained).alias("cells"),
            sum_or_zero(when(is_retained, col("bytes"))).alias("bytes"),
            count_if(version_rank - 1 == version_limit).alias("columns_cut"),
        )
    )


def summarize_cell_dispositions(cells: DataFrame) -> DataFrame:
    """Count stored cells and bytes per family by their disposition (``fate``) in a default copy.

    Only ``current`` cells are copied. The other dispositions are ``repeat`` (a duplicate write),
    ``overwritten``, ``marker``, ``family_deleted``, ``column_deleted``, ``version_deleted`` and
    ``old_version``.
    """
    cells = with_cell_sizes(cells)
    writes = cells.groupBy("seq", "family", "bytes").agg(F.count("*").alias("copies"))
    markers = last_writes(cells.where(~has_cell_type(PUT)))
    put_disposition = (
        when(col("family_marker_ts").isNotNull(), "family_deleted")
        .when(col("column_marker_ts").isNotNull(), "column_deleted")
        .when(col("version_marker_ts").isNotNull(), "version_deleted")
        .otherwise("old_version")
    )
    put_totals = (
        judged_puts(cells)
        .groupBy(*COLUMN_KEY_FIELDS, put_disposition.alias("put_fate"))
        .agg(
            F.count("*").alias("puts"),
            F.sum("bytes").alias("put_bytes"),
            max_by("bytes", "ts").alias("newest_bytes"),
        )
    )
    # Count every write as overwritten, then use offsetting entries to reclassify those that survive
    # deduplication. This avoids having to identify the overwritten writes individually.
    one = lit(1)
    size_bytes = col("bytes")
    duplicate_count = col("copies") - 1
    is_live = (col("put_fate") == "old_version").cast("int")
    overwritten = lit("overwritten")
    entry_dfs = [
        _explode_entries(
            writes,
            _disposition_entry(overwritten, one, size_bytes),
            _disposition_entry(
                lit("repeat"), duplicate_count, duplicate_count * size_bytes
            ),
        ),
        _explode_entries(
            markers,
            *_reclassification_entries(overwritten, lit("marker"), one, size_bytes),
        ),
        _explode_entries(
            put_totals,
            *_reclassification_entries(
                overwritten, col("put_fate"), col("puts"), col("put_bytes")
            ),
            *_reclassification_entries(
                col("put_fate"), lit("current"), is_live, is_live * col("newest_bytes")
            ),
        ),
    ]
    return (
        reduce(DataFrame.unionByName, entry_dfs)
        .groupBy("family", "fate")
        .agg(F.sum("cells").alias("cells"), F.sum("bytes").alias("bytes"))
        .where(col("cells") > 0)
    )


def _disposition_entry(
    disposition: Column, cell_count: Column, size_bytes: Column
) -> Column:
    return struct(
        disposition.alias("fate"),
        cell_count.cast("long").alias("cells"),
        size_bytes.alias("bytes"),
    )


def _reclassification_entries(
    old_disposition: Column,
    new_disposition: Column,
    cell_count: Column,
    size_bytes: Column,
) -> list[Column]:
    return [
        _disposition_entry(old_disposition, -cell_count, -size_bytes),
        _disposition_entry(new_disposition, cell_count, size_bytes),
    ]


def _explode_entries(df: DataFrame, *entries: Column) -> DataFrame:
    return df.select("family", inline(array(*entries)))
