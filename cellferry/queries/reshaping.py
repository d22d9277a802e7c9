"""Queries that split the source table or convert cells to and from nested records and wide tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, transform

from cellferry.functions.binary import bytes_to_long, bytes_to_text
from cellferry.functions.cells import format_cell
from cellferry.functions.keys import prefix_stop_key
from cellferry.jobs.restructure import (
    export_records,
    export_wide,
    import_records,
    split_by_family,
    split_by_key,
)
from cellferry.operators.reshape import WideField, wide_to_cells
from cellferry.operators.selection import filter_row_range
from cellferry.queries.move import (
    FEBRUARY_14,
    MOVED_VERSIONS,
    PUT_HEX,
    create_scratch_table,
    select_output,
    source_cells,
)
from cellferry.sources.files import new_scratch_folder
from cellferry.sources.inputs import ROW_EXPORT_SCHEMA
from cellferry.sources.stores import Store

SHARD_CUTS = (b"acct:5", b"idx:", b"post:", b"tag:m")

POST_PREFIX = b"post:"
POST_FIELDS = (
    WideField("author", "d", b"author", bytes_to_text),
    WideField("body", "d", b"text", bytes_to_text),
    WideField("lang", "d", b"lang", bytes_to_text),
    WideField("likes", "stats", b"likes", bytes_to_long),
    WideField("shares", "stats", b"shares", bytes_to_long),
)


def split_table_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the source into one table per column family, keeping all live versions.

    Returns the row, cell and byte counts and the timestamp range of each written table.
    """
    output_dir = new_scratch_folder(spark, "split_table_by_family")
    return split_by_family(source_cells(spark, data_dir), output_dir).figures.drop(
        "table"
    )


def split_table_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the source into five tables by key range, preserving delete markers.

    Returns the row count, cell count and key range of each written shard, including empty shards.
    """
    output_dir = new_scratch_folder(spark, "split_table_by_key")
    shard_stats = split_by_key(
        source_cells(spark, data_dir), SHARD_CUTS, output_dir
    ).figures
    return select_output(
        shard_stats, "table AS shard", "put_rows", "cells", "first_hex", "last_hex"
    )


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import exported row records as cells, quarantining invalid entries.

    Returns the written table, one row per coordinate.
    """
    records = Store(spark, data_dir).read("row_exports", ROW_EXPORT_SCHEMA)
    target = create_scratch_table(spark, "rows_to_cells")
    quarantine = new_scratch_folder(spark, "rejected_elements")
    return select_output(import_records(records, target, quarantine).cells, *PUT_HEX)


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source as row records, splitting wide rows into records of at most 1000 cells.

    Returns one row per record, with its cells formatted as text in storage order.
    """

    def format_cell_struct(cell: Column) -> Column:
        return format_cell(
            ":", cell["family"], cell["qualifier"], cell["ts"], cell["cell_value"]
        )

    output_dir = new_scratch_folder(spark, "cells_to_rows")
    export = export_records(
        source_cells(spark, data_dir), output_dir, MOVED_VERSIONS, max_cells=1000
    )
    formatted = export.records.withColumn(
        "cell_list", array_join(transform("cells", format_cell_struct), ",")
    )
    return select_output(
        formatted, "row_hex", "piece", "bigint(size(cells)) AS cells", "cell_list"
    )


def wide_table_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the orders table into a cell table, with keys and values encoded as bytes.

    Returns the written table, one cell per non-null field.
    """
    orders = spark.read.parquet(Store(spark, data_dir).locate("orders").path)
    cells = wide_to_cells(orders, key="o_orderkey", family="d", ts=FEBRUARY_14)
    return select_output(
        create_scratch_table(spark, "wide_table_to_cells").put(cells).cells, *PUT_HEX
    )


def cells_to_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the post cells into a typed wide table for analysis.

    Returns the written table, one row per post. A value that can't be decoded is null.
    """
    posts = filter_row_range(
        source_cells(spark, data_dir), POST_PREFIX, prefix_stop_key(POST_PREFIX)
    )
    export = export_wide(
        posts, POST_FIELDS, new_scratch_folder(spark, "cells_to_wide_table")
    )
    return select_output(
        export.rows, "row_hex", *(field.name for field in POST_FIELDS), "updated_ts"
    )
