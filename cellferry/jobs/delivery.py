"""Partition copied cells for the target's servers, and probe the target's write path."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from cellferry.functions.binary import folder_name
from cellferry.model import CELL_FIELDS, CELL_SCHEMA, COLUMN_KEY_FIELDS, PUT
from cellferry.operators.ranges import BOUNDS, RangeLookup
from cellferry.operators.totals import (
    key_range_aggregates,
    compute_row_totals,
    volume_aggregates,
    with_cell_sizes,
)
from cellferry.plans.shaping import BATCH_ROWS, assign_batches, with_server
from cellferry.sources.files import Location, scratch_scope
from cellferry.sources.inputs import create_literal_df
from cellferry.sources.parts import OutputVersion, publish
from cellferry.sources.tables import CellTable

# Row key, family, qualifier and value of the probe cell.
PROBE_CELL = (bytes(4), "d", b"q", b"v")

_BATCH_KEYS = ("region_id", "batch_no", "target_host")


def put_probe(table: CellTable) -> DataFrame:
    """Write a fixed probe cell with the current timestamp and read it back from the table."""
    row_key, family, qualifier, value = PROBE_CELL
    cell = (row_key, family, qualifier, time.time_ns() // 1_000_000, PUT, value)
    load = table.put(create_literal_df(table.spark, [cell], CELL_SCHEMA[1:]))
    return table.read().where(load.wrote)


@scratch_scope()
def write_batches(
    cells: DataFrame,
    source_regions: DataFrame,
    target_regions: DataFrame,
    output: Location,
    batch_rows: int = BATCH_ROWS,
) -> OutputVersion:
    """Write cells in batches of complete rows, partitioned by target server (``server=NAME``).

    Batches are numbered from 0 in key order within each source region. Within a file, batches are
    contiguous and sorted by key; a large batch can span several files in the partition.
    """
    batched = assign_batches(
        cells, source_regions.select("region_id", *BOUNDS), batch_rows
    )
    batches = (
        with_server(batched, target_regions)
        .select(*CELL_FIELDS, *_BATCH_KEYS, "server")
        .sortWithinPartitions("server", *COLUMN_KEY_FIELDS, desc("ts"))
    )
    return publish(batches, output, ["server"])


def summarize_batches(batches: DataFrame) -> DataFrame:
    """Return the size and key range per batch and server for the output of :func:`write_batches`."""
    return (
        compute_row_totals(with_cell_sizes(batches), *_BATCH_KEYS)
        .groupBy(*_BATCH_KEYS)
        .agg(*volume_aggregates(), *key_range_aggregates())
    )


@scratch_scope()
def write_region_files(
    cells: DataFrame, regions: DataFrame, output: Location
) -> DataFrame:
    """Write sorted files partitioned by target region and family, and return their manifest.

    Cells are range-partitioned down to the version, so a hot row is spread across several tasks and
    files. The manifest has one row per file and is published last.
    """
    sort_columns = ["region_id", "family_folder", "row_key", "qualifier", desc("ts")]
    cells_with_folder = cells.select(
        *CELL_FIELDS, folder_name(col("family")).alias("family_folder")
    )
    cells_with_region = RangeLookup(regions.select("region_id", *BOUNDS)).label(
        cells_with_folder
    )
    sorted_cells = cells_with_region.repartitionByRange(
        *sort_columns
    ).sortWithinPartitions(*sort_columns)
    written = publish(
        sorted_cells, output / "files", ["region_id", "family_folder"]
    ).rows
    cells_with_path = with_cell_sizes(
        written.withColumn("path", col("_metadata.file_path"))
    )
    manifest = cells_with_path.groupBy("region_id", "family", "path").agg(
        count("*").alias("cells"),
        F.sum("bytes").alias("bytes"),
        *key_range_aggregates(),
    )
    return publish(manifest, output / "manifest").rows
