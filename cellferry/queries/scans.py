"""Queries that run each copy step in isolation, to inspect its effect on the source."""

from pyspark.sql import DataFrame, SparkSession

from cellferry.operators import visibility
from cellferry.operators.selection import (
    filter_families,
    filter_row_range,
    filter_time_range,
    rename_families,
)
from cellferry.plans.options import CopyOptions
from cellferry.queries.move import (
    CELL_HEX,
    FEBRUARY_1,
    FEBRUARY_8,
    MOVED_FAMILIES,
    MOVED_VERSIONS,
    PUT_HEX,
    SLIM_FAMILIES,
    select_output,
    source_cells,
)


def cell_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored source cells using the fixed cell schema."""
    return select_output(source_cells(spark, data_dir), "seq", *CELL_HEX)


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored cells with a timestamp in the first week of February."""
    cells = filter_time_range(source_cells(spark, data_dir), FEBRUARY_1, FEBRUARY_8)
    return select_output(cells, "seq", *CELL_HEX)


def row_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored cells in the row key range ['acct:2', 'tag:')."""
    return select_output(
        filter_row_range(source_cells(spark, data_dir), b"acct:2", b"tag:"),
        "seq",
        *CELL_HEX
    )


def family_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored cells of the column families included in the migration."""
    return select_output(
        filter_families(source_cells(spark, data_dir), MOVED_FAMILIES), "seq", *CELL_HEX
    )


def family_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored cells, with the legacy column family renamed."""
    renames = CopyOptions(families=SLIM_FAMILIES).renames
    return select_output(
        rename_families(source_cells(spark, data_dir), renames), "seq", *CELL_HEX
    )


def live_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions visible to a normal scan, excluding delete markers and masked Puts."""
    return select_output(visibility.live_cells(source_cells(spark, data_dir)), *PUT_HEX)


def all_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated cells visible to a raw scan, including delete markers and masked Puts."""
    return select_output(
        visibility.standing_cells(source_cells(spark, data_dir)), *CELL_HEX
    )


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three live versions of each column, ranked newest first."""
    versions = visibility.rank_live_versions(
        source_cells(spark, data_dir), MOVED_VERSIONS
    )
    return select_output(versions, *PUT_HEX, "version_no")
