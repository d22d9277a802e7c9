"""Jobs that restructure a table: splitting, merging, re-salting, importing and exporting."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from cellferry.functions.binary import folder_name
from cellferry.functions.numbers import sum_or_zero
from cellferry.functions.salt import validate_salt_width, has_logical_key
from cellferry.jobs.copy import copy_cells
from cellferry.model import ALL_VERSIONS, CELL_FIELDS, COLUMN_KEY_FIELDS, PUT
from cellferry.operators.compare import merge_latest_cells
from cellferry.operators.reshape import (
    WideField,
    cells_to_records,
    cells_to_wide,
    elements_to_cells,
    explode_records,
)
from cellferry.operators.search import SortedList
from cellferry.operators.selection import unsalt_rows
from cellferry.operators.totals import (
    key_range_aggregates,
    aggregate_with_empty_groups,
    compute_row_totals,
    volume_aggregates,
    with_cell_sizes,
)
from cellferry.operators.visibility import live_cells, standing_cells
from cellferry.plans.options import CopyOptions
from cellferry.sources.files import Location, scratch_scope
from cellferry.sources.inputs import BYTES, schema_of
from cellferry.sources.layouts import Layout
from cellferry.sources.parts import OutputVersion, publish
from cellferry.sources.tables import CellTable, Load

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSplitResult:
    """The output tables of a split, as ``table=NAME`` directories, and statistics computed from them."""

    folder: Location
    figures: DataFrame

    def table(self, name: str | int) -> CellTable:
        """Return an output table by its value in the ``table`` column of ``figures``."""
        return CellTable(self.folder.spark, self.folder / f"table={name}")


def split_by_family(cells: DataFrame, output: Location) -> TableSplitResult:
    """Write all live cell versions to one table per column family, in a single pass."""
    published = _write_tables(live_cells(cells), folder_name(col("family")), output)
    row_totals = (
        with_cell_sizes(published.rows)
        .groupBy("table", "family", "row_key")
        .agg(
            count("*").alias("cells"),
            F.sum("bytes").alias("bytes"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
    )
    table_stats = row_totals.groupBy("table", "family").agg(
        *volume_aggregates(),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    )
    return TableSplitResult(published.folder, table_stats)


def split_by_key(
    cells: DataFrame, split_keys: Sequence[bytes], output: Location
) -> TableSplitResult:
    """Shard the deduplicated cells, including delete markers, at ``split_keys`` in a single pass.

    Tables are numbered from 0 in key order. Each split key is the inclusive start of the next table.
    """
    bounds = SortedList(
        [Row(split_key) for split_key in sorted(split_keys)], schema_of(cut=BYTES)
    )
    sharded = bounds.count_up_to(standing_cells(cells), ["row_key"], "shard")
    published = _write_tables(sharded, col("shard"), output)
    table_ids = output.spark.range(len(split_keys) + 1, numPartitions=1).selectExpr(
        "int(id) AS table"
    )
    row_totals = compute_row_totals(with_cell_sizes(published.rows), "table")
    result = TableSplitResult(
        published.folder,
        aggregate_with_empty_groups(
            row_totals, table_ids, *volume_aggregates(), *key_range_aggregates()
        ),
    )
    for shard in range(len(split_keys) + 1):
        result.table(shard).location.make_folder()
    return result


@scratch_scope()
def merge_newest(
    source: DataFrame,
    target: DataFrame,
    output_table: CellTable,
    conflicts_dir: Location,
) -> DataFrame:
    """Merge two tables into ``output_table``, keeping the newer current cell for each column.

    Cells discarded during conflict resolution are written to ``conflicts_dir``.

    Returns the merged cells with their ``origin`` and ``conflict`` flag. These are stored alongside
    the cells so that the table is written only once.
    """
    merged_cells = output_table.put(
        merge_latest_cells(source, target),
        Layout(carried=("origin", "conflict", "loser")),
    ).cells
    discarded_origin = when(col("origin") == "source", "target").otherwise("source")
    discarded_cells = merged_cells.where("conflict").select(
        *COLUMN_KEY_FIELDS,
        "loser.ts",
        lit(PUT).alias("cell_type"),
        "loser.cell_value",
        discarded_origin.alias("origin"),
    )
    publish(discarded_cells, conflicts_dir)
    return merged_cells.drop("loser")


def resalt(
    cells: DataFrame,
    target: CellTable,
    quarantine: Location,
    old_bytes: int,
    new_bytes: int,
) -> Load:
    """Rewrite a salted table with salts recomputed at a new width, keeping all versions and delete markers.

    A row spread across several salts is merged. Cells whose key is too short to contain a logical
    key are written to ``quarantine``.
    """
    validate_salt_width(old_bytes)
    options = CopyOptions(versions=ALL_VERSIONS, all_cells=True, salt_bytes=new_bytes)
    publish(cells.where(~has_logical_key(col("row_key"), old_bytes)), quarantine)
    return copy_cells(unsalt_rows(cells, old_bytes), target, options)


def import_records(records: DataFrame, target: CellTable, quarantine: Location) -> Load:
    """Load a row-oriented export. Malformed elements go to ``quarantine`` with their record and reason."""
    elements = explode_records(records)
    publish(elements.where(col("reason").isNotNull()).distinct(), quarantine)
    return target.put(elements_to_cells(elements))


@dataclass(frozen=True)
class RecordExportResult:
    """The result of :func:`export_records`."""

    records: DataFrame
    row_keys: int


@scratch_scope()
def export_records(
    cells: DataFrame, output: Location, versions: int, max_cells: int
) -> RecordExportResult:
    """Export a table in the row-oriented format that :func:`import_records` reads."""
    records = cells_to_records(cells, versions, max_cells).select(
        monotonically_increasing_id().alias("record_id"), "row_key", "cells", "piece"
    )
    published, row_key_count = _publish_with_metric(
        records, output, count_if(col("piece") == 0)
    )
    log.info("%s: %d row keys written", published.folder, row_key_count)
    return RecordExportResult(published.rows, row_key_count)


@dataclass(frozen=True)
class WideExportResult:
    """The result of :func:`export_wide`."""

    rows: DataFrame
    undecoded_values: int


def export_wide(
    cells: DataFrame, fields: Sequence[WideField], output: Location
) -> WideExportResult:
    """Export selected columns of a cell table as a typed, wide-format table."""
    published, undecoded_count = _publish_with_metric(
        cells_to_wide(cells, fields),
        output,
        sum_or_zero("undecoded"),
        omit=["undecoded"],
    )
    log.info("%s: %d values could not be decoded", published.folder, undecoded_count)
    return WideExportResult(published.rows, undecoded_count)


def _write_tables(
    cells: DataFrame, table_name: Column, output: Location
) -> OutputVersion:
    tagged_cells = cells.select(*CELL_FIELDS, table_name.alias("table"))
    return publish(
        tagged_cells.sortWithinPartitions("table", *COLUMN_KEY_FIELDS),
        output,
        ["table"],
    )


def _publish_with_metric(
    df: DataFrame, output: Location, metric: Column, omit: Sequence[str] = ()
) -> tuple[OutputVersion, int]:
    """Publish a DataFrame and observe an aggregate metric during the write, avoiding a second pass."""
    observation = Observation()
    published = publish(
        df.observe(observation, metric.alias("counter")).drop(*omit), output
    )
    return published, observation.get["counter"]
