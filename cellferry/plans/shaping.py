"""Partition a copy's output by source region split, row batch and target server."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lead, lit, regexp_extract

from cellferry.functions.binary import folder_name
from cellferry.functions.cells import UNKNOWN_HOST
from cellferry.functions.numbers import floor_div
from cellferry.model import COLUMN_KEY_FIELDS
from cellferry.operators.ordered import Lanes, total
from cellferry.operators.ranges import BOUNDS, RangeLookup, clip_ranges, split_ranges
from cellferry.operators.selection import salt_rows
from cellferry.plans.load import with_host
from cellferry.plans.options import CopyOptions
from cellferry.sources.files import materialize
from cellferry.sources.layouts import Layout

# Rows per write batch: a batch is flushed once it exceeds 10,000 rows.
BATCH_ROWS = 10_001

SPLIT_COLUMNS = ("region_id", "piece")

BATCHED_LAYOUT = Layout(
    order=COLUMN_KEY_FIELDS, folders=(*SPLIT_COLUMNS, "batch_no", "server")
)


@dataclass(frozen=True)
class CopyPartitioning:
    """The source regions that split a copy's work and the target regions that route its writes.

    Each output file holds rows from one batch of one split for one server, sorted by key.
    """

    source_regions: DataFrame
    target_regions: DataFrame
    batch_rows: int = BATCH_ROWS

    def pieces(self, options: CopyOptions) -> DataFrame:
        """Clip the source regions to the copy's key range and split them per ``options.region_split``."""
        regions = self.source_regions.select("region_id", *BOUNDS)
        if options.start_row or options.stop_row:
            regions = clip_ranges(regions, options.start_row, options.stop_row)
        return split_ranges(regions, options.region_split)

    def arrange(
        self, cells: DataFrame, splits: DataFrame, salt_bytes: int
    ) -> DataFrame:
        """Salt cells and add the :data:`BATCHED_LAYOUT` partition columns. Only ``server`` uses the salted key."""
        return with_server(
            salt_rows(assign_batches(cells, splits, self.batch_rows), salt_bytes),
            self.target_regions,
        )

    def placement(self, written_cells: DataFrame) -> DataFrame:
        """Add ``file_name``, the partition values in its path and the target server to each written cell."""
        path = col("_metadata.file_path")
        partition_columns = {
            name: regexp_extract(path, rf".*/{name}=(-?\d+)/", 1).cast(data_type)
            for name, data_type in (
                ("region_id", "long"),
                ("piece", "int"),
                ("batch_no", "int"),
            )
        }
        return with_server(
            written_cells.withColumns({**partition_columns, "file_name": path}),
            self.target_regions,
        )


def with_server(cells: DataFrame, regions: DataFrame) -> DataFrame:
    """Add each cell's ``target_host`` and, as ``server``, the directory name for that host."""
    cells_with_host = with_host(cells, regions, "target_host").fillna(
        UNKNOWN_HOST, ["target_host"]
    )
    return cells_with_host.withColumn("server", folder_name(col("target_host")))


def assign_batches(
    cells: DataFrame, task_ranges: DataFrame, batch_rows: int
) -> DataFrame:
    """Assign each cell a task range and a ``batch_no``, then repartition by batch.

    Batches contain whole rows and are numbered from 0 in key order within each task. Only row keys are
    sorted and counted; cells are matched to batches by key range. Spark splits a batch that is too
    large for one task.
    """
    task_columns = [name for name in task_ranges.columns if name not in BOUNDS]
    batches = _batch_ranges(
        cells.select("row_key").distinct(), task_ranges, task_columns, batch_rows
    )
    return (
        RangeLookup(materialize(batches))
        .label(cells)
        .hint("rebalance", *task_columns, "batch_no")
    )


def _batch_ranges(
    row_keys: DataFrame,
    task_ranges: DataFrame,
    task_columns: Sequence[str],
    batch_rows: int,
) -> DataFrame:
    assigned_keys = RangeLookup(
        task_ranges.withColumn("task_stop", col("stop_key"))
    ).label(row_keys)
    indexed_keys = (
        Lanes.cut(assigned_keys, ["row_key"], task_columns)
        .before(place=total(lit(1)))
        .result()
    )
    next_start = lead("row_key").over(
        Window.partitionBy(*task_columns).orderBy("row_key")
    )
    return indexed_keys.where(col("place") % batch_rows == 0).select(
        *task_columns,
        floor_div(col("place"), batch_rows).cast("int").alias("batch_no"),
        col("row_key").alias("start_key"),
        coalesce(next_start, "task_stop").alias("stop_key"),
    )
