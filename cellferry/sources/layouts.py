"""File layouts for cell writes. Sorting and partitioning determine data skipping on later reads."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from cellferry.model import CELL_FIELDS, CELL_SCHEMA
from cellferry.sources.files import Location


@dataclass(frozen=True)
class Layout:
    """A sorted file layout that lets reads filtered by family or key skip row groups and pages.

    Attributes:
        order: Sort columns within each file. Versions are then sorted by descending timestamp.
        ranged: Also range-partition by the sort order, so reads can skip entire files. This costs
            an extra shuffle. A hot row or column can span multiple files.
        folders: Additional partition columns. Each value is written to its own directory.
        carried: Additional passthrough columns to store with the cells.
    """

    order: tuple[str, ...] = ("family", "row_key", "qualifier")
    ranged: bool = False
    folders: tuple[str, ...] = ()
    carried: tuple[str, ...] = ()

    def within(self, partition_col: str) -> "Layout":
        """Return a copy of this layout with ``partition_col`` as the outermost partition column."""
        return replace(self, folders=(partition_col, *self.folders))

    def schema_of(self, cells: DataFrame) -> StructType:
        """Return the schema of the data files."""
        return StructType(
            [*CELL_SCHEMA, *(cells.schema[name] for name in self.carried)]
        )

    def arrange(self, cells: DataFrame) -> DataFrame:
        sort_cols = [*self.folders, *self.order, desc("ts")]
        cells = cells.select(*CELL_FIELDS, *self.carried, *self.folders)
        return (
            cells.repartitionByRange(*sort_cols) if self.ranged else cells
        ).sortWithinPartitions(*sort_cols)

    def write(self, cells: DataFrame, output_dir: Location) -> None:
        self.arrange(cells).write.partitionBy(*self.folders).parquet(output_dir.path)


SORTED_LAYOUT = Layout()
RANGE_PARTITIONED_LAYOUT = Layout(ranged=True)
