"""Migration constants and helpers shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from cellferry.model import DAY_MS
from cellferry.plans.options import CopyOptions
from cellferry.sources.files import new_scratch_folder
from cellferry.sources.stores import Store
from cellferry.sources.tables import CellTable

SOURCE = "source_cells"
TARGET = "target_cells"
SALTED = "salted_cells"
EDIT_LOG = "edit_log"

# Column families to migrate, and the number of versions to retain per column.
MOVED_FAMILIES = ("d", "stats", "edges", "raw")
MOVED_VERSIONS = 3

# Column families of the reduced table, with the legacy family renamed.
SLIM_FAMILIES = "d,stats,old:meta"

# The salt width of the salted table and its regions.
SALT_BYTES = 2

# Midnight UTC on dates in 2010, in epoch milliseconds. The source was written in these 30 days.
JANUARY_15 = 1_263_513_600_000
JANUARY_22 = JANUARY_15 + 7 * DAY_MS
FEBRUARY_1 = JANUARY_15 + 17 * DAY_MS
FEBRUARY_8 = JANUARY_15 + 24 * DAY_MS
FEBRUARY_12 = JANUARY_15 + 28 * DAY_MS
FEBRUARY_14 = JANUARY_15 + 30 * DAY_MS

# Column families copied to the target in a full-table migration.
MERGED_FAMILIES = "d,stats,edges,raw,old:meta"

# A copy with every option: key range, time range, families with a rename, versions and a salt.
SLICED_COPY = CopyOptions(
    start_row=b"acct:2",
    stop_row=b"tag:",
    start_ts=JANUARY_22,
    end_ts=FEBRUARY_12,
    families=SLIM_FAMILIES,
    versions=MOVED_VERSIONS,
    salt_bytes=SALT_BYTES,
)

COLUMN_HEX = ("row_hex", "family", "qualifier_hex")
COORDINATE_HEX = (*COLUMN_HEX, "ts")
PUT_HEX = (*COORDINATE_HEX, "value_hex")
CELL_HEX = (*COORDINATE_HEX, "cell_type", "value_hex")

# Maps each hex output column to the binary column it encodes.
_HEX_SOURCES = {
    "row_hex": "row_key",
    "qualifier_hex": "qualifier",
    "value_hex": "cell_value",
    "old_hex": "old_value",
    "new_hex": "new_value",
    "key_hex": "row_key",
    "start_hex": "start_key",
    "stop_hex": "stop_key",
    "first_hex": "first_key",
    "last_hex": "last_key",
    "prefix_hex": "prefix",
    "salted_hex": "salted_key",
    "logical_hex": "logical_key",
    "expected_hex": "expected_salt",
}


def select_output(df: DataFrame, *columns: str) -> DataFrame:
    """Select output columns, deriving ``*_hex`` columns from their binary sources as uppercase hex."""
    return df.selectExpr(
        *(
            f"hex({_HEX_SOURCES[name]}) AS {name}" if name in _HEX_SOURCES else name
            for name in columns
        )
    )


def source_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored cells from the source table."""
    return Store(spark, data_dir).cells(SOURCE)


def create_scratch_table(spark: SparkSession, label: str) -> CellTable:
    """Create an isolated scratch table for a single query run."""
    return CellTable(spark, new_scratch_folder(spark, label))


def clone_target_table(store: Store, label: str) -> CellTable:
    """Create a working copy of the target table for a single query run."""
    return store.table(TARGET).working_copy(new_scratch_folder(store.spark, label))
