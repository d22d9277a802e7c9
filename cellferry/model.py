"""The cell data model shared by all jobs.

A table is a multiset of cells. A *column* is identified by row key, family and qualifier; a
*coordinate* is a column plus a timestamp. Among cells with the same coordinate and type, the one with
the highest ``seq`` takes precedence (last write wins). Such a cell is *live* if it is a Put that no
delete marker masks. A column's *current* cell is its latest live cell.
"""

from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

PUT = "Put"
DELETE = "Delete"
DELETE_COLUMN = "DeleteColumn"
DELETE_FAMILY = "DeleteFamily"
MARKER_TYPES = (DELETE, DELETE_COLUMN, DELETE_FAMILY)

ROW_KEY_FIELDS = ("row_key",)
FAMILY_KEY_FIELDS = (*ROW_KEY_FIELDS, "family")
COLUMN_KEY_FIELDS = (*FAMILY_KEY_FIELDS, "qualifier")
COORDINATE = (*COLUMN_KEY_FIELDS, "ts")
TYPED_COORDINATE = (*COORDINATE, "cell_type")

# By convention, a version limit of the maximum 32-bit integer means "all versions".
ALL_VERSIONS = 2**31 - 1

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

CELL_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("row_key", BinaryType()),
        StructField("family", StringType()),
        StructField("qualifier", BinaryType()),
        StructField("ts", LongType()),
        StructField("cell_type", StringType()),
        StructField("cell_value", BinaryType()),
    ]
)
CELL_FIELDS = tuple(CELL_SCHEMA.names)
