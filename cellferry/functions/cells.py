"""Column expressions over the fields of a single cell."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, concat_ws, expr, lit

# Storage overhead per cell, in addition to its key, family, qualifier and value.
CELL_OVERHEAD_BYTES = 20

UNKNOWN_HOST = "unknown"


def has_cell_type(*cell_types: str) -> Column:
    """Return whether the cell has one of the given types."""
    return expr(f"cell_type IN ({', '.join(map(repr, cell_types))})")


def value_bytes() -> Column:
    """Return the length of the cell value in bytes, or 0 if it is null."""
    return expr("coalesce(length(cell_value), 0L)")


def cell_size() -> Column:
    """Return the storage size of the cell in bytes."""
    key_bytes = expr("length(row_key) + octet_length(family) + length(qualifier)")
    return value_bytes() + key_bytes + CELL_OVERHEAD_BYTES


def age() -> Column:
    """Return a sort key for descending ``ts``. Unlike negation, bitwise NOT cannot overflow."""
    return bitwise_not("ts")


def format_cell(
    separator: str, family: Column, qualifier: Column, ts: Column, value: Column
) -> Column:
    """Format a cell without its row key, using uppercase hex for bytes and ``-`` for a null value."""
    formatted_value = coalesce(F.hex(value), lit("-"))
    return concat_ws(
        separator, family, F.hex(qualifier), ts.cast("string"), formatted_value
    )


def host_or_unknown() -> Column:
    """Return the ``host`` column with nulls replaced by ``UNKNOWN_HOST``."""
    return coalesce("host", lit(UNKNOWN_HOST))
