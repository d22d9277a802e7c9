"""Per-cell filters and transformations. None requires a shuffle, and filters are pushed down to the scan."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, crc32, explode, lit, when

from cellferry.functions.cells import has_cell_type
from cellferry.functions.salt import has_logical_key, salted, strip_salt
from cellferry.model import DELETE_COLUMN, DELETE_FAMILY


def row_key_within(
    start_row: bytes, stop_row: bytes, key: Column | None = None
) -> Column:
    """Build the predicate ``start_row <= key < stop_row``, on the row key by default. Empty means unbounded."""
    key = col("row_key") if key is None else key
    in_range = lit(True)
    if start_row:
        in_range &= key >= lit(start_row)
    if stop_row:
        in_range &= key < lit(stop_row)
    return in_range


def filter_row_range(
    cells: DataFrame, start_row: bytes = b"", stop_row: bytes = b""
) -> DataFrame:
    """Keep cells with a row key in ``[start_row, stop_row)``."""
    return cells.where(row_key_within(start_row, stop_row))


def ts_within(
    start_ts: int | None, end_ts: int | None, *, later_markers: bool = False
) -> Column:
    """Build the predicate ``start_ts <= ts < end_ts``. ``None`` means unbounded.

    Column and family delete markers also mask older cells. If the cells will be resolved, set
    ``later_markers`` to keep those at or after ``end_ts``; otherwise the cells they delete reappear.
    """
    in_range = lit(True)
    if end_ts is not None:
        in_range = col("ts") < end_ts
        if later_markers:
            in_range |= has_cell_type(DELETE_COLUMN, DELETE_FAMILY)
    return in_range if start_ts is None else (col("ts") >= start_ts) & in_range


def filter_time_range(
    cells: DataFrame,
    start_ts: int | None = None,
    end_ts: int | None = None,
    *,
    later_markers: bool = False
) -> DataFrame:
    """Keep cells that satisfy :func:`ts_within`."""
    return cells.where(ts_within(start_ts, end_ts, later_markers=later_markers))


def filter_families(cells: DataFrame, families: Collection[str] | None) -> DataFrame:
    """Keep cells in the given column families; ``None`` keeps all."""
    return (
        cells if families is None else cells.where(col("family").isin(list(families)))
    )


def sample_by_row_key(cells: DataFrame, per_256: int) -> DataFrame:
    """Deterministically sample whole rows by row key hash, keeping about ``per_256`` of every 256."""
    return cells.where(crc32("row_key").bitwiseAND(0xFF) < per_256)


def explode_by_conditions(
    cells: DataFrame, conditions: Mapping[int, Column], label_col: str
) -> DataFrame:
    """Emit each cell once per matching condition, with the condition's ID in ``label_col``."""
    matched_ids = array(
        *(
            when(condition, condition_id)
            for condition_id, condition in conditions.items()
        )
    )
    return cells.withColumn(label_col, explode(matched_ids)).where(
        col(label_col).isNotNull()
    )


def rename_families(cells: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename column families. Renames are not chained, so two families can swap names."""
    return cells.replace(dict(renames), subset=["family"]) if renames else cells


def salt_rows(cells: DataFrame, salt_bytes: int) -> DataFrame:
    """Prefix every row key with a salt. A width of 0 is a no-op."""
    if salt_bytes == 0:
        return cells
    return cells.withColumn("row_key", salted(col("row_key"), salt_bytes))


def unsalt_rows(cells: DataFrame, salt_bytes: int) -> DataFrame:
    """Strip the salt from row keys, dropping cells whose key is too short to contain a logical key."""
    if salt_bytes == 0:
        return cells
    key = col("row_key")
    return cells.where(has_logical_key(key, salt_bytes)).withColumn(
        "row_key", strip_salt(key, salt_bytes)
    )
