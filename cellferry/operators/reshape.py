"""Conversions between cells, row-oriented records and wide tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    length,
    lit,
    posexplode,
    raise_error,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cellferry.functions.binary import to_bytes
from cellferry.functions.cells import age
from cellferry.functions.numbers import floor_div
from cellferry.model import PUT, ROW_KEY_FIELDS
from cellferry.operators.ordered import Lanes, total
from cellferry.operators.skew import (
    HotSpots,
    process_hot_rows_separately,
    ensure_parallelism,
)
from cellferry.operators.visibility import get_current_cells, last_writes, live_cells


def explode_records(records: DataFrame) -> DataFrame:
    """Explode each record's ``cells`` array, setting a rejection ``reason`` on invalid elements."""
    reason = (
        when(zeroifnull(length("row_key")) == 0, "no_row_key")
        .when(col("cell").isNull(), "null_element")
        .when(col("cell.family").isNull(), "no_family")
        .when(col("cell.qualifier").isNull(), "no_qualifier")
        .when(col("cell.ts").isNull(), "no_ts")
    )
    elements = records.select(
        "record_id", "row_key", posexplode("cells").alias("position", "cell")
    )
    return elements.select(
        "record_id", "position", "row_key", "cell.*", reason.alias("reason")
    )


def elements_to_cells(elements: DataFrame) -> DataFrame:
    """Convert valid :func:`explode_records` rows to Puts, keeping the last exported per coordinate."""
    puts = elements.where(col("reason").isNull()).withColumn("cell_type", lit(PUT))
    return last_writes(puts, ["record_id", "position"]).drop(
        "record_id", "position", "reason"
    )


def cells_to_records(cells: DataFrame, max_versions: int, max_cells: int) -> DataFrame:
    """Group each row's live cells into records of at most ``max_cells`` cells.

    Keeps the latest ``max_versions`` versions per column. Cells are in storage order: by family, by
    qualifier, then newest first. ``piece`` is the zero-based index of a record within its row.
    """

    def build_records(df: DataFrame, hot_spots: HotSpots) -> DataFrame:
        live_df = (
            live_cells(df, max_versions, hot=hot_spots)
            .drop("seq", "cell_type")
            .withColumn("age", age())
        )
        make_buckets = Lanes.cut if hot_spots.rows else Lanes
        buckets = make_buckets(live_df, ["family", "qualifier", "age"], ROW_KEY_FIELDS)
        chunk_index = floor_div(col("position"), max_cells).cast("int")
        cell = struct("family", "qualifier", "ts", "cell_value").alias("cell")
        return (
            buckets.before(position=total(lit(1)))
            .result()
            .groupBy("row_key", chunk_index.alias("piece"))
            .agg(
                sort_array(collect_list(struct("position", cell)))["cell"].alias(
                    "cells"
                )
            )
        )

    return process_hot_rows_separately(cells, build_records)


def wide_to_cells(df: DataFrame, key: str, family: str, ts: int) -> DataFrame:
    """Unpivot a wide table into one Put per non-null field, using the encoded ``key`` as the row key.

    The column name becomes the qualifier. ``key`` must be unique; a null key fails the job.
    """
    df = ensure_parallelism(df, key)
    encoded_cols = {
        field.name: to_bytes(df[field.name], field.dataType) for field in df.schema
    }
    row_key = coalesce(encoded_cols.pop(key), raise_error(f"a row has no {key}"))
    encoded_df = df.select(
        row_key.alias("_key"),
        *(value.alias(name) for name, value in encoded_cols.items()),
    )
    return (
        encoded_df.unpivot("_key", list(encoded_cols), "_name", "cell_value")
        .where(col("cell_value").isNotNull())
        .select(
            col("_key").alias("row_key"),
            lit(family).alias("family"),
            col("_name").cast("binary").alias("qualifier"),
            lit(ts).cast("long").alias("ts"),
            lit(PUT).alias("cell_type"),
            "cell_value",
        )
    )


@dataclass(frozen=True)
class WideField:
    """A wide-table column, defined by its source family and qualifier and a value decoder."""

    name: str
    family: str
    qualifier: bytes
    decode: Callable[[Column], Column]

    @property
    def raw_value(self) -> Column:
        """The cell value if the family and qualifier match this field, otherwise null."""
        matches_field = (col("family") == self.family) & (
            col("qualifier") == lit(self.qualifier)
        )
        return when(matches_field, col("cell_value"))


def cells_to_wide(cells: DataFrame, fields: Sequence[WideField]) -> DataFrame:
    """Pivot current cells to one row per row key, with the decoded ``fields`` and the latest ts of any cell.

    Values that fail to decode become null and are counted in ``undecoded``.
    """
    pruned_df = cells.withColumn(
        "cell_value", coalesce(*(field.raw_value for field in fields))
    )
    wide_df = (
        get_current_cells(pruned_df)
        .groupBy("row_key")
        .agg(
            *(
                first(field.raw_value, ignorenulls=True).alias(field.name)
                for field in fields
            ),
            F.max("ts").alias("updated_ts"),
        )
    )
    decoded_cols = {field.name: field.decode(col(field.name)) for field in fields}
    decode_failures = (
        col(name).isNotNull() & value.isNull() for name, value in decoded_cols.items()
    )
    return wide_df.withColumns(
        {**decoded_cols, "undecoded": sum(flag.cast("int") for flag in decode_failures)}
    )
