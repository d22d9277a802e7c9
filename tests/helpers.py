"""Helpers for building test inputs and inspecting results."""

import io
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellferry.model import CELL_FIELDS, CELL_SCHEMA
from cellferry.settings import (
    HOT_KEY_MIN_INPUT_BYTES,
    HOT_KEY_MIN_ROWS,
    INLINE_RANGES_MAX_BYTES,
)
from cellferry.sources.inputs import create_literal_df
from tests.brute_force import Cell

# Settings that force small inputs to use the query plans for large, skewed tables.
LARGE_TABLE_PLANS = {
    HOT_KEY_MIN_INPUT_BYTES.key: 0,
    HOT_KEY_MIN_ROWS.key: 1,
    INLINE_RANGES_MAX_BYTES.key: 0,
}


def create_cell_df(spark: SparkSession, cells: Iterable[Cell]) -> DataFrame:
    return create_literal_df(spark, cells, CELL_SCHEMA)


def collect_cells(df: DataFrame) -> Counter[Cell]:
    return Counter(Cell(*row) for row in df.select(*CELL_FIELDS).collect())


def count_cells_ignoring_seq(cells: Iterable[Cell]) -> Counter[tuple]:
    """Count cells ignoring ``seq``, which is reassigned when writing to an existing table."""
    return Counter(cell[1:] for cell in cells)


def collect_rows(df: DataFrame) -> Counter[tuple]:
    return Counter(tuple(row) for row in df.collect())


def write_rows(
    path: Path, rows: Iterable[Sequence], schema: StructType = CELL_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_cells(data_dir: str, table: str = "source_cells") -> list[Cell]:
    return [
        Cell(*(row[name] for name in CELL_FIELDS)) for row in read_rows(data_dir, table)
    ]


def read_regions(data_dir: str, table: str = "source_cells") -> list[dict]:
    return [
        region
        for region in read_rows(data_dir, "table_regions")
        if region["table_name"] == table
    ]


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the Parquet tables in ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.sql(statement)
        return list(result.columns), result.fetchall()


def to_hex(value: bytes | None) -> str | None:
    return None if value is None else value.hex().upper()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_plan_operators(df: DataFrame, operator: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) {operator}\s*$", get_query_plan(df), re.MULTILINE)
    )


def with_row_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing ``rows_read`` each time a job computes them."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)
