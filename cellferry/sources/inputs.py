"""Schemas for auxiliary migration inputs, and a Parquet reader that enforces them."""

from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cellferry.model import CELL_SCHEMA
from cellferry.sources.files import Location

BYTES = BinaryType()
TEXT = StringType()
INT = IntegerType()
LONG = LongType()

_FOOTERS_PER_TASK = 256


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def schema_of(**fields: DataType) -> StructType:
    """Build a schema from keyword arguments, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


EDIT_SCHEMA = StructType(
    [*CELL_SCHEMA, *schema_of(host=TEXT, logged_ms=LONG, shipped_ms=LONG)]
)

ROW_EXPORT_SCHEMA = schema_of(
    record_id=LONG,
    row_key=BYTES,
    cells=ArrayType(schema_of(family=TEXT, qualifier=BYTES, ts=LONG, cell_value=BYTES)),
)

RANGE_SCHEMA = schema_of(start_key=BYTES, stop_key=BYTES)

REGION_SCHEMA = schema_of(
    region_id=LONG, table_name=TEXT, start_key=BYTES, stop_key=BYTES, host=TEXT
)

FAMILY_SCHEMA = schema_of(
    table_name=TEXT, family=TEXT, max_versions=INT, ttl_seconds=INT
)

ROW_REQUEST_SCHEMA = schema_of(request_id=LONG, table_name=TEXT, row_key=BYTES)

RANGE_REQUEST_SCHEMA = schema_of(request_id=LONG, start_key=BYTES, stop_key=BYTES)

COPY_REQUEST_SCHEMA = schema_of(request_id=LONG, args=ArrayType(TEXT))

STOPPED_TASK_SCHEMA = schema_of(start_key=BYTES, stop_key=BYTES, status=TEXT)

TASK_HISTORY_SCHEMA = schema_of(
    attempt_id=LONG,
    run_id=LONG,
    task_no=INT,
    status=TEXT,
    host=TEXT,
    input_bytes=LONG,
    input_rows=LONG,
    scanner_caching=INT,
    salt_bytes=INT,
    put_rows=LONG,
    duration_s=DoubleType(),
)


def check_columns(df: DataFrame, schema: StructType, source_name: object) -> None:
    """Raise :class:`SchemaMismatch` if ``df`` does not match ``schema``. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{source_name}: {'; '.join(errors)}")


def check_schema(location: Location, schema: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every Parquet file has every column of ``schema``.

    Spark infers the schema from one file and reads columns missing from other files as nulls. To catch
    this, executors read every footer, and any file they flag is then validated individually with Spark.
    """
    spark = location.spark
    df = spark.read.parquet(location.path)
    check_columns(df, schema, location)
    files = df.inputFiles()
    if len(files) > 1:
        files_df = create_literal_df(spark, zip(files), schema_of(uri=TEXT))
        suspect_files_df = files_df.repartition(
            len(files) // _FOOTERS_PER_TASK + 1
        ).mapInArrow(
            lambda batches: _find_suspect_files(batches, schema.names), files_df.schema
        )
        for (uri,) in suspect_files_df.collect():
            path = unquote(uri)
            check_columns(
                spark.read.option("basePath", location.path).parquet(path), schema, path
            )


def _find_suspect_files(
    batches: Iterator[pa.RecordBatch], required_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    def is_suspect(uri: str) -> bool:
        try:
            fs, path = FileSystem.from_uri(uri)
            file_cols = parquet.read_schema(path, filesystem=fs).names
        except (OSError, pa.ArrowException):
            return True
        return any(
            name not in file_cols and f"/{name}=" not in uri for name in required_cols
        )

    for batch in batches:
        yield batch.filter([is_suspect(uri) for uri in batch["uri"].to_pylist()])


def read_parquet(location: Location, schema: StructType) -> DataFrame:
    """Validate a Parquet file or directory against ``schema``, then read it with that schema."""
    check_schema(location, schema)
    return (
        location.spark.read.schema(schema).parquet(location.path).select(*schema.names)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so the plan needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
