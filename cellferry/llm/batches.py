"""Apply vectorised Python functions to a text column in batches of bounded byte size."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays use about 20 times the memory of the input text, so keep slices small.
SLICE_BYTES = 1 << 20

# A task holds several off-heap copies of each batch. At Spark's default batch size of 64 MB, they
# would use as much memory as the rest of the Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * SLICE_BYTES


def to_valid_utf8(column: str) -> Column:
    """Cast a column to valid UTF-8, replacing invalid byte sequences with U+FFFD and preserving nulls."""
    return make_valid_utf8(col(column).cast("string"))


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of ``text`` for use as a join key. Null is treated as an empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_size`` bytes or list elements, never splitting a row.

    Structs are sized by their first field.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_name = temp_column_name()
    df = df.select("*", struct.alias(temp_name))
    return (
        df.drop(*df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    function: Callable[[pa.Array], Mapping[str, Any]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns that ``function`` computes from slices of ``input_col``, without a shuffle.

    ``schema_ddl`` declares the new columns, and ``function`` returns their values keyed by column name.
    Only ``input_col`` leaves the JVM, so the other columns may have any name and type. Sets a small
    Arrow batch size on the session if none is configured.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                values = function(batch[row_slice])
                columns = [
                    pa.array(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or predicate pushdown on an output field would evaluate it twice.
    compute_udf = arrow_udf(compute, schema).asNondeterministic()
    return with_struct_fields(df, compute_udf(input_col))
