"""Binary search over a small sorted list of bounds, using only column expressions.

This avoids a non-equi join on ``bound <= key``, which would compare every row with every bound.
"""

import base64
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    get,
    lit,
    shiftleft,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

_BYTES_PER_FIELD = 16


def collect_if_small(df: DataFrame, max_bytes: int) -> list[Row] | None:
    """Collect rows to the driver, or return ``None`` as soon as their estimated size exceeds ``max_bytes``."""
    rows, estimated_bytes = [], 0
    for row in df.toLocalIterator():
        estimated_bytes += len(row) * _BYTES_PER_FIELD
        estimated_bytes += sum(
            len(value) for value in row if isinstance(value, (str, bytes, bytearray))
        )
        if estimated_bytes > max_bytes:
            return None
        rows.append(row)
    return rows


@dataclass(frozen=True)
class SortedList:
    """Rows sorted by their leading fields and embedded in the query plan as literals.

    Like a broadcast, the list is sent to every executor, so the caller must limit its size.
    """

    entries: Sequence[Row]
    schema: StructType

    def count_up_to(
        self, df: DataFrame, key_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add ``output_col``, the number of entries whose leading fields are <= the row's ``key_cols``."""
        key_schema = self.schema[: len(key_cols)].toNullable()
        if len(key_cols) == 1:
            search_key = col(key_cols[0])
            data_type = key_schema[0].dataType
            bounds = [entry[0] for entry in self.entries]
        else:
            search_key = struct(*key_cols).cast(key_schema)
            data_type = key_schema
            bounds = [dict(zip(key_schema.names, entry)) for entry in self.entries]
        # Each projection evaluates one level of a balanced search tree and yields one bit of the count.
        df = df.withColumns({"_node": lit(0), "_probe": search_key})
        node, search_key = col("_node"), col("_probe")
        left_child = shiftleft(node, 1)
        left = lit(0)
        right = lit(1)
        for bit in reversed(range(len(bounds).bit_length())):
            level_bounds = _array_literal(bounds[(1 << bit) - 1 :: 2 << bit], data_type)
            branch = when(get(level_bounds, node) <= search_key, right).otherwise(left)
            df = df.withColumn("_node", left_child.bitwiseOR(branch))
        # The explode blocks predicate pushdown, which would expand downstream filters into every tree level.
        return df.withColumn(output_col, explode(array(node))).drop("_node", "_probe")

    def value(self, field: str, position: Column) -> Column:
        """Return ``field`` of the entry at the one-based ``position``, or null if out of range."""
        field_index = self.schema.names.index(field)
        values = [None, *(entry[field_index] for entry in self.entries)]
        return get(_array_literal(values, self.schema[field].dataType), position).alias(
            field
        )


def _array_literal(values: Sequence, data_type: DataType) -> Column:
    """Build an array literal from a single JSON string, which is much cheaper than one literal per value."""
    values_json = json.dumps(
        values, default=lambda binary: base64.b64encode(binary).decode()
    )
    return from_json(lit(values_json), ArrayType(data_type))
