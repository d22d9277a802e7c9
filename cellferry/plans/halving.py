"""Bisect oversized key ranges until every task is small, without rescanning the keys for each split.

Boundary keys are those at which the cumulative size crosses a multiple of the task size. An
oversized range contains a boundary key and is split just past the common prefix of its keys. Splits
therefore occur only where keys diverge from a boundary key, and keys that diverge at the same byte can
be treated as a single *block*. Regardless of table size, there are at most 257 blocks per prefix of a
boundary key, and each region is bisected using only its own blocks.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, substring
from pyspark.sql.pandas.types import to_arrow_schema

from cellferry.functions.keys import common_prefix_length
from cellferry.functions.numbers import proportional_bucket_index
from cellferry.operators.ranges import BOUNDS, RangeLookup
from cellferry.operators.search import SortedList
from cellferry.plans.splits import compute_live_row_sizes, with_bytes_before
from cellferry.sources.files import materialize, stored_result
from cellferry.sources.inputs import BYTES, INT, LONG, schema_of

_TASK_SCHEMA = schema_of(
    region_id=LONG,
    start_key=BYTES,
    stop_key=BYTES,
    depth=INT,
    row_keys=LONG,
    bytes=LONG,
)


@stored_result
def halve_heavy_regions(cells: DataFrame, regions: DataFrame, tasks: int) -> DataFrame:
    """Split regions until each range is one row or holds at most 1/``tasks`` of the live bytes.

    The split point is midway between the first differing bytes of a range's minimum and maximum keys.
    ``depth`` is the number of splits that produced a range.
    """
    row_sizes = materialize(compute_live_row_sizes(cells))
    cumulative_sizes, total_bytes = with_bytes_before(row_sizes, "row_key")
    regions = regions.select("region_id", *BOUNDS)
    blocks = (
        RangeLookup(regions)
        .label(
            _with_prefix_block(
                row_sizes, _find_boundary_keys(cumulative_sizes, total_bytes, tasks)
            )
        )
        .groupBy("region_id", "block")
        .agg(count("*").alias("row_keys"), F.sum("bytes").alias("bytes"))
        .withColumnRenamed("region_id", "block_region")
    )
    arrow_schema = to_arrow_schema(_TASK_SCHEMA)
    max_task_bytes = total_bytes // tasks

    def split_region(region: pa.Table, region_blocks: pa.Table) -> pa.Table:
        sorted_blocks = region_blocks.sort_by("block").to_pydict()
        ranges = (
            task
            for row in region.to_pylist()
            for task in _bisect_region(row, sorted_blocks, max_task_bytes)
        )
        return pa.Table.from_pylist(list(ranges), arrow_schema)

    by_region = regions.groupBy("region_id").cogroup(blocks.groupBy("block_region"))
    return by_region.applyInArrow(split_region, _TASK_SCHEMA)


def _find_boundary_keys(
    cumulative_sizes: DataFrame, total_bytes: int, tasks: int
) -> SortedList:
    """Return up to ``tasks`` keys at which the cumulative size crosses a multiple of the task size."""
    bytes_before = col("bytes_before")
    bytes_after = col("bytes_before") + col("bytes")
    crosses_boundary = proportional_bucket_index(
        bytes_after, total_bytes, tasks
    ) > proportional_bucket_index(bytes_before, total_bytes, tasks)
    boundary_keys = cumulative_sizes.where(crosses_boundary).select("row_key")
    return SortedList(sorted(boundary_keys.collect()), boundary_keys.schema)


def _with_prefix_block(row_sizes: DataFrame, boundary_keys: SortedList) -> DataFrame:
    """Add each key's ``block``: its prefix through the byte where it diverges from all boundary keys."""
    key, position = col("row_key"), col("place")
    prefix_length = greatest(
        common_prefix_length(key, col("mark_below")),
        common_prefix_length(key, col("mark_above")),
    )
    return (
        boundary_keys.count_up_to(row_sizes, ["row_key"], "place")
        .withColumn("mark_below", boundary_keys.value("row_key", position))
        .withColumn("mark_above", boundary_keys.value("row_key", position + 1))
        .select(key, "bytes", substring(key, 1, prefix_length + 1).alias("block"))
    )


def _bisect_region(
    region: dict, blocks: dict[str, Sequence], max_task_bytes: int
) -> Iterator[dict]:
    """Yield the final task ranges of one region, given its blocks in key order."""
    prefixes = blocks["block"]
    keys_before = [0, *accumulate(blocks["row_keys"])]
    bytes_before = [0, *accumulate(blocks["bytes"])]
    pending = [(0, len(prefixes), {**region, "depth": 0})]
    while pending:
        start, end, task = pending.pop()
        range_bytes = bytes_before[end] - bytes_before[start]
        if end - start < 2 or range_bytes <= max_task_bytes:
            yield {
                **task,
                "row_keys": keys_before[end] - keys_before[start],
                "bytes": range_bytes,
            }
            continue
        split_key = _midpoint_key(prefixes[start], prefixes[end - 1])
        split_index = bisect_left(prefixes, split_key, start, end)
        depth = task["depth"] + 1
        pending.append(
            (split_index, end, {**task, "start_key": split_key, "depth": depth})
        )
        pending.append(
            (start, split_index, {**task, "stop_key": split_key, "depth": depth})
        )


def _midpoint_key(min_key: bytes, max_key: bytes) -> bytes:
    prefix = commonprefix([min_key, max_key])
    low = min_key[len(prefix)] if len(min_key) > len(prefix) else -1
    return prefix + bytes([(low + max_key[len(prefix)] + 1) // 2])
