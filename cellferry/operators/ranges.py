"""Key range operations: clipping, splitting, merging and lookup by key.

A range is a row with ``start_key`` (inclusive) and ``stop_key`` (exclusive), compared in unsigned
byte order. An empty or null bound means unbounded. No operator here compares every key with every
range.
"""

from functools import reduce
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_replace,
    right,
    sequence,
    size,
    struct,
    unhex,
    when,
)

from cellferry.functions.keys import (
    is_before_stop_key,
    uniform_split_bounds,
    encode_key_bound,
    decode_key_bound,
    encode_stop_bound,
)
from cellferry.operators.ordered import Lanes, running_max, total
from cellferry.operators.search import SortedList, collect_if_small
from cellferry.operators.selection import row_key_within
from cellferry.operators.skew import HotKeys, salted_lookup_join
from cellferry.settings import INLINE_RANGES_MAX_BYTES
from cellferry.sources.files import materialize

BOUNDS = ("start_key", "stop_key")

_MAX_PUSHED_RANGES = 16


def clip_ranges(
    ranges: DataFrame, start_row: bytes = b"", stop_row: bytes = b""
) -> DataFrame:
    """Clip the ranges to ``[start_row, stop_row)`` and drop any that become empty."""
    start, stop = _bounds()
    clipped = ranges.withColumns(
        {
            "start_key": greatest(start, lit(start_row)),
            "stop_key": decode_key_bound(
                least(encode_stop_bound(stop), encode_stop_bound(lit(stop_row)))
            ),
        }
    )
    return _filter_nonempty_ranges(clipped)


def split_ranges(ranges: DataFrame, split_count: int) -> DataFrame:
    """Split each range into ``split_count + 1`` uniform subranges, indexed from 0 by ``piece``.

    The subranges cover their range without gaps or overlaps, and unbounded ends stay unbounded. A
    range is left unsplit if it is too narrow or if ``split_count`` is 0 or less.
    """
    start, stop = _bounds()
    bounds = (
        uniform_split_bounds(start, stop, split_count + 1)
        if split_count > 0
        else array(start, stop)
    )
    split_index = col("piece")
    return (
        ranges.withColumn("_bounds", bounds)
        .withColumn("piece", explode(sequence(lit(0), size("_bounds") - 2)))
        .withColumns(
            {
                "start_key": get("_bounds", split_index),
                "stop_key": get("_bounds", split_index + 1),
            }
        )
        .drop("_bounds")
    )


def prefix_ranges(prefixes: DataFrame) -> DataFrame:
    """Convert each ``prefix`` to its key range, or to an exact-match range if ``single_key`` is true."""
    prefix = col("prefix")
    trimmed_hex = regexp_replace(F.hex(prefix), "(?:FF)+$", "")
    incremented_byte = lpad(
        F.hex(conv(right(trimmed_hex, lit(2)), 16, 10).cast("int") + 1), 2, "0"
    )
    prefix_stop = when(
        trimmed_hex != "",
        unhex(concat(left(trimmed_hex, length(trimmed_hex) - 2), incremented_byte)),
    )
    stop = when(col("single_key"), concat(prefix, lit(bytes(1)))).otherwise(prefix_stop)
    return prefixes.select(prefix.alias("start_key"), stop.alias("stop_key"))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent ranges, counting the inputs of each in a ``ranges`` column."""
    start = col("start")
    new_range_start = when(coalesce(start > col("reach"), lit(True)), start)
    annotated = (
        _with_preceding_max_stop(_group_ranges_by_start(ranges))
        .before(last_opened=running_max(new_range_start))
        .result()
    )
    return annotated.groupBy(
        decode_key_bound(coalesce(new_range_start, "last_opened")).alias("start_key")
    ).agg(
        decode_key_bound(F.max("stop")).alias("stop_key"),
        F.sum("ranges").alias("ranges"),
    )


def find_range_gaps(ranges: DataFrame) -> DataFrame:
    """Return the complement of ``ranges`` in the key space as disjoint ranges."""
    end_sentinel = ranges.sparkSession.range(1, numPartitions=1).select(
        encode_stop_bound(lit(b"")).alias("start")
    )
    annotated = _with_preceding_max_stop(
        _group_ranges_by_start(ranges).unionByName(
            end_sentinel, allowMissingColumns=True
        )
    ).result()
    preceding_max_stop = coalesce("reach", encode_key_bound(lit(b"")))
    return annotated.where(col("start") > preceding_max_stop).select(
        decode_key_bound(preceding_max_stop).alias("start_key"),
        decode_key_bound(col("start")).alias("stop_key"),
    )


def sum_by_range(
    ranges: DataFrame, range_id_col: str, key_metrics: DataFrame
) -> DataFrame:
    """For each range, sum the rows of ``key_metrics`` whose ``row_key`` it contains.

    All columns other than ``row_key`` must be non-negative metrics. Ranges may overlap: each sum is
    the running total at the stop minus that at the start, so the cost scales with keys plus ranges.
    """
    metric_cols = [name for name in key_metrics.columns if name != "row_key"]
    start, stop = _bounds()
    endpoints = array(
        struct(encode_key_bound(start).alias("_point"), lit(-1).alias("_sign")),
        struct(encode_stop_bound(stop).alias("_point"), lit(1).alias("_sign")),
    )
    points = key_metrics.select(
        encode_key_bound(col("row_key")).alias("_point"),
        lit(True).alias("_is_key"),
        *metric_cols,
    ).unionByName(
        ranges.select(range_id_col, lit(False).alias("_is_key"), inline(endpoints)),
        allowMissingColumns=True,
    )
    running_totals = Lanes.cut(points, ["_point", "_is_key", range_id_col]).before(
        **{f"_{name}": total(col(name)) for name in metric_cols}
    )
    sums = (
        greatest(F.sum(col("_sign") * col(f"_{name}")), lit(0)).alias(name)
        for name in metric_cols
    )
    return (
        running_totals.result().where(~col("_is_key")).groupBy(range_id_col).agg(*sums)
    )


class RangeLookup:
    """Looks up the range that contains a key, among non-overlapping ranges.

    Ranges that fit in ``spark.cellferry.ranges.maxInlineBytes`` are searched inside each task, without
    a shuffle. Above that size, keys and ranges are sorted together.
    """

    def __init__(self, ranges: DataFrame):
        self._labels = [name for name in ranges.columns if name not in BOUNDS]
        self._ranges = _filter_nonempty_ranges(ranges).select(*BOUNDS, *self._labels)
        self._inline = None
        rows = collect_if_small(
            self._ranges, INLINE_RANGES_MAX_BYTES.get(ranges.sparkSession)
        )
        if rows is not None:
            self._inline = SortedList(
                sorted(rows, key=itemgetter(0)), self._ranges.schema
            )

    def label(self, df: DataFrame, key_col: str = "row_key") -> DataFrame:
        """Add the label columns of the range containing each row's key, or nulls if no range matches."""
        in_range = _in_found_range(key_col)
        labels = {name: when(in_range, col("_range")[name]) for name in self._labels}
        return self._with_range(df, key_col).withColumns(labels).drop("_range")

    def inside(self, cells: DataFrame, hot_rows: HotKeys) -> DataFrame:
        """Return the cells whose row key falls in one of the ranges.

        A few inline ranges are pushed down to the scan; with more, only their overall span is.
        """
        in_range = _in_found_range("row_key")
        if self._inline is None:
            matched_keys = self._with_range(
                cells.select("row_key").distinct(), "row_key"
            ).where(in_range)
            return salted_lookup_join(
                cells, materialize(matched_keys.drop("_range")), hot_rows, "left_semi"
            )
        ranges = self._inline.entries
        if len(ranges) <= _MAX_PUSHED_RANGES:
            return cells.where(
                reduce(
                    or_, (row_key_within(*entry[:2]) for entry in ranges), lit(False)
                )
            )
        prefiltered = cells.where(
            row_key_within(ranges[0].start_key, ranges[-1].stop_key)
        )
        return self._with_range(prefiltered, "row_key").where(in_range).drop("_range")

    def _with_range(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add ``_range``, the last range that starts at or before the key."""
        if self._inline is not None:
            fields = (
                self._inline.value(name, col("_range")) for name in self._ranges.columns
            )
            indexed = self._inline.count_up_to(df, [key_col], "_range")
            return indexed.withColumn("_range", struct(*fields))
        range_starts = self._ranges.select(
            col("start_key").alias(key_col),
            lit(-1).alias("_no"),
            struct("*").alias("_starts"),
        )
        # A unique row ID lets rows with the same key be split across buckets.
        rows_with_id = df.withColumn("_no", monotonically_increasing_id())
        bucketed = Lanes.cut(
            rows_with_id.unionByName(range_starts, allowMissingColumns=True),
            [key_col, "_no"],
        )
        rows_with_range = bucketed.before(_range=running_max(col("_starts"))).result()
        return rows_with_range.where(col("_no") >= 0).select(*df.columns, "_range")


def _in_found_range(key_col: str) -> Column:
    return coalesce(
        is_before_stop_key(col(key_col), col("_range.stop_key")), lit(False)
    )


def _bounds() -> tuple[Column, Column]:
    return coalesce("start_key", lit(b"")), coalesce("stop_key", lit(b""))


def _filter_nonempty_ranges(ranges: DataFrame) -> DataFrame:
    """Drop empty and reversed ranges, and replace null bounds with empty byte strings."""
    start, stop = _bounds()
    return ranges.where(is_before_stop_key(start, stop)).withColumns(
        {"start_key": start, "stop_key": stop}
    )


def _group_ranges_by_start(ranges: DataFrame) -> DataFrame:
    """Return the maximum encoded ``stop`` and the number of ``ranges`` for each encoded ``start``."""
    return (
        _filter_nonempty_ranges(ranges)
        .groupBy(encode_key_bound(col("start_key")).alias("start"))
        .agg(
            F.max(encode_stop_bound(col("stop_key"))).alias("stop"),
            count("*").alias("ranges"),
        )
    )


def _with_preceding_max_stop(grouped_ranges: DataFrame) -> Lanes:
    """Add ``reach``, the maximum stop bound among the ranges that start earlier."""
    return Lanes.cut(grouped_ranges, ["start"]).before(reach=running_max(col("stop")))
