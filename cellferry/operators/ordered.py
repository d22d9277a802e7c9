"""Running sums, minima and maxima over ordered groups of any size.

A plain window sends a whole group to one task. This module range-partitions large groups into
buckets by sort key, runs the window within each bucket, and combines the result with the aggregate
of the preceding buckets. Bucket boundaries come from a sample and don't affect the results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cellferry.operators.search import SortedList, collect_if_small
from cellferry.settings import HOT_KEY_MIN_ROWS, get_shuffle_partitions
from cellferry.sources.files import materialize

BUCKET_COLUMN = "_lane"

_BUCKETS_PER_PARTITION = 4
_MAX_BUCKETS = 65_536
_SAMPLES_PER_BUCKET = 16

# Bucket boundaries are serialized with every task, so long keys result in fewer, wider buckets.
_MAX_BOUNDARY_BYTES = 16 << 20


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results over two row ranges can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum that is 0 for an empty window."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Build a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class Lanes:
    """Computes running aggregates over groups of rows, sorted ascending by the ``order`` columns.

    Use :meth:`cut` unless every group is known to fit in one task. Group columns must not be null.
    If ``is_cut`` is true, rows have a bucket ID that increases with the sort order within each large
    group and is null in all other groups.
    """

    rows: DataFrame
    order: Sequence[str]
    group: Sequence[str] = ()
    is_cut: bool = False

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        order_cols: Sequence[str],
        group_cols: Sequence[str] = (),
        *,
        stored: bool = False,
    ) -> "Lanes":
        """Split large groups into range buckets, materializing ``df`` first unless it is already ``stored``."""
        df = df if stored else materialize(df)
        row_count = df.count()
        if row_count <= HOT_KEY_MIN_ROWS.get(df.sparkSession):
            return cls(df, order_cols, group_cols)
        return cls(
            _assign_range_buckets(df, row_count, order_cols, group_cols),
            order_cols,
            group_cols,
            is_cut=True,
        )

    def before(self, **aggs: RunningAggregate) -> "Lanes":
        """Add running aggregates over the preceding rows in each group, excluding the current row."""
        return self._run(aggs, asc)

    def after(self, **aggs: RunningAggregate) -> "Lanes":
        """Add running aggregates over the following rows in each group, excluding the current row."""
        return self._run(aggs, desc)

    def result(self) -> DataFrame:
        """Return the rows with the aggregates added so far, dropping the bucket column."""
        return self.rows.drop(BUCKET_COLUMN)

    def _run(
        self, aggs: Mapping[str, RunningAggregate], direction: Callable[[str], Column]
    ) -> "Lanes":
        df, partition_cols, prefix_aggs = (
            self.rows,
            list(self.group),
            dict.fromkeys(aggs, lit(None)),
        )
        if self.is_cut:
            partition_cols.append(BUCKET_COLUMN)
            # Safe to broadcast: one row per bucket, and at most 2 * _MAX_BUCKETS buckets.
            df = df.join(
                broadcast(self._carry(aggs, direction)), partition_cols, "left"
            )
            prefix_aggs = {name: col("_carry")[name] for name in aggs}
        window = _preceding_rows_window(partition_cols, self.order, direction)
        running_cols = {
            name: agg.combine(agg.aggregate(agg.value).over(window), prefix_aggs[name])
            for name, agg in aggs.items()
        }
        return replace(self, rows=df.withColumns(running_cols).drop("_carry"))

    def _carry(
        self, aggs: Mapping[str, RunningAggregate], direction: Callable[[str], Column]
    ) -> DataFrame:
        """For each bucket, aggregate the buckets of its group that precede it in the sort ``direction``."""
        partial_aggs = (
            self.rows.where(col(BUCKET_COLUMN).isNotNull())
            .groupBy(*self.group, BUCKET_COLUMN)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        )
        window = _preceding_rows_window(self.group, [BUCKET_COLUMN], direction)
        prefix_aggs = (
            agg.aggregate(col(name)).over(window).alias(name)
            for name, agg in aggs.items()
        )
        return partial_aggs.select(
            *self.group, BUCKET_COLUMN, struct(*prefix_aggs).alias("_carry")
        )


def _preceding_rows_window(
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    direction: Callable[[str], Column],
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _assign_range_buckets(
    df: DataFrame, row_count: int, order_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Use every nth row of a bounded sample as a boundary, so only groups larger than a bucket are split."""
    num_buckets = min(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_BUCKETS
    )
    hashed = df.withColumn("_group", xxhash64(*group_cols) if group_cols else lit(0))
    sample = hashed.select("_group", *order_cols).sample(
        min(1.0, num_buckets * _SAMPLES_PER_BUCKET / row_count), seed=0
    )
    rank = row_number().over(Window.partitionBy("_group").orderBy(*order_cols))
    ranked = sample.withColumn("_place", rank)
    stride = _SAMPLES_PER_BUCKET
    while (
        boundary_rows := collect_if_small(
            ranked.where(col("_place") % stride == 0), _MAX_BOUNDARY_BYTES
        )
    ) is None:
        stride *= 4
    boundaries = SortedList(
        sorted(boundary_rows, key=itemgetter("_group", "_place")), sample.schema
    )
    bucketed = boundaries.count_up_to(hashed, sample.columns, BUCKET_COLUMN)
    if group_cols:
        bucket_id = col(BUCKET_COLUMN)
        is_split = col("_group").isin(
            boundaries.value("_group", bucket_id),
            boundaries.value("_group", bucket_id + 1),
        )
        bucketed = bucketed.withColumn(BUCKET_COLUMN, when(is_split, bucket_id))
    return bucketed.drop("_group")
