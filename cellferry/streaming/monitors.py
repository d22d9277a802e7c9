"""Migration monitors for edit feed progress, hot regions and unmatched Puts."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from cellferry.functions.cells import cell_size, has_cell_type, host_or_unknown
from cellferry.functions.numbers import floor_to_multiple
from cellferry.model import COORDINATE, HOUR_MS, PUT
from cellferry.operators.compare import (
    fingerprint_values,
    has_same_value,
    union_with_side,
)
from cellferry.operators.ranges import BOUNDS, RangeLookup
from cellferry.operators.selection import filter_families
from cellferry.sources.files import Location
from cellferry.sources.inputs import BYTES, LONG, TEXT, schema_of
from cellferry.sources.parts import publish
from cellferry.streaming.job import StreamJob
from cellferry.streaming.state import (
    DeduplicationLog,
    KeyedState,
    filter_to_batch_range,
)


class FeedProgressMonitor(StreamJob):
    """Aggregates metrics over the deduplicated edit feed by log hour and host.

    An edit is ``slow`` if it was shipped more than ``slow_ms`` after it was logged.
    """

    _KEY = ("hour_ms", "host")
    _EDITS = schema_of(
        seq=LONG, hour_ms=LONG, host=TEXT, row_key=BYTES, bytes=LONG, lag_ms=LONG
    )
    _COUNTERS = schema_of(
        hour_ms=LONG,
        host=TEXT,
        edits=LONG,
        put_rows=LONG,
        bytes=LONG,
        max_lag_ms=LONG,
        slow=LONG,
        unshipped=LONG,
    )

    def __init__(self, folder: Location, slow_ms: int = 60_000):
        super().__init__(folder)
        self.slow_ms = slow_ms
        self._journal = DeduplicationLog(folder / "journal", self._EDITS)
        self._counters = KeyedState(folder / "counters", self._COUNTERS, self._KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "seq",
            floor_to_multiple(col("logged_ms"), HOUR_MS).alias("hour_ms"),
            host_or_unknown().alias("host"),
            "row_key",
            cell_size().alias("bytes"),
            (col("shipped_ms") - col("logged_ms")).alias("lag_ms"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._counters.has(batch_id):
            return
        edits = self._journal.admit(batch, batch_id)
        lag = col("lag_ms")
        group_cols = [*self._KEY, "row_key"]
        deltas = edits.groupBy(*group_cols).agg(
            count("*").alias("edits"),
            lit(1).alias("put_rows"),
            F.sum("bytes").alias("bytes"),
            F.max(lag).alias("max_lag_ms"),
            count_if(lag > self.slow_ms).alias("slow"),
            count_if(lag.isNull()).alias("unshipped"),
        )
        if (previous_edits := self._journal.before(batch_id)) is not None:
            seen_rows = (
                filter_to_batch_range(previous_edits, edits, "hour_ms")
                .select(*group_cols)
                .distinct()
            )
            affected_keys = edits.select(*self._KEY).distinct()
            deltas = (
                deltas.join(
                    seen_rows.withColumn("is_known", lit(True)), group_cols, "left"
                )
                .withColumn("put_rows", col("is_known").isNull().cast("long"))
                .drop("row_key", "is_known")
                .unionByName(
                    self._counters.read().join(
                        affected_keys, list(self._KEY), "left_semi"
                    )
                )
            )
        sums = (
            F.sum(name).alias(name)
            for name in ("edits", "put_rows", "bytes", "slow", "unshipped")
        )
        totals = deltas.groupBy(*self._KEY).agg(
            *sums, F.max("max_lag_ms").alias("max_lag_ms")
        )
        self._counters.update(batch_id, totals)

    def result(self) -> DataFrame:
        return self._counters.read()


class HotRegionMonitor(StreamJob):
    """Detects regions that receive more than ``1 / one_in`` of the edits in a sliding window over log time.

    Each batch publishes a new version of the result to the job's ``hot_regions`` directory.
    """

    _EDITS = schema_of(seq=LONG, slide_ms=LONG, region_id=LONG)
    _COUNTS = schema_of(window_ms=LONG, region_id=LONG, edits=LONG, window_edits=LONG)

    def __init__(
        self,
        folder: Location,
        regions: DataFrame,
        one_in: int = 10,
        slide_ms: int = HOUR_MS // 4,
        slides_per_window: int = 4,
    ):
        super().__init__(folder)
        self.one_in = one_in
        self.slide_ms = slide_ms
        self.slides_per_window = slides_per_window
        self._regions = RangeLookup(regions.select("region_id", *BOUNDS))
        self._journal = DeduplicationLog(folder / "journal", self._EDITS)
        self._counts = KeyedState(
            folder / "counts", self._COUNTS, ["window_ms", "region_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        slide_start = floor_to_multiple(col("logged_ms"), self.slide_ms)
        return stream.select("seq", slide_start.alias("slide_ms"), "row_key")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self._counts.has(batch_id):
            self._count(batch, batch_id)
        publish(self.result(), self.folder / "hot_regions")

    def result(self) -> DataFrame:
        return self._counts.read().where(
            self.one_in * col("edits") > col("window_edits")
        )

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        edits = self._journal.admit(
            self._regions.label(batch).drop("row_key"), batch_id
        )
        window_starts = (
            col("slide_ms") - i * self.slide_ms for i in range(self.slides_per_window)
        )
        deltas = (
            edits.groupBy("slide_ms", "region_id")
            .agg(count("*").alias("edits"))
            .select(
                explode(array(*window_starts)).alias("window_ms"), "region_id", "edits"
            )
        )
        # A window's total changes for all of its regions, including those with no edits in this batch.
        previous_counts = (
            self._counts.read()
            .join(deltas, "window_ms", "left_semi")
            .drop("window_edits")
        )
        counts = (
            deltas.unionByName(previous_counts)
            .groupBy("window_ms", "region_id")
            .agg(F.sum("edits").alias("edits"))
            .withColumn(
                "window_edits", F.sum("edits").over(Window.partitionBy("window_ms"))
            )
        )
        self._counts.update(batch_id, counts)


class PutMatcher(StreamJob):
    """Tracks the coordinates whose latest Puts do not yet match between the source and target streams.

    Build the input with :meth:`both`. Delete markers are ignored, and long values are stored as digests.

    The latest Puts are held in Spark's state store, so a batch never rereads earlier input. The result is
    written to the job's ``unmatched`` directory and can be read with :meth:`KeyedState.open`.
    """

    _UNMATCHED = schema_of(
        row_key=BYTES, family=TEXT, qualifier=BYTES, ts=LONG, verdict=TEXT
    )

    def __init__(self, folder: Location, families: Collection[str] | None = None):
        super().__init__(folder)
        self.families = families
        self._unmatched = KeyedState(folder / "unmatched", self._UNMATCHED, COORDINATE)

    @staticmethod
    def both(source: DataFrame, target: DataFrame) -> DataFrame:
        """Union the source and target streams into this job's input, tagging each row with its side."""
        return union_with_side(source=source, target=target)

    def prepare(self, stream: DataFrame) -> DataFrame:
        puts = fingerprint_values(
            filter_families(stream.where(has_cell_type(PUT)), self.families)
        )
        latest_puts = (
            F.max(when(col("side") == side, struct("seq", "cell_value"))).alias(name)
            for side, name in enumerate(("source", "target"))
        )
        mismatch_type = (
            when(col("target").isNull(), "only_source")
            .when(col("source").isNull(), "only_target")
            .when(~has_same_value("source", "target"), "different")
        )
        return (
            puts.groupBy(*COORDINATE)
            .agg(*latest_puts)
            .select(*COORDINATE, mismatch_type.alias("verdict"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._unmatched.has(batch_id):
            # Spark only updates the state store when the batch is evaluated, so force a no-op write.
            batch.write.format("noop").mode("append").save()
        else:
            self._unmatched.apply(
                batch_id, batch.withColumn("removed", col("verdict").isNull())
            )

    def result(self) -> DataFrame:
        return self._unmatched.read()
