"""Mitigate data skew by detecting hot keys and distributing their rows across tasks.

Hot keys are detected from a sample and only affect partitioning. A false negative or false
positive changes a job's run time but not its results.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    rand,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cellferry.functions.cells import value_bytes
from cellferry.model import (
    COLUMN_KEY_FIELDS,
    COORDINATE,
    ROW_KEY_FIELDS,
    FAMILY_KEY_FIELDS,
)
from cellferry.settings import (
    HOT_KEY_MIN_INPUT_BYTES,
    HOT_KEY_MIN_ROWS,
    get_shuffle_partitions,
)
from cellferry.sources.files import materialize

# Expected number of sampled rows for the smallest hot key.
_TARGET_SAMPLE_HITS = 25

# Number of value bytes that cost as much to process as one additional row.
_BYTES_PER_ROW = 256

# A key is hot once it would fill this fraction of an average shuffle partition.
_HOT_PARTITION_FRACTION = 0.25

# Skew handling needs extra scans, so it is only worthwhile once a key reaches these multiples of the
# average load per core or of the minimum hot key row count, respectively.
_STRAGGLER_LOAD_FACTOR = 1.5
_STRAGGLER_MIN_ROWS = 20

# Salt buckets per partition that a hot key would fill. Small buckets let hashing balance the load.
_SALT_BUCKETS_PER_PARTITION = 32

_MAX_LISTED_KEY_BYTES = 256
_BUSY_SPLIT_BYTES = 32 << 20

_SALT_COLUMN = "_piece"

# Materialized sample columns: a cell's cost including its value, and the random number used to sample it.
WEIGHT, _DRAW = "_weight", "_draw"


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key whose leading column is the row key.

    ``shares`` maps the 64-bit hash of each value to its salt bucket count.
    ``row_keys`` holds their row keys, or is empty if any of those is too long to list.
    """

    key: tuple[str, ...]
    shares: Mapping[int, int] = field(default_factory=dict)
    row_keys: frozenset[bytes] = frozenset()

    def __bool__(self) -> bool:
        return bool(self.shares)

    @property
    def matches(self) -> Column:
        """Whether a row has a hot key. The filter on ``row_keys`` enables data skipping in the scan."""
        if not self.shares:
            return lit(False)
        condition = self._among(self.shares)
        if self.row_keys:
            key_literals = ", ".join(
                f"X'{row_key.hex()}'" for row_key in sorted(self.row_keys)
            )
            condition = f"row_key IN ({key_literals}) AND {condition}"
        return expr(condition)

    @property
    def share_count(self) -> Column:
        """The number of salt buckets for a row's key; 1 if the key is not hot."""
        count_sql = "1"
        for bucket_count in sorted(set(self.shares.values())):
            hashes = (
                key_hash
                for key_hash, count in self.shares.items()
                if count == bucket_count
            )
            count_sql = f"IF({self._among(hashes)}, {bucket_count}, {count_sql})"
        return expr(count_sql)

    def _among(self, hashes: Iterable[int]) -> str:
        return f"xxhash64({', '.join(self.key)}) IN ({', '.join(f'{value}L' for value in sorted(hashes))})"


def find_hot_keys(df: DataFrame, *keys: tuple[str, ...]) -> list[HotKeys]:
    """Find the hot values of several keys in one sampling pass.

    A hot value fills at least a quarter of a shuffle partition, so each key has at most four hot
    values per partition, regardless of data size. Rows with a ``cell_value`` are weighted by its
    length, so a row with a few large values is also detected. A single cell cannot be split and
    is never hot.

    If ``df`` comes from :func:`materialize_sample`, the result applies to the cells it was sampled from.
    """
    spark = df.sparkSession
    is_sample = _DRAW in df.columns
    if not is_sample and _fits_one_task(df):
        return [HotKeys(key) for key in keys]
    min_rows, fraction = _get_sampling_params(spark)
    hashes = array(*(xxhash64(*key) for key in keys))
    short_row_key = when(length("row_key") <= _MAX_LISTED_KEY_BYTES, col("row_key"))
    required_cols = {_DRAW}.union(*keys)
    hits_df = (
        df.select(
            *(name for name in df.columns if name in required_cols),
            (_weight(df) * fraction).alias("hits"),
        )
        .where((col(_DRAW) if is_sample else rand(seed=0)) < col("hits"))
        .select(
            short_row_key.alias("row_key"),
            "hits",
            posexplode(hashes).alias("key_no", "key_hash"),
        )
        .groupBy("row_key", "key_no", "key_hash")
        .agg(
            F.sum(greatest("hits", lit(1.0))).alias("hits"),
            F.count("*").alias("sampled"),
        )
    )
    num_partitions = get_shuffle_partitions(spark)
    min_hits = min_rows * fraction
    # hits is always >= sampled, but Spark only reuses the scan and shuffle if the total references both.
    total_hits = hits_df.agg(F.sum(greatest("hits", "sampled")) / len(keys)).scalar()
    hot_key_stats = (
        hits_df.withColumn("share", col("hits") / total_hits)
        .where(
            (col("hits") >= min_hits)
            & (col("share") * num_partitions >= _HOT_PARTITION_FRACTION)
        )
        .where("sampled > 1")
        .collect()
    )
    straggler_share = _STRAGGLER_LOAD_FACTOR / spark.sparkContext.defaultParallelism
    if not any(
        row.share >= straggler_share or row.hits >= _STRAGGLER_MIN_ROWS * min_hits
        for row in hot_key_stats
    ):
        hot_key_stats = []
    return [
        _build_hot_keys(
            key,
            [row for row in hot_key_stats if row.key_no == key_index],
            num_partitions,
        )
        for key_index, key in enumerate(keys)
    ]


def materialize_sample(cells: DataFrame) -> DataFrame:
    """Materialize a sample for reuse across hot key searches, each of which may use a subset of it.

    ``cell_value`` is replaced by ``WEIGHT``. Drop that column for operations that do not process values.
    """
    _, fraction = _get_sampling_params(cells.sparkSession)
    weighted_df = (
        cells.withColumn(WEIGHT, _weight(cells))
        .drop("cell_value")
        .withColumn(_DRAW, rand(seed=0))
    )
    sample_df = weighted_df.where(col(_DRAW) < col(WEIGHT) * fraction)
    return sample_df.limit(0) if _fits_one_task(cells) else materialize(sample_df)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, how: str
) -> DataFrame:
    """Join a skewed ``df`` on ``hot_keys.key`` to ``lookup_df``, which has one row per key.

    Rows with a hot key are salted, and the matching lookup row is replicated for each salt. ``how``
    must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if not hot_keys:
        return df.join(lookup_df, list(hot_keys.key), how)
    # Salting by input partition ID also distributes identical rows, and is stable across task retries.
    salted_df = df.withColumn("_salt", spark_partition_id() % hot_keys.share_count)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), hot_keys.share_count - 1))
    )
    return salted_df.join(replicated_df, [*hot_keys.key, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class HotSpots:
    """The hot keys of a cell table at the row, family, column and coordinate levels."""

    rows: HotKeys = HotKeys(ROW_KEY_FIELDS)
    families: HotKeys = HotKeys(FAMILY_KEY_FIELDS)
    columns: HotKeys = HotKeys(COLUMN_KEY_FIELDS)
    coordinates: HotKeys = HotKeys(COORDINATE)

    @classmethod
    def of(cls, cells: DataFrame) -> "HotSpots":
        return cls(
            *find_hot_keys(
                cells, ROW_KEY_FIELDS, FAMILY_KEY_FIELDS, COLUMN_KEY_FIELDS, COORDINATE
            )
        )

    @property
    def in_deep_column(self) -> Column:
        """Whether a cell is in a hot column, which implies that its family is also hot."""
        return self.families.matches & (self.columns.share_count > 1)


@dataclass(frozen=True)
class Spread:
    """Cells partitioned by the ``cluster`` columns, so that subsequent operations need no shuffle.

    A regular row stays in one partition. Hot rows are split by family, hot families by column and
    hot columns by ts.
    """

    cells: DataFrame
    cluster: tuple[str, ...] = ()

    @classmethod
    def of(cls, cells: DataFrame, hot_spots: HotSpots) -> "Spread":
        if not hot_spots.rows:
            return cls(cells.repartition(*ROW_KEY_FIELDS), ROW_KEY_FIELDS)
        ts_bucket = pmod(F.hash("ts"), hot_spots.columns.share_count)
        salt = (
            when(~hot_spots.rows.matches, 0)
            .when(~hot_spots.families.matches, F.hash("family"))
            .otherwise(F.hash("family", "qualifier", ts_bucket))
        )
        return cls(
            cells.withColumn(_SALT_COLUMN, salt).repartition(
                *ROW_KEY_FIELDS, _SALT_COLUMN
            ),
            (*ROW_KEY_FIELDS, _SALT_COLUMN),
        )

    def window(self, *cols: str) -> WindowSpec:
        """Return a window partitioned by the ``cluster`` columns and ``cols``."""
        return Window.partitionBy(*self.cluster, *cols)

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "Spread":
        """Apply a transformation, which must preserve the partitioning."""
        return Spread(transform(self.cells), self.cluster)

    def aggregate(self, group_cols: Sequence[str], *aggregates: Column) -> DataFrame:
        """Aggregate by ``group_cols``. Groups must not span partitions."""
        grouped = self.cells.groupBy(*dict.fromkeys([*self.cluster, *group_cols]))
        return grouped.agg(*aggregates).drop(_SALT_COLUMN)

    def result(self) -> DataFrame:
        return self.cells.drop(_SALT_COLUMN)


def process_hot_rows_separately(
    cells: DataFrame, transform: Callable[[DataFrame, HotSpots], DataFrame]
) -> DataFrame:
    """Apply a per-row-key ``transform`` to regular and hot rows separately, and union the results.

    This limits the extra shuffles needed for skew handling to the hot rows.
    """
    hot_spots = HotSpots.of(cells)
    if not hot_spots.rows:
        return transform(cells, hot_spots)
    regular_df = transform(cells.where(~hot_spots.rows.matches), HotSpots())
    return regular_df.unionByName(
        transform(cells.where(hot_spots.rows.matches), hot_spots)
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the input has too few splits to use all cores. Larger inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if input_bytes(df) < num_cores * _BUSY_SPLIT_BYTES
        else df
    )


def _fits_one_task(df: DataFrame) -> bool:
    return input_bytes(df) < HOT_KEY_MIN_INPUT_BYTES.get(df.sparkSession)


def _get_sampling_params(spark: SparkSession) -> tuple[int, float]:
    """Return the minimum row count of a hot key and the sampling fraction needed to detect one."""
    min_rows = max(HOT_KEY_MIN_ROWS.get(spark), 1)
    return min_rows, min(1.0, _TARGET_SAMPLE_HITS / min_rows)


def _weight(df: DataFrame) -> Column:
    if "cell_value" in df.columns:
        return 1 + value_bytes() / _BYTES_PER_ROW
    return col(WEIGHT) if WEIGHT in df.columns else lit(1)


def _build_hot_keys(
    key: tuple[str, ...], key_stats: Sequence[Row], num_partitions: int
) -> HotKeys:
    bucket_counts = {
        row.key_hash: _salt_bucket_count(row.share * num_partitions)
        for row in key_stats
    }
    if any(row.row_key is None for row in key_stats):
        return HotKeys(key, bucket_counts)
    return HotKeys(
        key, bucket_counts, frozenset(bytes(row.row_key) for row in key_stats)
    )


def _salt_bucket_count(partitions_filled: float) -> int:
    """Return the bucket count, rounded up to a power of two so that many hot keys share few distinct counts."""
    return 1 << math.ceil(math.log2(_SALT_BUCKETS_PER_PARTITION * partitions_filled))


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the files and other sources in the query plan of ``df``."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )
    return sum(int(str(size)) for size in sizes)
