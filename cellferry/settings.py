"""Settings read from the Spark session. Numeric settings tune query plans and never affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting and its default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Root of the store that CLI commands use to resolve table names.
HOME = "spark.cellferry.home"

# Append a coordinator host to get the config key for that cluster's store root.
CLUSTER_PREFIX = "spark.cellferry.cluster."

# Minimum row count at which a key or ordered group is worth splitting across tasks.
HOT_KEY_MIN_ROWS = Setting("spark.cellferry.hotKey.minRows", 100_000)

# Input files smaller than this fit in a single task, so hot key detection is skipped.
HOT_KEY_MIN_INPUT_BYTES = Setting("spark.cellferry.hotKey.minInputBytes", 8 << 20)

# Key range lists up to this size are inlined in every task; larger lists are matched with a shuffle.
INLINE_RANGES_MAX_BYTES = Setting("spark.cellferry.ranges.maxInlineBytes", 16 << 20)

# Maximum input file bytes per streaming micro-batch.
STREAM_BATCH_MAX_BYTES = Setting("spark.cellferry.stream.maxBatchBytes", 16 << 30)

# Target shuffle bytes per task when one job fans out to several copies, counted once per copy.
FAN_OUT_TASK_BYTES = Setting("spark.cellferry.fanOut.taskBytes", 128 << 20)

ADVISORY_PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the target size in bytes that AQE uses when coalescing shuffle partitions."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(ADVISORY_PARTITION_BYTES))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
