"""Reconstruct the salts written by copy jobs that never reset their checksum between rows.

These jobs salted each row with the running CRC-32 of all keys their task had processed. This can be
parallelized because the CRCs of two byte strings can be combined into the CRC of their concatenation.
Each region is checksummed in range buckets, the bucket CRCs are combined into a seed per bucket, and
a second pass computes the running CRC from those seeds. A region does not have to fit in one task.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, lit, max_by

from cellferry.functions.binary import long_to_bytes
from cellferry.functions.salt import compute_salt
from cellferry.operators.ordered import BUCKET_COLUMN, Lanes
from cellferry.operators.ranges import BOUNDS, RangeLookup
from cellferry.operators.visibility import live_cells

# The CRC-32 generator polynomial and x^8, both bit-reflected (lowest power in the most significant bit).
_CRC32_POLYNOMIAL = 0xEDB88320
_X_TO_THE_8 = 0x00800000

_REGION_LANE_KEYS = ["region_id", BUCKET_COLUMN]


def compute_running_salt_keys(
    cells: DataFrame, regions: DataFrame, salt_bytes: int
) -> DataFrame:
    """Compute the ``salted_key`` of each row with a live cell, assuming the copy ran one task per region.

    ``findable`` is true if it matches the key a reader would use to look up the row.
    """
    live_keys = live_cells(cells.drop("cell_value")).select("row_key").distinct()
    region_keys = (
        RangeLookup(regions.select("region_id", *BOUNDS)).label(live_keys).dropna()
    )
    seeded_keys = _with_lane_seeds(Lanes.cut(region_keys, ["row_key"], ["region_id"]))
    key = col("row_key")
    salt = long_to_bytes(col("crc"), salt_bytes)
    return _with_running_crc(seeded_keys).select(
        "region_id",
        key,
        concat(salt, key).alias("salted_key"),
        (salt == compute_salt(key, salt_bytes)).alias("findable"),
    )


def crc32_combine(first_crc: int, second_crc: int, second_length: int) -> int:
    """Return the CRC-32 of two concatenated byte strings: first_crc * x^(8 * second_length) + second_crc."""
    shift = _X_TO_THE_8
    while second_length:
        if second_length & 1:
            first_crc = _gf2_multiply(first_crc, shift)
        shift = _gf2_multiply(shift, shift)
        second_length >>= 1
    return first_crc ^ second_crc


def _gf2_multiply(left: int, right: int) -> int:
    """Multiply two polynomials over GF(2), modulo the CRC polynomial."""
    product = 0
    for bit in reversed(range(32)):
        if left >> bit & 1:
            product ^= right
        right = (right >> 1) ^ (_CRC32_POLYNOMIAL if right & 1 else 0)
    return product


def _with_lane_seeds(buckets: Lanes) -> DataFrame:
    """Return the keys with their bucket and its ``seed``, the CRC of the region's preceding buckets."""
    if not buckets.is_cut:
        return buckets.rows.withColumns({BUCKET_COLUMN: lit(0), "seed": lit(0)})
    seeds = (
        _with_running_crc(
            buckets.rows.where(col(BUCKET_COLUMN).isNotNull()).withColumn(
                "seed", lit(0)
            )
        )
        .groupBy(*_REGION_LANE_KEYS)
        .agg(
            max_by("crc", "row_key").alias("crc"),
            F.sum(F.length("row_key")).alias("length"),
        )
        .groupBy("region_id")
        .applyInArrow(
            _compute_lane_seeds, f"region_id long, {BUCKET_COLUMN} int, seed long"
        )
    )
    # Safe to broadcast: there is one seed per bucket, and the bucket count is capped.
    return buckets.rows.join(broadcast(seeds), _REGION_LANE_KEYS, "left").fillna(
        0, ["seed"]
    )


def _with_running_crc(keys: DataFrame) -> DataFrame:
    """Replace ``seed`` with ``crc``, the running CRC of each bucket's sorted keys starting from that seed."""
    sorted_keys = keys.repartition(*_REGION_LANE_KEYS).sortWithinPartitions(
        *_REGION_LANE_KEYS, "row_key"
    )
    return sorted_keys.select(*_REGION_LANE_KEYS, "row_key", "seed").mapInArrow(
        _compute_running_crcs,
        f"region_id long, {BUCKET_COLUMN} int, row_key binary, crc long",
    )


def _compute_running_crcs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_bucket, crc = None, 0
    for batch in batches:
        checksums = []
        for region_id, bucket, key, seed in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if (region_id, bucket) != current_bucket:
                current_bucket, crc = (region_id, bucket), seed
            crc = zlib.crc32(key, crc)
            checksums.append(crc)
        yield batch.drop_columns("seed").append_column(
            "crc", pa.array(checksums, pa.int64())
        )


def _compute_lane_seeds(buckets: pa.Table) -> pa.Table:
    """For each bucket in a region, compute the CRC of all keys in the preceding buckets."""
    buckets = buckets.sort_by(BUCKET_COLUMN)
    seeds = [0]
    for crc, length in zip(buckets["crc"].to_pylist(), buckets["length"].to_pylist()):
        seeds.append(crc32_combine(seeds[-1], crc, length))
    return buckets.select(_REGION_LANE_KEYS).append_column(
        "seed", pa.array(seeds[:-1], pa.int64())
    )
