"""Arithmetic and search on variable-length row keys."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    concat,
    least,
    length,
    lit,
    sequence,
    substr,
    substring,
    when,
)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Find the byte length of two keys' common prefix by binary search. Returns null if either is null."""
    min_length = least(length(left), length(right))

    def extend_prefix(prefix_length: Column, bit: Column) -> Column:
        candidate_length = prefix_length.bitwiseOR(
            call_function("shiftleft", lit(1), bit)
        )
        prefixes_match = substring(left, 1, candidate_length) == substring(
            right, 1, candidate_length
        )
        return when(prefixes_match, candidate_length).otherwise(prefix_length)

    bits = sequence(length(F.bin(min_length)) - 1, lit(0))
    return when(left == right, min_length).when(
        left != right, aggregate(bits, lit(0), extend_prefix)
    )


def is_unbounded(stop_key: Column) -> Column:
    """Return whether the stop key is empty, meaning the range has no upper bound."""
    return length(stop_key) == 0


def is_before_stop_key(key: Column, stop_key: Column) -> Column:
    """Return whether a key sorts before a stop key, which may be unbounded."""
    return is_unbounded(stop_key) | (key < stop_key)


def encode_key_bound(key: Column) -> Column:
    """Prefix a key with a zero byte, preserving order while letting an unbounded stop sort last."""
    return concat(lit(b"\x00"), key)


def encode_stop_bound(stop_key: Column) -> Column:
    """Encode a stop key like :func:`encode_key_bound`; an unbounded stop sorts after every key."""
    return when(is_unbounded(stop_key), lit(b"\x01")).otherwise(
        encode_key_bound(stop_key)
    )


def decode_key_bound(bound: Column) -> Column:
    """Decode a bound back into its start or stop key."""
    return substr(bound, lit(2))


def prefix_stop_key(prefix: bytes) -> bytes:
    """Return the exclusive stop key for a prefix scan."""
    trimmed = prefix.rstrip(b"\xff")
    return trimmed[:-1] + bytes([trimmed[-1] + 1]) if trimmed else b""


def uniform_split_bounds(
    start_key: Column, stop_key: Column, num_splits: int
) -> Column:
    """Split a key range uniformly and return an array of the bounds, including start and stop.

    Uses a Python UDF because keys can exceed Spark's widest numeric type.
    """

    @arrow_udf("array<binary>")
    def compute_bounds(starts: pa.Array, stops: pa.Array) -> pa.Array:
        ranges = zip(starts.to_pylist(), stops.to_pylist())
        bounds = [
            [start, *uniform_split_points(start, stop, num_splits), stop]
            for start, stop in ranges
        ]
        return pa.array(bounds, pa.list_(pa.binary()))

    return compute_bounds(start_key, stop_key)


def uniform_split_points(start: bytes, stop: bytes, num_splits: int) -> list[bytes]:
    """Return evenly spaced split points inside a key range, or an empty list if it is too narrow.

    The bounds are zero-padded to the same length and interpreted as integers. An unbounded stop is
    treated as all 0xFF bytes.
    """
    width = max(len(start), len(stop), 1)
    low = int.from_bytes(start.ljust(width, b"\x00"), "big")
    high = int.from_bytes(stop.ljust(width, b"\x00"), "big") if stop else 256**width - 1
    step = (high - low) // num_splits
    if step < 1:
        return []
    return [(low + i * step).to_bytes(width, "big") for i in range(1, num_splits)]
