"""Tests for binary, row key and numeric expressions."""

import datetime
import os.path
import random
import zlib
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    FloatType,
    IntegerType,
    TimestampType,
)

from cellferry.functions.binary import (
    bytes_to_long,
    bytes_to_text,
    folder_name,
    to_bytes,
)
from cellferry.functions.keys import (
    common_prefix_length,
    uniform_split_points,
    prefix_stop_key,
)
from cellferry.functions.numbers import floor_div, proportional_bucket_index
from cellferry.functions.salt import salted, strip_salt
from cellferry.operators.running_salt import crc32_combine
from cellferry.sources.inputs import BYTES, LONG, TEXT, create_literal_df, schema_of
from tests.awkward_tables import random_key
from tests.brute_force import holds, salt

keys = st.binary(max_size=20)


def evaluate(spark, function, data_type, values) -> list:
    df = create_literal_df(
        spark, [(value,) for value in values], schema_of(value=data_type)
    )
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("width", "expected"), [(1, "B1"), (2, "09B1"), (3, "0E09B1"), (4, "0D0E09B1")]
)
def test_salt_uses_low_order_crc_bytes_and_round_trips(spark, width, expected):
    unsalted_keys = [b"r1", b"", b"0" * 10, b"\xff" * 40_000]
    salted_keys = evaluate(spark, lambda key: salted(key, width), BYTES, unsalted_keys)
    assert salted_keys[0] == bytes.fromhex(expected) + b"r1"
    assert salted_keys == [salt(key, width) + key for key in unsalted_keys]
    assert (
        evaluate(spark, lambda key: strip_salt(key, width), BYTES, salted_keys)
        == unsalted_keys
    )


@pytest.mark.parametrize("width", [-1, 0, 5])
def test_rejects_invalid_salt_widths(spark, width):
    with pytest.raises(ValueError, match="1 to 4"):
        salted(col("row_key"), width)


def test_division_is_exact_over_64_bit_range(spark):
    values = [-(2**63), -3601, -3600, -1, 0, 3599, 2**53 + 1, 2**63 - 1]
    assert evaluate(spark, lambda n: floor_div(n, 3600), LONG, values) == [
        n // 3600 for n in values
    ]
    amounts = [0, 2**57 - 1, 2**57, 2**63 - 2]
    total = 2**63 - 1
    bucket_indices = evaluate(
        spark, lambda n: proportional_bucket_index(n, total, 64), LONG, amounts
    )
    assert bucket_indices == [64 * amount // total for amount in amounts]


def test_malformed_values_decode_to_null(spark):
    encoded_longs = [b"\xff" * 8, b"\x80" + bytes(7), b"12345", b"", None]
    assert evaluate(spark, bytes_to_long, BYTES, encoded_longs) == [
        -1,
        -(2**63),
        None,
        None,
        None,
    ]
    # Synthetic invalid UTF-8: a truncated sequence, an overlong encoding and a lone surrogate.
    invalid_utf8 = [b"\xc5", b"\xc0\x80", b"\xed\xa0\x80"]
    decoded = evaluate(
        spark, bytes_to_text, BYTES, [" ž\0".encode(), b"", *invalid_utf8]
    )
    assert decoded == [" ž\0", "", None, None, None]


@pytest.mark.parametrize(
    ("data_type", "value", "expected"),
    [
        (BooleanType(), True, "FF"),
        (IntegerType(), -2, "FFFFFFFFFFFFFFFE"),
        (FloatType(), 1.5, "3FF8000000000000"),
        (DateType(), datetime.date(1970, 1, 2), "0000000005265C00"),
        (
            TimestampType(),
            datetime.datetime(1970, 1, 1, 0, 0, 1, tzinfo=datetime.UTC),
            "00000000000003E8",
        ),
    ],
)
def test_typed_values_encode_to_bytes(spark, data_type, value, expected):
    encoded = evaluate(
        spark, lambda column: to_bytes(column, data_type), data_type, [value, None]
    )
    assert encoded == [bytes.fromhex(expected), None]


def test_to_bytes_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="array"):
        to_bytes(col("value"), ArrayType(LONG))


def test_folder_names_are_unique_ignoring_case(spark):
    names = evaluate(
        spark,
        folder_name,
        TEXT,
        ["stats", "Stats", "stats ", "", "0x", "a/b", "a" * 300],
    )
    assert names[0] == "stats"
    assert len({name.lower() for name in names}) == len(names)
    assert all(name.isalnum() and len(name) < 100 for name in names)


def test_common_prefix_length(spark):
    rng = random.Random(0)
    pairs = [(random_key(rng), random_key(rng)) for _ in range(500)]
    pairs += [(b"a" * 70_000, b"a" * 70_000), (b"a" * 32_767 + b"b", b"a" * 32_768)]
    df = create_literal_df(
        spark, [*pairs, (b"a", None)], schema_of(left=BYTES, right=BYTES)
    )
    lengths = [
        row[0] for row in df.select(common_prefix_length(df.left, df.right)).collect()
    ]
    assert lengths == [*(len(os.path.commonprefix(pair)) for pair in pairs), None]


@given(keys, keys, st.integers(1, 40))
def test_uniform_split_points_are_sorted_and_strictly_within_range(
    start, stop, num_splits
):
    split_points = uniform_split_points(start, stop, num_splits)
    assert len(split_points) in (0, num_splits - 1)
    assert all(holds(start, stop, point) for point in split_points)
    assert all(lower < upper for lower, upper in pairwise([start, *split_points]))


@given(st.lists(st.sampled_from([0, 1, 254, 255]), max_size=3).map(bytes), keys)
def test_prefix_range_contains_exactly_the_keys_with_that_prefix(prefix, suffix):
    for key in (suffix, prefix + suffix, prefix[:-1] + suffix):
        assert holds(prefix, prefix_stop_key(prefix), key) == key.startswith(prefix)


@given(st.binary(), st.binary(max_size=3000))
def test_crc32_combine_matches_checksum_of_concatenation(first, second):
    assert crc32_combine(
        zlib.crc32(first), zlib.crc32(second), len(second)
    ) == zlib.crc32(first + second)
