"""Tests for key ranges and prefixes, using random keys that are often prefixes of each other."""

import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql.types import BooleanType

from cellferry.operators.prefixes import find_bad_key_prefixes
from cellferry.operators.ranges import (
    RangeLookup,
    merge_ranges,
    find_range_gaps,
    split_ranges,
)
from cellferry.operators.skew import HotSpots
from cellferry.plans.halving import halve_heavy_regions
from cellferry.sources.inputs import (
    BYTES,
    LONG,
    RANGE_SCHEMA,
    create_literal_df,
    schema_of,
)
from tests import brute_force as brute
from tests.awkward_tables import random_key
from tests.helpers import create_cell_df, collect_rows

REGION_RANGE_SCHEMA = schema_of(region_id=LONG, start_key=BYTES, stop_key=BYTES)


def random_sorted_keys(rng: random.Random, count: int) -> list[bytes]:
    return sorted({random_key(rng) + random_key(rng) for _ in range(count)})


@pytest.mark.parametrize("split_count", [-3, 0])
def test_non_positive_split_count_does_not_split_ranges(spark, split_count):
    ranges_df = create_literal_df(spark, [(b"a", b"z"), (None, None)], RANGE_SCHEMA)
    assert collect_rows(split_ranges(ranges_df, split_count)) == Counter(
        [(b"a", b"z", 0), (b"", b"", 0)]
    )


def test_merged_ranges_and_gaps_partition_key_space(spark, either_plans):
    rng = random.Random(0)
    keys = random_sorted_keys(rng, 2000)
    start_indices = rng.choices(range(9, len(keys) - 9), k=300)
    input_ranges = [(keys[i], keys[i + rng.randrange(-2, 8)]) for i in start_indices]
    ranges_df = create_literal_df(spark, input_ranges, RANGE_SCHEMA)
    merged = [
        (row.start_key, row.stop_key, True) for row in merge_ranges(ranges_df).collect()
    ]
    intervals = sorted(
        merged + [(*gap, False) for gap in find_range_gaps(ranges_df).collect()]
    )
    assert intervals[0][0] == b"" == intervals[-1][1]
    assert all(
        left[1] == right[0] and left[2] != right[2]
        for left, right in pairwise(intervals)
    )
    for key in keys:
        (is_merged,) = (
            interval[2] for interval in intervals if brute.holds(*interval[:2], key)
        )
        assert is_merged == any(brute.holds(*bounds, key) for bounds in input_ranges)


@pytest.mark.parametrize("range_count", [0, 1, 64])
def test_lookup_labels_keys_with_containing_range_or_null(
    spark, either_plans, range_count
):
    rng = random.Random(range_count)
    keys = random_sorted_keys(rng, 1000)
    bounds = sorted(rng.sample(keys, 2 * range_count))
    ranges = list(zip(range(range_count), bounds[::2], bounds[1::2]))
    keys_df = create_literal_df(
        spark, [(key,) for key in keys * 2], schema_of(row_key=BYTES)
    )
    lookup = RangeLookup(create_literal_df(spark, ranges, REGION_RANGE_SCHEMA))
    labels = [
        (key, next((i for i, *span in ranges if brute.holds(*span, key)), None))
        for key in keys * 2
    ]
    assert collect_rows(lookup.label(keys_df)) == Counter(labels)
    matched_keys = Counter((key,) for key, label in labels if label is not None)
    assert collect_rows(lookup.inside(keys_df, HotSpots().rows)) == matched_keys


@pytest.mark.parametrize(
    ("key_count", "bad_share"), [(20_000, 0.02), (20_000, 0.97), (300, 1), (15, 0.5)]
)
def test_bad_key_prefixes_match_bytewise_expansion(
    spark, large_table_plans, key_count, bad_share
):
    rng = random.Random(1)
    is_bad_by_key = {
        key: rng.random() < bad_share for key in random_sorted_keys(rng, key_count)
    }
    keys_df = create_literal_df(
        spark, is_bad_by_key.items(), schema_of(row_key=BYTES, bad=BooleanType())
    )
    assert collect_rows(find_bad_key_prefixes(keys_df, 20)) == Counter(
        brute.expand_prefixes(is_bad_by_key, 20)
    )


def test_block_level_bisection_matches_key_level_bisection(spark, either_plans):
    rng = random.Random(2)
    cells = [
        brute.Cell(seq, key, "d", b"", 1, "Put", bytes(rng.choice([0] * 400 + [9000])))
        for seq, key in enumerate(random_sorted_keys(rng, 8000))
    ]
    regions = [
        (i, *bounds)
        for i, bounds in enumerate(pairwise([b"", b"\x00\x01\x00\x80", b"\x02", b""]))
    ]
    tasks_df = halve_heavy_regions(
        create_cell_df(spark, cells),
        create_literal_df(spark, regions, REGION_RANGE_SCHEMA),
        40,
    )
    row_sizes = brute.weights(cells)
    assert collect_rows(tasks_df) == Counter(
        (region_id, *task)
        for region_id, start, stop in regions
        for task in brute.bisect_range(
            start, stop, row_sizes, Fraction(row_sizes.total(), 40)
        )
    )
