"""Check exact queries that cannot be expressed in SQL against brute-force Python implementations."""

import datetime
import math
import struct
import time
from collections import Counter, defaultdict
from fractions import Fraction

from cellferry.queries import copies, merges, ranges, reshaping, salts, verification
from cellferry.queries.move import FEBRUARY_14, MOVED_FAMILIES
from cellferry.settings import session_settings
from tests import brute_force as brute
from tests.helpers import read_cells, read_regions, read_rows, collect_rows, to_hex


def split_regions(regions: list[dict], split_count: int) -> list[tuple]:
    return [
        (region, split_index, *bounds)
        for region in regions
        for split_index, bounds in enumerate(
            brute.pieces(region["start_key"], region["stop_key"], split_count)
        )
    ]


def test_range_split(spark, tables_dir):
    expected = Counter(
        (
            region["region_id"],
            split_index,
            region["table_name"],
            to_hex(start),
            to_hex(stop),
            region["host"],
        )
        for region, split_index, start, stop in split_regions(
            read_rows(tables_dir, "table_regions"), 4
        )
    )
    assert collect_rows(ranges.range_split(spark, tables_dir)) == expected


def test_range_assign(spark, tables_dir):
    cell_counts = Counter(cell.row_key for cell in read_cells(tables_dir))
    expected = Counter(
        (to_hex(key), region["region_id"], split_index, cell_count)
        for region, split_index, start, stop in split_regions(
            read_regions(tables_dir), 16
        )
        for key, cell_count in cell_counts.items()
        if brute.holds(start, stop, key)
    )
    assert expected.total() == len(cell_counts)
    assert collect_rows(ranges.range_assign(spark, tables_dir)) == expected


def test_copy_shaped_files(spark, tables_dir):
    splits = split_regions(read_regions(tables_dir), 2)
    target_regions = read_regions(tables_dir, "target_cells")
    expected = Counter(
        (
            to_hex(key),
            family,
            to_hex(qualifier),
            ts,
            to_hex(value),
            region["region_id"],
            split_index,
            0,
            host,
        )
        for _, key, family, qualifier, ts, _, value in brute.current(
            read_cells(tables_dir)
        )
        for region, split_index, start, stop in splits
        if brute.holds(start, stop, key)
        for target_region in target_regions
        if brute.holds(target_region["start_key"], target_region["stop_key"], key)
        for host in [
            "unknown" if target_region["host"] is None else target_region["host"]
        ]
    )
    written_rows = copies.copy_shaped_files(spark, tables_dir).collect()
    assert Counter(row[:-1] for row in written_rows) == expected
    assert len({row[5:] for row in written_rows}) == len(
        {row.file_name for row in written_rows}
    )


def test_copy_split_regions(spark, tables_dir):
    current_cells = brute.current(read_cells(tables_dir))
    expected = Counter()
    for region, split_index, start, stop in split_regions(read_regions(tables_dir), 4):
        cells = [
            cell for cell in current_cells if brute.holds(start, stop, cell.row_key)
        ]
        row_sizes = brute.weights(cells)
        expected[
            region["region_id"],
            split_index,
            len(row_sizes),
            len(cells),
            row_sizes.total(),
        ] += 1
    assert collect_rows(copies.copy_split_regions(spark, tables_dir)) == expected


def test_adaptive_range_split(spark, tables_dir):
    row_sizes = brute.weights(brute.live(read_cells(tables_dir)))
    size_limit = Fraction(row_sizes.total(), 1000)
    expected = Counter(
        (region["region_id"], to_hex(start), to_hex(stop), *stats)
        for region in read_regions(tables_dir)
        for start, stop, *stats in brute.bisect_range(
            region["start_key"], region["stop_key"], row_sizes, size_limit
        )
    )
    assert collect_rows(ranges.adaptive_range_split(spark, tables_dir)) == expected


def test_region_sorted_files(spark, tables_dir):
    groups = defaultdict(list)
    regions = read_regions(tables_dir, "salted_cells")
    for cell in brute.current(read_cells(tables_dir)):
        salted_key = brute.salt(cell.row_key, 2) + cell.row_key
        (region,) = (
            r for r in regions if brute.holds(r["start_key"], r["stop_key"], salted_key)
        )
        groups[region["region_id"], cell.family].append(
            cell._replace(row_key=salted_key)
        )
    expected = Counter()
    for group_key, cells in groups.items():
        row_sizes = brute.weights(cells)
        expected[
            *group_key,
            len(cells),
            row_sizes.total(),
            to_hex(min(row_sizes)),
            to_hex(max(row_sizes)),
        ] += 1
    manifest = ranges.region_sorted_files(spark, tables_dir).collect()
    assert Counter(row[:-1] for row in manifest) == expected
    assert all(row.files >= 1 for row in manifest)


def test_running_salt_key_map(spark, tables_dir):
    keys = sorted(brute.weights(brute.live(read_cells(tables_dir))))
    expected = Counter()
    for region in read_regions(tables_dir):
        concatenated_keys = b""
        for key in keys:
            if brute.holds(region["start_key"], region["stop_key"], key):
                concatenated_keys += key
                salt = brute.salt(concatenated_keys, 2)
                matches_key_salt = salt == brute.salt(key, 2)
                expected[
                    region["region_id"],
                    to_hex(key),
                    to_hex(salt + key),
                    matches_key_salt,
                ] += 1
    assert collect_rows(salts.running_salt_key_map(spark, tables_dir)) == expected


def test_diff_drilldown(spark, tables_dir):
    source, target = (
        {
            cell[1:]
            for cell in brute.current(read_cells(tables_dir, name))
            if cell.family in MOVED_FAMILIES
        }
        for name in ("source_cells", "target_cells")
    )
    mismatch_by_key = {cell[0]: False for cell in source & target} | {
        cell[0]: True for cell in source ^ target
    }
    expected = Counter(
        (to_hex(prefix), *stats)
        for prefix, *stats in brute.expand_prefixes(mismatch_by_key, 20)
    )
    assert collect_rows(verification.diff_drilldown(spark, tables_dir)) == expected


def test_wide_table_to_cells_ignores_session_time_zone(spark, tables_dir):
    def encode_value(value: object) -> str:
        if isinstance(value, datetime.datetime):
            value = (value - datetime.datetime(1970, 1, 1)) // datetime.timedelta(
                milliseconds=1
            )
        if isinstance(value, float):
            return (
                "7FF8000000000000"
                if math.isnan(value)
                else to_hex(struct.pack(">d", value))
            )
        return to_hex(
            value.encode() if isinstance(value, str) else struct.pack(">q", value)
        )

    expected = Counter(
        (
            encode_value(order["o_orderkey"]),
            "d",
            encode_value(name),
            FEBRUARY_14,
            encode_value(value),
        )
        for order in read_rows(tables_dir, "orders")
        for name, value in order.items()
        if name != "o_orderkey" and value is not None
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            collect_rows(reshaping.wide_table_to_cells(spark, tables_dir)) == expected
        )


def test_put_cell(spark, tables_dir):
    started_ms = int(time.time() * 1000)
    (row,) = merges.put_cell(spark, tables_dir).collect()
    existing_count = len(read_rows(tables_dir, "target_cells"))
    assert row[:-1] == ("00000000", "d", "71", "Put", "76", existing_count + 1)
    assert started_ms <= row.ts <= time.time() * 1000
