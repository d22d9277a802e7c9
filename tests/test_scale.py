"""Tests for query plan scalability: predicate pushdown, shuffle counts and skew handling."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, lpad, spark_partition_id

from cellferry import ALL_VERSIONS, CellTable, CopyOptions, Store
from cellferry.jobs.copy import cells_to_write, transform_raw_cells
from cellferry.model import ROW_KEY_FIELDS
from cellferry.operators.compare import compare_rows
from cellferry.operators.ordered import (
    BUCKET_COLUMN,
    Lanes,
    running_max,
    running_min,
    total,
)
from cellferry.operators.ranges import RangeLookup
from cellferry.operators.reshape import cells_to_records
from cellferry.operators.salting import build_salted_key_map
from cellferry.operators.skew import HotSpots, find_hot_keys, salted_lookup_join
from cellferry.operators.visibility import judged_puts, standing_cells
from cellferry.settings import HOT_KEY_MIN_ROWS, session_settings
from cellferry.sources.inputs import (
    LONG,
    RANGE_SCHEMA,
    TEXT,
    create_literal_df,
    schema_of,
)
from tests.helpers import count_plan_operators, get_query_plan, collect_rows

FULL_COPY_OPTIONS = CopyOptions(
    b"acct:2", b"tag:", 1000, 2**62, "d,stats,old:meta", versions=3, salt_bytes=2
)

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def store(spark, data_dir) -> Store:
    return Store(spark, data_dir)


def create_skewed_table(
    spark, family: str = "'f'", qualifier: str = "0", ts: str = "0"
) -> DataFrame:
    """Create 30,000 cells, a third of which share one row key. Column arguments are SQL expressions over ``id``."""
    return spark.range(30_000, numPartitions=32).selectExpr(
        "id AS seq",
        "binary(string(IF(id % 3 = 0, 0, id))) AS row_key",
        f"string({family}) AS family",
        f"binary(string({qualifier})) AS qualifier",
        f"bigint({ts}) AS ts",
        "'Put' AS cell_type",
        "binary('v') AS cell_value",
    )


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_copy_pushes_down_all_filters_and_shuffles_and_sorts_once(store):
    cells_df = cells_to_write(store.cells("source_cells"), FULL_COPY_OPTIONS)
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", get_query_plan(cells_df))
    assert "In(family" in pushed_filters
    for column in ("row_key", "ts"):
        assert (
            f"GreaterThanOrEqual({column}," in pushed_filters
            and f"LessThan({column}," in pushed_filters
        )
    assert count_plan_operators(cells_df, "Exchange") == 1
    assert count_plan_operators(cells_df, "Sort") == 1


def test_raw_copy_does_not_shuffle(store):
    assert (
        count_plan_operators(
            transform_raw_cells(store.cells("source_cells"), FULL_COPY_OPTIONS),
            "Exchange",
        )
        == 0
    )


def test_row_level_operations_reuse_single_shuffle(store):
    source_df = store.cells("source_cells")
    target_df = store.cells("target_cells")
    assert count_plan_operators(compare_rows(source_df, target_df), "Exchange") == 1
    assert count_plan_operators(cells_to_records(source_df, 3, 1000), "Exchange") == 1
    assert (
        count_plan_operators(
            cells_to_write(source_df, CopyOptions(families="old:d,d")), "Exchange"
        )
        == 1
    )


def test_family_partitions_are_pruned(store, folder):
    store.cells("source_cells").write.partitionBy("family").parquet((folder / "t").path)
    cells_df = cells_to_write(
        CellTable(store.spark, folder / "t").read(), FULL_COPY_OPTIONS
    )
    assert re.search(r"PartitionFilters: \[family#\d+ IN", get_query_plan(cells_df))


def test_salted_key_map_reads_only_row_key_column(store):
    assert "ReadSchema: struct<row_key:binary>" in get_query_plan(
        build_salted_key_map(store.cells("source_cells"))
    )


def test_region_lookup_does_not_join_or_shuffle(store):
    labelled_df = RangeLookup(store.regions("source_cells")).label(
        store.cells("source_cells")
    )
    assert not re.search("Join|Exchange|Cartesian", get_query_plan(labelled_df))


@pytest.mark.parametrize("varying", ["family", "qualifier", "ts"])
@pytest.mark.parametrize("scan", [judged_puts, standing_cells])
def test_hot_row_is_split_across_partitions(spark, large_table_plans, scan, varying):
    with session_settings(spark, NO_COALESCE_CONF):
        assert (
            max_partition_fraction(scan(create_skewed_table(spark, **{varying: "id"})))
            < 0.2
        )


def test_row_with_few_large_values_is_split_across_partitions(spark, large_table_plans):
    cells_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id AS seq",
        "binary(string(IF(id % 20 = 0, 0, id))) AS row_key",
        "'f' AS family",
        "binary(string(id)) AS qualifier",
        "0L AS ts",
        "'Put' AS cell_type",
        "binary(repeat('v', IF(id % 20 = 0, 10800, 100))) AS cell_value",
    )
    with session_settings(spark, NO_COALESCE_CONF | {HOT_KEY_MIN_ROWS.key: 5000}):
        partition_sizes = (
            judged_puts(cells_df)
            .groupBy(spark_partition_id())
            .agg(F.sum(length("cell_value")))
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 0.25 * sum(
        size for _, size in partition_sizes
    )


def test_hot_row_adds_no_shuffle_when_copying_all_versions(spark, large_table_plans):
    cells_df = cells_to_write(
        create_skewed_table(spark, ts="id"), CopyOptions(versions=ALL_VERSIONS)
    )
    assert count_plan_operators(cells_df, "Exchange") == 1


def test_copy_with_low_version_limit_scans_table_with_hot_column_once(
    spark, large_table_plans, folder
):
    create_skewed_table(spark, ts="id").write.parquet((folder / "t").path)
    cells_df = cells_to_write(
        CellTable(spark, folder / "t").read(), CopyOptions(versions=2)
    )
    assert (
        count_plan_operators(cells_df, "Scan parquet")
        == count_plan_operators(cells_df, "Exchange")
        == 1
    )
    assert {row.ts for row in cells_df.where("row_key = binary('0')").collect()} == {
        29_994,
        29_997,
    }


@pytest.mark.parametrize("far_marker", ["DeleteColumn", "DeleteFamily"])
def test_hot_column_version_selection_respects_delete_markers(
    spark, large_table_plans, far_marker
):
    puts_df = create_skewed_table(spark, ts="id")
    deletes_df = puts_df.where("row_key = binary('0') AND ts > 300").withColumn(
        "cell_type", lit("Delete")
    )
    old_marker_df = puts_df.where("seq = 294").withColumn("cell_type", lit(far_marker))
    cells_df = cells_to_write(
        puts_df.union(deletes_df).union(old_marker_df), CopyOptions(versions=3)
    )
    assert sorted(
        row.ts for row in cells_df.where("row_key = binary('0')").collect()
    ) == [297, 300]


def test_hot_column_scan_pushes_down_row_key_filter(
    spark, large_table_plans, awkward_dir
):
    cells_df = cells_to_write(
        Store(spark, awkward_dir).cells("source_cells"), CopyOptions(versions=50)
    )
    assert re.search(
        r"PushedFilters: .*[\[ ]EqualTo\(row_key", get_query_plan(cells_df)
    )


def test_hot_row_with_long_key_is_split_across_partitions(spark, large_table_plans):
    cells_df = create_skewed_table(spark, ts="id").withColumn(
        "row_key", lpad("row_key", 300, lit(b"k"))
    )
    with session_settings(spark, NO_COALESCE_CONF):
        assert max_partition_fraction(judged_puts(cells_df)) < 0.2


def test_writes_to_same_coordinate_are_deduplicated_before_shuffle(
    spark, large_table_plans
):
    deduplicated_df = standing_cells(create_skewed_table(spark))
    assert "row_number(), 1, Partial" in get_query_plan(deduplicated_df)
    assert deduplicated_df.where("row_key = binary('0')").first().seq == 29_997


def test_row_below_threshold_is_not_flagged_as_hot(spark, large_table_plans):
    cells_df = create_skewed_table(spark, ts="id")
    assert HotSpots.of(cells_df).rows
    with session_settings(spark, {HOT_KEY_MIN_ROWS.key: 100_000}):
        assert HotSpots.of(cells_df) == HotSpots()


def test_small_set_of_key_ranges_is_pushed_down(store):
    ranges_df = create_literal_df(
        store.spark, [(b"acct:1", b"acct:2"), (b"tag:", b"")], RANGE_SCHEMA
    )
    filtered_df = RangeLookup(ranges_df).inside(
        store.cells("source_cells"), HotSpots().rows
    )
    assert re.search(
        r"PushedFilters: .*Or\(And\(GreaterThanOrEqual\(row_key",
        get_query_plan(filtered_df),
    )


def test_uniform_table_has_no_hot_spots(spark, large_table_plans):
    assert HotSpots.of(create_skewed_table(spark).where("seq % 3 > 0")) == HotSpots()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join_and_balances_partitions(
    spark, large_table_plans, how
):
    cells_df = create_skewed_table(spark).select("row_key", "seq")
    lookup_df = spark.range(0, 30_000, 2).selectExpr(
        "binary(string(id)) AS row_key", "id"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = salted_lookup_join(
            cells_df, lookup_df, *find_hot_keys(cells_df, ROW_KEY_FIELDS), how
        )
        assert collect_rows(joined_df) == collect_rows(
            cells_df.join(lookup_df, "row_key", how)
        )
        assert max_partition_fraction(joined_df) < 0.25


def test_bucketing_splits_only_large_groups_and_keeps_running_aggregates_exact(
    spark, large_table_plans
):
    rng = random.Random(0)
    names = (rng.choice(["large", "large", f"small {i % 300}"]) for i in range(3000))
    rows = [(name, i, rng.randrange(-9, 99)) for i, name in enumerate(names)]
    df = create_literal_df(spark, rows, schema_of(name=TEXT, no=LONG, amount=LONG))
    amount = col("amount")
    bucketed = Lanes.cut(df, ["no"], ["name"]).before(
        sum=total(amount), top=running_max(amount)
    )

    expected = Counter()
    for name, i, value in rows:
        preceding = [row[2] for row in rows[:i] if row[0] == name]
        following = [row[2] for row in rows[i + 1 :] if row[0] == name]
        expected[
            name,
            i,
            value,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        ] += 1
    assert collect_rows(bucketed.after(bottom=running_min(amount)).result()) == expected

    bucket_sizes = bucketed.rows.groupBy("name", BUCKET_COLUMN).count().collect()
    assert max(row["count"] for row in bucket_sizes) < len(rows) / 10
    assert {row.name for row in bucket_sizes if row[BUCKET_COLUMN] is not None} == {
        "large"
    }


def test_hot_spot_detection_scans_input_once(spark, large_table_plans):
    cells_df = create_skewed_table(spark, ts="id").coalesce(2)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert HotSpots.of(cells_df.mapInArrow(count_rows, cells_df.schema)).columns
    assert rows_read.value == 30_000
