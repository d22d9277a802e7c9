"""Queries that measure drift between source and target and repair a working copy of the target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cellferry.jobs.repair import (
    recopy_mismatched_rows,
    restore_markers,
    synchronize,
    verify,
)
from cellferry.operators.compare import (
    EQUAL,
    compare_rows,
    region_checksums,
    find_missed_deletes,
)
from cellferry.operators.prefixes import find_bad_key_prefixes
from cellferry.operators.selection import filter_families
from cellferry.queries.move import (
    COORDINATE_HEX,
    MOVED_FAMILIES,
    MOVED_VERSIONS,
    SOURCE,
    TARGET,
    create_scratch_table,
    select_output,
    clone_target_table,
)
from cellferry.sources.files import new_scratch_folder
from cellferry.sources.parts import read_latest
from cellferry.sources.stores import Store


def verify_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the migrated column families row by row and write out the keys to recopy.

    Returns the verdict for each row key, with counts of missing, extra and changed cells.
    """
    result = verify(
        *_read_moved_cells(Store(spark, data_dir)),
        new_scratch_folder(spark, "keys_to_copy")
    )
    return select_output(
        result.rows, "row_hex", "verdict", "missing", "extra", "changed"
    )


def range_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-region checksums of the source and target to find the regions to recopy.

    Returns one row per source region, including empty regions.
    """
    store = Store(spark, data_dir)
    return region_checksums(*_read_moved_cells(store), store.regions(SOURCE))


def diff_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow the mismatches down to a short list of key prefixes to recopy.

    Returns prefixes that each cover either only mismatched rows or at most 20 rows in total.
    """
    comparison_df = compare_rows(*_read_moved_cells(Store(spark, data_dir)))
    keys_df = comparison_df.select("row_key", (col("verdict") != EQUAL).alias("bad"))
    return select_output(
        find_bad_key_prefixes(keys_df, max_keys=20),
        "prefix_hex",
        "single_key",
        "row_keys",
        "bad_keys",
    )


def recopy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recopy only the rows that fail verification, then verify again.

    Returns one row per mismatched key, with its copied cell count and its verdicts before and after.
    """
    store = Store(spark, data_dir)
    target = clone_target_table(store, "recopy_differences")
    report_dir = new_scratch_folder(spark, "recopy_report")
    result = recopy_mismatched_rows(
        store.cells(SOURCE), target, MOVED_FAMILIES, report_dir
    )
    count_cols = ["missing", "extra", "changed"]
    still_mismatched_df = result.after.rows.where(col("verdict") != EQUAL)
    summary_df = (
        read_latest(report_dir / "unequal")
        .selectExpr("row_key", "verdict AS verdict_before")
        .join(
            result.load.cells.groupBy("row_key").agg(count("*").alias("copied_cells")),
            "row_key",
            "left",
        )
        .join(
            still_mismatched_df.withColumnRenamed("verdict", "verdict_after"),
            "row_key",
            "left",
        )
        .fillna(
            {"verdict_after": EQUAL, **dict.fromkeys(["copied_cells", *count_cols], 0)}
        )
    )
    return select_output(
        summary_df,
        "row_hex",
        "verdict_before",
        "copied_cells",
        "verdict_after",
        *count_cols
    )


def sync_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the target with the source using the fewest puts and deletes.

    Returns those actions, plus the expected cells that are masked by the target's own delete markers.
    """
    store = Store(spark, data_dir)
    target = clone_target_table(store, "sync_target")
    report_dir = new_scratch_folder(spark, "sync_actions")
    result = synchronize(
        store.cells(SOURCE), target, report_dir, MOVED_FAMILIES, MOVED_VERSIONS
    )
    return select_output(result.findings, *COORDINATE_HEX, "action", "value_hex")


def missed_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that were deleted in the source but are still visible in the target.

    These remain because regular copies omit delete markers. Returns each cell with its source marker.
    """
    store = Store(spark, data_dir)
    missed_df = find_missed_deletes(store.cells(SOURCE), store.cells(TARGET))
    return select_output(missed_df, *COORDINATE_HEX, "marker_type", "marker_ts")


def marker_put_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a target where legacy raw copies wrote delete markers as empty Puts.

    Returns the cells that were live before the repair but not after it, with the reason.
    """
    store = Store(spark, data_dir)
    repaired_table = create_scratch_table(spark, "marker_put_repair")
    result = restore_markers(store.cells(SOURCE), store.cells(TARGET), repaired_table)
    return select_output(result.findings, *COORDINATE_HEX, "reason")


def _read_moved_cells(store: Store) -> tuple[DataFrame, DataFrame]:
    source_df = store.cells(SOURCE)
    target_df = store.cells(TARGET)
    return filter_families(source_df, MOVED_FAMILIES), filter_families(
        target_df, MOVED_FAMILIES
    )
