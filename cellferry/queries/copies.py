"""Queries that copy the source into a new table. Each reads back and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cellferry.jobs.copy import (
    ACCEPTED,
    copy_cells,
    copy_checked,
    copy_listed_ranges,
    copy_listed_rows,
    copy_retained,
    copy_raw_cells,
    build_split_report,
)
from cellferry.jobs.instalments import TimeWindows, copy_by_windows
from cellferry.jobs.requests import SPLIT_REPORT_DIR, run_command_line, run_queue
from cellferry.model import ALL_VERSIONS
from cellferry.operators.selection import (
    filter_families,
    sample_by_row_key,
    unsalt_rows,
)
from cellferry.plans.command_lines import validate_command_lines
from cellferry.plans.families import FamilySettings
from cellferry.plans.options import CopyOptions
from cellferry.plans.shaping import SPLIT_COLUMNS, CopyPartitioning
from cellferry.queries.move import (
    CELL_HEX,
    COORDINATE_HEX,
    FEBRUARY_1,
    FEBRUARY_8,
    FEBRUARY_14,
    JANUARY_15,
    JANUARY_22,
    MOVED_VERSIONS,
    PUT_HEX,
    SLICED_COPY,
    SLIM_FAMILIES,
    SOURCE,
    TARGET,
    create_scratch_table,
    select_output,
    source_cells,
)
from cellferry.settings import CLUSTER_PREFIX, session_settings
from cellferry.sources.files import new_scratch_folder
from cellferry.sources.inputs import (
    COPY_REQUEST_SCHEMA,
    RANGE_REQUEST_SCHEMA,
    ROW_REQUEST_SCHEMA,
)
from cellferry.sources.parts import publish
from cellferry.sources.stores import Store, filter_by_table_name

_RAW = CopyOptions(versions=ALL_VERSIONS, all_cells=True)


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy with every option: key range, time range, families with a rename, versions and a salt.

    Returns the written table, one row per cell, with salted row keys.
    """
    load = copy_cells(
        source_cells(spark, data_dir),
        create_scratch_table(spark, "copy_table"),
        SLICED_COPY,
    )
    return select_output(load.cells, *PUT_HEX)


def copy_table_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy to a new table with the default options, which select the current cell of every column.

    Returns the written table, one row per column that has a live cell.
    """
    load = copy_cells(
        source_cells(spark, data_dir),
        create_scratch_table(spark, "copy_table_defaults"),
    )
    return select_output(load.cells, *PUT_HEX)


def copy_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all visible versions, excluding delete markers and the cells they mask.

    Returns the written table, one row per live cell.
    """
    target = create_scratch_table(spark, "copy_all_versions")
    load = copy_cells(
        source_cells(spark, data_dir), target, CopyOptions(versions=ALL_VERSIONS)
    )
    return select_output(load.cells, *PUT_HEX)


def copy_all_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the source, including delete markers and the Puts they mask.

    Returns the written table, one row per coordinate and cell type.
    """
    load = copy_cells(
        source_cells(spark, data_dir),
        create_scratch_table(spark, "copy_all_cells"),
        _RAW,
    )
    return select_output(load.cells, *CELL_HEX)


def copy_raw_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a raw copy of one week: all its delete markers and each column's two latest Puts.

    Those Puts are copied even if masked. Returns the written table.
    """
    options = CopyOptions(
        start_ts=FEBRUARY_1, end_ts=FEBRUARY_8, versions=2, all_cells=True
    )
    load = copy_cells(
        source_cells(spark, data_dir),
        create_scratch_table(spark, "copy_raw_versions"),
        options,
    )
    return select_output(load.cells, *CELL_HEX)


def copy_split_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a default copy with work and output partitioned into four splits per source region.

    Returns one row per region and split, including empty splits, with the number of rows, cells and
    bytes written.
    """
    store = Store(spark, data_dir)
    options = CopyOptions(region_split=3)
    partitioning = CopyPartitioning(store.regions(SOURCE), store.regions(TARGET))
    load = copy_cells(
        store.cells(SOURCE),
        create_scratch_table(spark, "copy_split_regions"),
        options,
        shaping=partitioning,
    )
    return build_split_report(load, partitioning, options)


def copy_shaped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy into files partitioned by region split (two per region), write batch and target server.

    Returns the written table with each cell's split, batch, server and file. A per-split write report
    is published with the table.
    """
    store = Store(spark, data_dir)
    options = CopyOptions(region_split=1)
    partitioning = CopyPartitioning(store.regions(SOURCE), store.regions(TARGET))
    target = create_scratch_table(spark, "copy_shaped_files")
    load = copy_cells(store.cells(SOURCE), target, options, shaping=partitioning)
    publish(
        build_split_report(load, partitioning, options),
        target.location / SPLIT_REPORT_DIR,
    )
    return select_output(
        partitioning.placement(load.cells),
        *PUT_HEX,
        *SPLIT_COLUMNS,
        "batch_no",
        "target_host",
        "file_name",
    )


def copy_daily_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a month of history in daily windows, so that the migration can be stopped and resumed.

    Each window copies every column's latest live cell for that day. Returns the final table with each
    cell's window number.
    """
    target = create_scratch_table(spark, "copy_daily_windows")
    daily_windows = TimeWindows(JANUARY_15, count=30)
    copy_by_windows(source_cells(spark, data_dir), target, daily_windows)
    return select_output(
        target.read().withColumn("window_no", daily_windows.number),
        *PUT_HEX,
        "window_no",
    )


def copy_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a salted copy that quarantines cells the target would reject, instead of failing midway.

    Returns the validation result for every current source cell, with its unsalted row key.
    """
    store = Store(spark, data_dir)
    options = CopyOptions(salt_bytes=4)
    result = copy_checked(
        store.cells(SOURCE),
        create_scratch_table(spark, "copy_validated"),
        new_scratch_folder(spark, "refused_cells"),
        FamilySettings.of(store.families(TARGET)),
        options,
    )
    accepted_cells = unsalt_rows(result.load.cells, options.salt_bytes)
    validation_results = accepted_cells.withColumn(
        "verdict", lit(ACCEPTED)
    ).unionByName(result.refused)
    return select_output(validation_results, *COORDINATE_HEX, "verdict")


def copy_with_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy only the cells that the target's column families, version limits and TTLs would retain.

    This avoids transferring cells that the target would discard. Returns the written table.
    """
    store = Store(spark, data_dir)
    result = copy_retained(
        store.cells(SOURCE),
        create_scratch_table(spark, "copy_with_retention"),
        new_scratch_folder(spark, "undeclared_families"),
        FamilySettings.of(store.families(TARGET)),
        now_ms=FEBRUARY_14,
    )
    return select_output(result.load.cells, *PUT_HEX)


def map_only_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy without a shuffle: each stored cell is filtered, renamed and salted independently.

    Delete markers, superseded writes and duplicates are all preserved. Returns the written table.
    """
    options = CopyOptions(
        start_row=b"idx:", start_ts=JANUARY_22, families=SLIM_FAMILIES, salt_bytes=1
    )
    target = create_scratch_table(spark, "map_only_copy")
    copy_raw_cells(source_cells(spark, data_dir), target, options)
    return select_output(target.read(), "seq", *CELL_HEX)


def retable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the target, exactly as stored, to a new table as a backup before repairs."""
    backup = create_scratch_table(spark, "retable")
    copy_raw_cells(Store(spark, data_dir).cells(TARGET), backup, CopyOptions())
    return select_output(backup.read(), "seq", *CELL_HEX)


def family_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy family into 'd' during a copy, keeping the latest write per coordinate.

    Returns the written table with each cell's source family.
    """
    source = source_cells(spark, data_dir)
    options = CopyOptions(families="old:d,d", versions=MOVED_VERSIONS)
    load = copy_cells(source, create_scratch_table(spark, "family_merge"), options)
    # A new table preserves each write's seq, so it can be used as the join key to the source.
    source_families = filter_families(source, options.renames).selectExpr(
        "seq", "family AS renamed_from"
    )
    joined_cells = load.cells.join(source_families.distinct(), "seq", "left")
    return select_output(
        joined_cells, *PUT_HEX, "coalesce(renamed_from, family) AS source_family"
    )


def copy_key_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a raw copy of only the requested rows, including all versions and delete markers.

    Keys missing from the source are written to a separate output. Returns the written table.
    """
    store = Store(spark, data_dir)
    keys = filter_by_table_name(store.read("row_requests", ROW_REQUEST_SCHEMA), SOURCE)
    target = create_scratch_table(spark, "copy_key_list")
    missing_keys_dir = new_scratch_folder(spark, "keys_not_found")
    return select_output(
        copy_listed_rows(
            store.cells(SOURCE), keys, target, missing_keys_dir, _RAW
        ).cells,
        *CELL_HEX,
    )


def copy_range_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a default copy of the rows in any of the requested key ranges.

    Each row is copied once, even if ranges overlap. Returns the written table.
    """
    store = Store(spark, data_dir)
    target = create_scratch_table(spark, "copy_range_list")
    ranges = store.read("range_requests", RANGE_REQUEST_SCHEMA)
    return select_output(
        copy_listed_ranges(store.cells(SOURCE), ranges, target, CopyOptions()).cells,
        *PUT_HEX,
    )


def copy_row_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a raw copy of a deterministic 1/16 sample of the rows, for a trial migration.

    Whole rows are sampled by a checksum of the row key. Returns the written table.
    """
    sample = sample_by_row_key(source_cells(spark, data_dir), per_256=16)
    return select_output(
        copy_cells(sample, create_scratch_table(spark, "copy_row_sample"), _RAW).cells,
        *CELL_HEX,
    )


def copy_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the submitted command lines as the copy command does, without running them.

    Returns each command line's validation result, exit code and, if valid, parsed options. The written
    report also includes an error message for each rejected request.
    """
    requests = Store(spark, data_dir).read("copy_requests", COPY_REQUEST_SCHEMA)
    return publish(
        validate_command_lines(requests), new_scratch_folder(spark, "copy_options")
    ).rows.select(
        "request_id",
        "verdict",
        "exit_code",
        "source_table",
        "target_table",
        "start_ts",
        "end_ts",
        "versions",
        "salt_bytes",
        "all_cells",
    )


def copy_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the submitted command lines, each writing to a separate table.

    Returns one row per request with its exit code and, on success, the number of rows and cells written.
    """
    store = Store(spark, data_dir)
    requests = store.read("copy_requests", COPY_REQUEST_SCHEMA)
    output_dir = new_scratch_folder(spark, "copy_request_batch")
    return run_queue(requests, store, [SOURCE, TARGET], output_dir).drop("message")


def copy_to_peer_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a command-line copy into a peer cluster's file store, resolved by its ZooKeeper quorum host.

    The clusters exchange files rather than client RPCs, so their software versions need not match. The
    peer store is newly created in the shared directory. Returns the table written there.
    """
    host = "peer.example"
    peer = Store(spark, new_scratch_folder(spark, "peer_store"))
    with session_settings(spark, {CLUSTER_PREFIX + host: peer.root.absolute}):
        run_command_line(
            Store(spark, data_dir),
            [f"--zk.quorum={host}", f"--new.name={TARGET}", SOURCE],
        )
    return select_output(peer.cells(TARGET), *PUT_HEX)
