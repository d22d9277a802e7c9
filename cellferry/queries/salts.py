"""Row key salting queries: key mappings, audits of legacy copies, and load distribution."""

from pyspark.sql import DataFrame, SparkSession

from cellferry.functions.salt import SALT_WIDTHS
from cellferry.jobs.copy import copy_cells
from cellferry.jobs.restructure import resalt
from cellferry.operators.running_salt import compute_running_salt_keys
from cellferry.operators.salting import (
    audit_salts,
    look_up_salted_rows,
    build_salted_key_map,
)
from cellferry.operators.selection import unsalt_rows
from cellferry.plans.load import find_hourly_hotspots, compute_salt_distribution
from cellferry.plans.options import CopyOptions
from cellferry.queries.move import (
    CELL_HEX,
    EDIT_LOG,
    PUT_HEX,
    SALT_BYTES,
    SALTED,
    SOURCE,
    TARGET,
    create_scratch_table,
    select_output,
    source_cells,
)
from cellferry.sources.files import new_scratch_folder
from cellferry.sources.inputs import EDIT_SCHEMA, ROW_REQUEST_SCHEMA
from cellferry.sources.parts import publish
from cellferry.sources.stores import Store, filter_by_table_name


def salt_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every row key to its salted key, so that clients can look up copied rows.

    Returns one row per row key and salt width.
    """
    return select_output(
        build_salted_key_map(source_cells(spark, data_dir)),
        "row_hex",
        "salt_bytes",
        "salted_hex",
    )


def running_salt_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the salted keys of legacy copies, which never reset their checksum between rows.

    Returns the written mapping, flagging whether a client lookup would find each row.
    """
    store = Store(spark, data_dir)
    key_map = compute_running_salt_keys(
        store.cells(SOURCE), store.regions(SOURCE), SALT_BYTES
    )
    published = publish(key_map, new_scratch_folder(spark, "running_salt_key_map"))
    return select_output(
        published.rows, "region_id", "row_hex", "salted_hex", "findable"
    )


def salt_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the salted table for rows stored with an incorrect salt or with multiple salts.

    Returns one row per stored key, with its expected salt.
    """
    audit = audit_salts(Store(spark, data_dir).cells(SALTED), SALT_BYTES)
    return select_output(
        audit, "row_hex", "verdict", "logical_hex", "expected_hex", "copies", "writes"
    )


def resalt_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the salted table with correct four-byte salts, merging rows that share a logical key.

    Returns the written table, including delete markers and all versions.
    """
    target = create_scratch_table(spark, "resalt_table")
    quarantine = new_scratch_folder(spark, "short_keys")
    result = resalt(
        Store(spark, data_dir).cells(SALTED),
        target,
        quarantine,
        SALT_BYTES,
        new_bytes=4,
    )
    return select_output(result.cells, *CELL_HEX)


def salted_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a range of logical keys, regardless of salt, into an unsalted table.

    Overwrites and delete markers apply across salts. Returns the written table.
    """
    unsalted = unsalt_rows(Store(spark, data_dir).cells(SALTED), SALT_BYTES)
    options = CopyOptions(start_row=b"acct:3", stop_row=b"idx:m")
    return select_output(
        copy_cells(
            unsalted, create_scratch_table(spark, "salted_range_scan"), options
        ).cells,
        *PUT_HEX
    )


def salted_row_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested keys in the salted table as a client would.

    Returns one row per request, with counts of the cells found and the incorrectly salted keys missed.
    """
    store = Store(spark, data_dir)
    requests = filter_by_table_name(
        store.read("row_requests", ROW_REQUEST_SCHEMA), SALTED
    )
    return look_up_salted_rows(requests, store.cells(SALTED), SALT_BYTES).drop(
        "row_key"
    )


def salt_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a copy's distribution across the pre-split regions, unsalted and at each salt width."""
    store = Store(spark, data_dir)
    return compute_salt_distribution(
        store.cells(SOURCE), store.regions(SALTED), [0, *SALT_WIDTHS]
    )


def write_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's hottest region and its edit count, with and without salting."""
    store = Store(spark, data_dir)
    edits = store.read(EDIT_LOG, EDIT_SCHEMA)
    return find_hourly_hotspots(
        edits, store.regions(TARGET), store.regions(SALTED), SALT_BYTES
    )
