"""Streaming jobs for the migration, each run until it has processed all available input files."""

from pyspark.sql import DataFrame, SparkSession

from cellferry.model import CELL_SCHEMA
from cellferry.plans.options import CopyOptions
from cellferry.queries.move import (
    CELL_HEX,
    COORDINATE_HEX,
    EDIT_LOG,
    MOVED_FAMILIES,
    MOVED_VERSIONS,
    PUT_HEX,
    SALT_BYTES,
    SLIM_FAMILIES,
    SOURCE,
    TARGET,
    create_scratch_table,
    select_output,
    source_cells,
)
from cellferry.sources.files import new_scratch_folder
from cellferry.sources.inputs import EDIT_SCHEMA
from cellferry.sources.stores import Store
from cellferry.streaming.job import read_stream
from cellferry.streaming.monitors import (
    FeedProgressMonitor,
    HotRegionMonitor,
    PutMatcher,
)
from cellferry.streaming.replication import EditForwarder, Replica
from cellferry.streaming.versions import LatestVersions


def stream_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate edits after the bulk copy, filtering and renaming families and salting row keys.

    Returns the written table, which contains each replicated edit exactly once.
    """
    options = CopyOptions(families=SLIM_FAMILIES, salt_bytes=SALT_BYTES)
    forwarder = EditForwarder(create_scratch_table(spark, "stream_copy"), options)
    return select_output(
        forwarder.catch_up(_read_edit_stream(spark, data_dir)), "seq", *CELL_HEX
    )


def stream_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate without downtime: load a snapshot into a replica, then merge in the edit stream.

    Returns the replica's current cells, each with its origin.
    """
    replica = Replica(create_scratch_table(spark, "stream_catch_up"))
    replica.load(source_cells(spark, data_dir))
    return select_output(
        replica.catch_up(_read_edit_stream(spark, data_dir)), *PUT_HEX, "origin"
    )


def stream_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest three live versions of each column as source files arrive."""
    job = LatestVersions(
        new_scratch_folder(spark, "stream_latest_versions"), MOVED_VERSIONS
    )
    cells = read_stream(Store(spark, data_dir).locate(SOURCE), CELL_SCHEMA)
    return select_output(job.catch_up(cells), *PUT_HEX, "version_no")


def stream_copy_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report edit stream counters and replication lag per hour and server, to plan the cutover."""
    job = FeedProgressMonitor(new_scratch_folder(spark, "stream_copy_progress"))
    return job.catch_up(_read_edit_stream(spark, data_dir))


def stream_hot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target regions with over 10% of the edits in a one-hour window sliding every 15 minutes."""
    job = HotRegionMonitor(
        new_scratch_folder(spark, "stream_hot_regions"),
        Store(spark, data_dir).regions(TARGET),
    )
    return job.catch_up(_read_edit_stream(spark, data_dir))


def stream_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and target, returning Puts that are still unmatched or differ in value."""
    store = Store(spark, data_dir)
    source, target = (
        read_stream(store.locate(name), CELL_SCHEMA) for name in (SOURCE, TARGET)
    )
    job = PutMatcher(new_scratch_folder(spark, "stream_verify"), MOVED_FAMILIES)
    return select_output(
        job.catch_up(job.both(source, target)), *COORDINATE_HEX, "verdict"
    )


def _read_edit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(Store(spark, data_dir).locate(EDIT_LOG), EDIT_SCHEMA)
