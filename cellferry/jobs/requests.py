"""Run copy command lines, individually or from a request queue."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched, groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, concat, lit, when

from cellferry.jobs.copy import copy_cells, build_split_report
from cellferry.jobs.fan_out import copy_to_new_tables
from cellferry.operators.skew import HotSpots
from cellferry.plans.command_lines import OK, validate_command_lines, to_copy_options
from cellferry.plans.options import CopyOptions
from cellferry.plans.shaping import CopyPartitioning
from cellferry.sources.files import Location
from cellferry.sources.inputs import (
    COPY_REQUEST_SCHEMA,
    LONG,
    REGION_SCHEMA,
    TEXT,
    create_literal_df,
    schema_of,
)
from cellferry.sources.parts import publish
from cellferry.sources.stores import REGIONS_TABLE, Store
from cellferry.sources.tables import CatalogTable, CellTable, Load

log = logging.getLogger(__name__)

SPLIT_REPORT_DIR = "_pieces"

_REQUESTS_PER_JOB = 64

_RUN_SCHEMA = schema_of(request_id=LONG, put_rows=LONG, cells=LONG, failure=TEXT)


class InvalidCommandLineError(ValueError):
    """Raised when a command line fails validation, before any data is read or written."""

    def __init__(self, verdict: str, message: str):
        super().__init__(message)
        self.verdict = verdict


@dataclass(frozen=True)
class CopyCommand:
    """A parsed and validated copy command."""

    source: CellTable | CatalogTable
    target: CellTable | CatalogTable
    options: CopyOptions
    shaping: CopyPartitioning | None

    @classmethod
    def parse(cls, local_store: Store, args: Sequence[str]) -> "CopyCommand":
        """Validate a command line and resolve its tables. The target may be in another cluster's store."""
        request = validate_command_lines(
            create_literal_df(local_store.spark, [(0, args)], COPY_REQUEST_SCHEMA)
        ).first()
        if request.verdict != OK:
            raise InvalidCommandLineError(request.verdict, request.message)
        if request.message:
            log.warning(request.message)
        target_store = (
            Store.of_cluster(local_store.spark, request.target_cluster)
            if request.target_cluster
            else local_store
        )
        target = (
            local_store.find(request.target_table)
            if target_store is local_store
            else target_store.table(request.target_table)
        )
        partitioning = None
        if request.region_split:
            partitioning = CopyPartitioning(
                _get_table_regions(local_store, request.source_table),
                _get_table_regions(target_store, request.target_table),
            )
        return cls(
            local_store.find(request.source_table),
            target,
            to_copy_options(request),
            partitioning,
        )


def run_command_line(local_store: Store, args: Sequence[str]) -> Load:
    """Run the table copy specified by a command line.

    With ``--region.split`` the copy is partitioned by region, and a directory-backed target also gets
    a per-split report in ``_pieces``.
    """
    command = CopyCommand.parse(local_store, args)
    load = copy_cells(
        command.source.read(), command.target, command.options, shaping=command.shaping
    )
    if command.shaping and isinstance(command.target, CellTable):
        publish(
            build_split_report(load, command.shaping, command.options),
            command.target.location / SPLIT_REPORT_DIR,
        )
    return load


def _get_table_regions(store: Store, table_name: str) -> DataFrame:
    """Return a table's regions, defaulting to a single region if the store lists none."""
    if (
        store.locate(REGIONS_TABLE).exists()
        and not (regions := store.regions(table_name)).isEmpty()
    ):
        return regions
    return create_literal_df(
        store.spark, [(0, table_name, b"", b"", None)], REGION_SCHEMA
    )


def get_request_table(output: Location, request_id: int) -> CellTable:
    """Return a queued request's output table, named by request ID because submitted names may collide."""
    return CellTable(output.spark, output / f"request_{request_id}")


def run_queue(
    requests: DataFrame,
    local_store: Store,
    allowed_tables: Collection[str],
    output: Location,
) -> DataFrame:
    """Run every valid request whose source is in ``allowed_tables``, writing each to its own table.

    Requests with the same source are grouped into batches of bounded size. Each batch runs as one
    job, and its results are saved when it finishes. If the job fails, its requests are retried
    individually, so a failing request writes nothing and does not block the others.

    Returns one row per request, with ``exit_code``, ``message`` and the counters ``put_rows`` and
    ``cells``.
    """
    parsed_requests = publish(
        validate_command_lines(requests), output / "command_lines"
    ).rows

    @cache
    def read_source(table_name: str) -> tuple[DataFrame, HotSpots]:
        cells = local_store.cells(table_name)
        return cells, HotSpots.of(cells)

    def run_batch(batch: Sequence[Row]) -> list[tuple]:
        try:
            source, hot_spots = read_source(batch[0].source_table)
            copy_specs = [
                (
                    get_request_table(output, request.request_id),
                    to_copy_options(request),
                )
                for request in batch
            ]
            if len(batch) > 1:
                batch_counters = copy_to_new_tables(
                    source, copy_specs, output, hot_spots
                )
            else:
                batch_counters = [
                    copy_cells(source, *copy_specs[0], hot_spots).counters
                ]
        except Exception as error:
            log.exception(
                "requests %s failed", [request.request_id for request in batch]
            )
            if len(batch) > 1:
                return [result for request in batch for result in run_batch([request])]
            return [(batch[0].request_id, None, None, str(error))]
        return [
            (request.request_id, counters.row_keys, counters.cells, None)
            for request, counters in zip(batch, batch_counters, strict=True)
        ]

    is_allowed = col("source_table").isin(list(allowed_tables))
    queue = (
        parsed_requests.where(is_allowed)
        .orderBy("source_table", "request_id")
        .toLocalIterator()
    )
    result_paths = [
        publish(
            create_literal_df(local_store.spark, run_batch(batch), _RUN_SCHEMA),
            output / "outcomes",
        ).folder.path
        for _, source_requests in groupby(queue, attrgetter("source_table"))
        for batch in batched(source_requests, _REQUESTS_PER_JOB)
    ]
    results = local_store.spark.read.schema(_RUN_SCHEMA).parquet(*result_paths)
    unknown_table_message = when(
        ~is_allowed, concat(lit("there is no table "), "source_table")
    )
    return parsed_requests.join(results, "request_id", "left").select(
        "request_id",
        col("cells").isNull().cast("int").alias("exit_code"),
        "put_rows",
        "cells",
        coalesce("failure", unknown_table_message, "message").alias("message"),
    )
