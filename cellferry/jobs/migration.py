"""Online migration into a live table: bulk copy, change feed replication and validation."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, max_by, when

from cellferry.jobs.copy import cells_to_write, transform_raw_cells
from cellferry.model import CELL_SCHEMA, TYPED_COORDINATE
from cellferry.operators.compare import fingerprint_values, union_with_side
from cellferry.plans.options import CopyOptions
from cellferry.sources.files import scratch_scope
from cellferry.sources.inputs import LONG, TEXT, schema_of
from cellferry.sources.tables import CellTable
from cellferry.streaming.job import read_stream
from cellferry.streaming.replication import EditForwarder

log = logging.getLogger(__name__)

_BULK_RECORD = "bulk_copy"
_BULK_SCHEMA = schema_of(move=TEXT, row_keys=LONG, first_seq=LONG)


@dataclass(frozen=True)
class MigrationState:
    """Migration progress. ``origin`` labels each target cell as ``log``, ``source`` or ``target``."""

    rows_copied: int
    edits_forwarded: int
    edits_lost: int
    origin: Column

    @property
    def passed(self) -> bool:
        """Whether the target reflects the latest edit for every coordinate, so clients can cut over."""
        return self.edits_lost == 0


def migrate(
    source: CellTable, change_feed: CellTable, target: CellTable, options: CopyOptions
) -> MigrationState:
    """Copy ``source`` into ``target``, then replicate and validate the edits currently in ``change_feed``.

    Edits take precedence over copied cells, and both take precedence over existing target cells.
    Rerun to resume after an interruption in either phase, or to pick up new edits: the bulk copy runs
    only once, so it never overwrites an edit. A target accepts a single migration; one with a
    different source or options is rejected.
    """
    bulk_record = _ensure_bulk_copy(source, target, options)
    forwarder = EditForwarder(target, options)
    target_cells = forwarder.catch_up(read_stream(change_feed.location, CELL_SCHEMA))
    is_copied = col("seq") >= lit(bulk_record.first_seq)
    state = MigrationState(
        rows_copied=bulk_record.row_keys,
        edits_forwarded=target_cells.where(forwarder.since_start).count(),
        edits_lost=count_lost_edits(
            transform_raw_cells(change_feed.read(), options),
            target_cells,
            forwarder.since_start,
        ),
        origin=when(forwarder.since_start, "log")
        .when(is_copied, "source")
        .otherwise("target"),
    )
    log.info(
        "%s: %d row keys copied, %d edits forwarded, check %s",
        target,
        state.rows_copied,
        state.edits_forwarded,
        "passed" if state.passed else f"failed for {state.edits_lost} edits",
    )
    return state


def lost_edits(edits: DataFrame, target: DataFrame) -> DataFrame:
    """Return the coordinates and cell types where the target's latest write does not match the latest edit."""
    combined = fingerprint_values(union_with_side(edits=edits, target=target))
    max_seqs = (
        F.max(when(col("side") == side, col("seq"))).alias(name)
        for side, name in enumerate(("edit_seq", "stored_seq"))
    )
    # Including the value in the grouping key leaves only numeric aggregates, so Spark avoids a sort.
    seqs_by_value = combined.groupBy(*TYPED_COORDINATE, "cell_value").agg(*max_seqs)
    is_applied = max_by("stored_seq", "edit_seq") == F.max("stored_seq")
    edit_status = seqs_by_value.groupBy(*TYPED_COORDINATE).agg(
        count("edit_seq").alias("edits"), is_applied.alias("stands")
    )
    return edit_status.where("edits > 0 AND stands IS NOT TRUE").select(
        *TYPED_COORDINATE
    )


def count_lost_edits(edits: DataFrame, target: DataFrame, is_recent: Column) -> int:
    """Count :func:`lost_edits`. ``is_recent`` selects the target cells at or after some ``seq``.

    A recent cell supersedes all older cells at its coordinate, so an edit that is current among the
    recent cells is current in the whole table. Older cells are sorted and shuffled only if an edit
    fails that first check.
    """
    if lost_edits(edits, target.where(is_recent)).count() == 0:
        return 0
    return lost_edits(edits, target).count()


@scratch_scope()
def _ensure_bulk_copy(
    source: CellTable, target: CellTable, options: CopyOptions
) -> Row:
    """Run the bulk copy if needed and return its metadata record, which is published with its cells."""
    migration_id = f"{source.location.absolute} with {options}"

    def build_record(written_cells: DataFrame) -> DataFrame:
        return written_cells.agg(
            lit(migration_id), count_distinct("row_key"), F.min("seq")
        ).toDF(*_BULK_SCHEMA.names)

    if target.records(_BULK_RECORD, _BULK_SCHEMA).isEmpty():
        target.put(
            cells_to_write(source.read(), options),
            options.layout,
            records={_BULK_RECORD: build_record},
        )
    bulk_record = target.records(_BULK_RECORD, _BULK_SCHEMA).first()
    if bulk_record.move != migration_id:
        raise ValueError(
            f"{target} is the target of another move, of {bulk_record.move}"
        )
    return bulk_record
