"""Cell table copy jobs: the general copy, plus variants that filter rows or validate cells."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, length, when

from cellferry.functions.cells import value_bytes
from cellferry.functions.salt import salted
from cellferry.model import CELL_FIELDS
from cellferry.operators.ranges import BOUNDS, RangeLookup, merge_ranges
from cellferry.operators.selection import (
    filter_row_range,
    rename_families,
    row_key_within,
    salt_rows,
    ts_within,
    unsalt_rows,
)
from cellferry.operators.skew import HotSpots, salted_lookup_join
from cellferry.operators.totals import (
    aggregate_with_empty_groups,
    compute_row_totals,
    volume_aggregates,
    with_cell_sizes,
)
from cellferry.operators.visibility import (
    last_writes,
    live_cells,
    rank_live_versions,
    standing_cells,
)
from cellferry.plans.families import FamilySettings, is_expired
from cellferry.plans.options import CopyOptions
from cellferry.plans.shaping import BATCHED_LAYOUT, CopyPartitioning
from cellferry.sources.files import Location, materialize, scratch_scope
from cellferry.sources.parts import publish, read_latest
from cellferry.sources.tables import SideOutput, CatalogTable, CellTable, Load

log = logging.getLogger(__name__)

ACCEPTED = "ok"


def is_in_scope(options: CopyOptions, *, later_markers: bool) -> Column:
    """Return whether a cell matches the copy's key range, families and time range."""
    in_time_range = ts_within(
        options.start_ts, options.end_ts, later_markers=later_markers
    )
    in_range = row_key_within(options.start_row, options.stop_row) & in_time_range
    return (
        in_range
        if options.families is None
        else in_range & col("family").isin(options.source_families)
    )


def select_cells(
    source: DataFrame, options: CopyOptions, hot_spots: HotSpots | None = None
) -> DataFrame:
    """Select the cells to copy, before family renames and salting.

    Masked, overwritten and out-of-range cells don't count toward the version limit. A delete marker
    applies even if its timestamp is after the time range.
    """
    cells = source.where(is_in_scope(options, later_markers=not options.all_cells))
    scan = standing_cells if options.all_cells else live_cells
    return scan(cells, options.versions, hot=hot_spots)


def cells_to_write(
    source: DataFrame, options: CopyOptions, hot_spots: HotSpots | None = None
) -> DataFrame:
    """Select, rename and salt the cells to copy. Rename collisions are resolved by last-write-wins."""
    return salt_rows(
        _apply_family_renames(select_cells(source, options, hot_spots), options),
        options.salt_bytes,
    )


@scratch_scope()
def copy_cells(
    source: DataFrame,
    target: CellTable | CatalogTable,
    options: CopyOptions = CopyOptions(),
    hot_spots: HotSpots | None = None,
    shaping: CopyPartitioning | None = None,
) -> Load:
    """Copy a subset of ``source`` into a new or existing table, preserving timestamps.

    Cells are upserted by coordinate, so the copy is idempotent. Pass ``hot_spots`` if the source's
    skewed keys are already known or expensive to sample. With ``shaping``, write tasks and files are
    partitioned by region split, batch and server. This costs a second shuffle and produces the same
    cells.
    """
    if shaping is None:
        return target.put(cells_to_write(source, options, hot_spots), options.layout)
    cells = _apply_family_renames(select_cells(source, options, hot_spots), options)
    return target.put(
        shaping.arrange(cells, shaping.pieces(options), options.salt_bytes),
        BATCHED_LAYOUT,
    )


@scratch_scope()
def redo_piece(
    source: DataFrame,
    target: CellTable,
    options: CopyOptions,
    shaping: CopyPartitioning,
    region_id: int,
    piece: int,
) -> Load:
    """Rerun one split of a partitioned copy, reading only its keys and leaving existing files untouched."""
    selected_split = materialize(
        shaping.pieces(options).where(
            (col("region_id") == region_id) & (col("piece") == piece)
        )
    )
    if (bounds := selected_split.select(*BOUNDS).first()) is None:
        raise LookupError(f"region {region_id} has no piece {piece}")
    cells = _apply_family_renames(
        select_cells(filter_row_range(source, *bounds), options), options
    )
    return target.put(
        shaping.arrange(cells, selected_split, options.salt_bytes), BATCHED_LAYOUT
    )


def transform_raw_cells(source: DataFrame, options: CopyOptions) -> DataFrame:
    """Filter, rename and salt each stored cell independently. Needs no shuffle and supports streaming.

    Versions and deletes are not resolved, so ``versions`` and ``all_cells`` don't apply.
    """
    cells = source.where(is_in_scope(options, later_markers=False))
    return salt_rows(rename_families(cells, options.renames), options.salt_bytes)


def copy_raw_cells(source: DataFrame, target: CellTable, options: CopyOptions) -> int:
    """Write :func:`transform_raw_cells` output to a new table in one map stage and return the cell count."""
    if not target.is_new():
        raise FileExistsError(
            f"{target.location} holds cells; an unresolved copy needs a new table"
        )
    return target.append(transform_raw_cells(source, options))


def build_split_report(
    load: Load, shaping: CopyPartitioning, options: CopyOptions
) -> DataFrame:
    """Return row, cell and byte counts for each split of a partitioned copy, including empty splits."""
    splits = shaping.pieces(options)
    row_totals = compute_row_totals(
        with_cell_sizes(unsalt_rows(load.cells, options.salt_bytes))
    )
    return aggregate_with_empty_groups(
        RangeLookup(splits).label(row_totals),
        splits.drop(*BOUNDS),
        *volume_aggregates(),
    )


def copy_listed_rows(
    source: DataFrame,
    keys: DataFrame,
    target: CellTable,
    missing_keys_output: Location,
    options: CopyOptions,
) -> Load:
    """Copy the rows whose ``row_key`` is in ``keys``, and report the keys that produced no cells."""
    requested_keys = keys.select("row_key").dropna().distinct()
    hot_spots = HotSpots.of(source)
    load = copy_cells(
        salted_lookup_join(source, requested_keys, hot_spots.rows, "left_semi"),
        target,
        options,
        hot_spots,
    )
    copied_keys = (
        unsalt_rows(load.cells, options.salt_bytes).select("row_key").distinct()
    )
    publish(
        requested_keys.join(copied_keys, "row_key", "left_anti"), missing_keys_output
    )
    return load


@scratch_scope()
def copy_listed_ranges(
    source: DataFrame, ranges: DataFrame, target: CellTable, options: CopyOptions
) -> Load:
    """Copy the rows in any of ``ranges``. Each row is copied once, even if ranges overlap."""
    hot_spots = HotSpots.of(source)
    cells_in_ranges = RangeLookup(merge_ranges(ranges)).inside(source, hot_spots.rows)
    return copy_cells(cells_in_ranges, target, options, hot_spots)


@dataclass(frozen=True)
class RetentionCopyResult:
    """Result of :func:`copy_retained`."""

    load: Load
    undeclared_families: DataFrame


@scratch_scope()
def copy_retained(
    source: DataFrame,
    target: CellTable,
    report: Location,
    settings: FamilySettings,
    now_ms: int,
) -> RetentionCopyResult:
    """Copy only the cells that the target's family settings would retain at ``now_ms``.

    Source families that the target doesn't declare are skipped and listed in ``report``.
    """
    # An expired delete marker masks only expired cells, so both can be filtered out before the shuffle.
    cells_with_settings = settings.attach(source)
    unexpired = cells_with_settings.where(
        col("is_declared") & ~is_expired(now_ms)
    ).select(*CELL_FIELDS, "max_versions")
    load = target.put(
        rank_live_versions(unexpired, settings.most_versions()).where(
            "version_no <= max_versions"
        )
    )
    skipped_by_family = cells_with_settings.where("NOT is_declared").groupBy("family")
    undeclared = publish(
        skipped_by_family.agg(count("*").alias("stored_cells")), report
    )
    log.info(
        "families that %s doesn't declare are listed in %s",
        target.location,
        undeclared.folder,
    )
    return RetentionCopyResult(load, undeclared.rows)


@dataclass(frozen=True)
class TargetLimits:
    """Maximum row key and value sizes that the target accepts."""

    key_bytes: int = 32_767
    value_bytes: int = 65_536


@dataclass(frozen=True)
class CheckedCopyResult:
    """Result of :func:`copy_checked`: the load, the rejected cells, and cell counts per verdict."""

    load: Load
    refused: DataFrame
    verdict_counts: dict[str, int]


@scratch_scope()
def copy_checked(
    source: DataFrame,
    target: CellTable,
    quarantine: Location,
    settings: FamilySettings,
    options: CopyOptions,
    limits: TargetLimits = TargetLimits(),
) -> CheckedCopyResult:
    """Copy valid cells and quarantine those the target would reject, instead of failing the job.

    Rejected cells are written to ``quarantine`` in full, with the unsalted key and the reason in ``verdict``.
    """
    max_key_bytes = limits.key_bytes - options.salt_bytes
    rejection_reason = (
        when(~length("row_key").between(1, max_key_bytes), "bad_key")
        .when(~col("is_declared"), "unknown_family")
        .when(col("ts") < 0, "negative_ts")
        .when(value_bytes() > limits.value_bytes, "too_large")
    )

    def quarantine_cells(cells: DataFrame) -> None:
        publish(
            settings.attach(cells).select(
                *CELL_FIELDS, rejection_reason.alias("verdict")
            ),
            quarantine,
        )

    validated = settings.attach(
        _apply_family_renames(select_cells(source, options), options)
    ).withColumn("verdict", rejection_reason)
    is_rejected = col("verdict").isNotNull()
    key = col("row_key")
    if options.salt_bytes:
        validated = validated.withColumn(
            "row_key", when(is_rejected, key).otherwise(salted(key, options.salt_bytes))
        )
    load = target.put(
        validated, options.layout, aside=SideOutput(is_rejected, quarantine_cells)
    )
    rejected = read_latest(quarantine)
    counts = {
        ACCEPTED: load.counters.cells,
        **dict(rejected.groupBy("verdict").count().collect()),
    }
    log.info("%s: cells per verdict %s", target.location, counts)
    return CheckedCopyResult(load, rejected, counts)


def _apply_family_renames(cells: DataFrame, options: CopyOptions) -> DataFrame:
    renamed = rename_families(cells, options.renames)
    return last_writes(renamed) if options.merges_families else renamed
