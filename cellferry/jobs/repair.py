"""Jobs that verify a copy against its source and repair the differences."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, substr, when

from cellferry.functions.cells import has_cell_type
from cellferry.jobs.copy import (
    cells_to_write,
    copy_cells,
    copy_listed_ranges,
    select_cells,
)
from cellferry.model import (
    ALL_VERSIONS,
    COORDINATE,
    DELETE,
    MARKER_TYPES,
    PUT,
    FAMILY_KEY_FIELDS,
    TYPED_COORDINATE,
)
from cellferry.operators.compare import (
    EQUAL,
    ROW_VERDICTS,
    compare_cells,
    compare_rows,
    find_comparison_hot_spots,
    false_puts,
    union_with_side,
    sync_actions,
)
from cellferry.operators.ranges import prefix_ranges
from cellferry.operators.selection import filter_families, row_key_within
from cellferry.operators.skew import HotSpots, salted_lookup_join, materialize_sample
from cellferry.operators.visibility import (
    is_hidden,
    judged_puts,
    last_writes,
    live_cells,
    standing_cells,
    union_with_markers,
)
from cellferry.plans.options import CopyOptions
from cellferry.sources.files import Location, materialize, scratch_scope
from cellferry.sources.parts import publish, read_latest
from cellferry.sources.tables import CellTable, Load

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VerificationResult:
    """The output of a comparison, with the number of rows or cells per verdict."""

    rows: DataFrame
    verdict_counts: dict[str, int]

    @property
    def passed(self) -> bool:
        return set(self.verdict_counts) <= {EQUAL}


@scratch_scope()
def verify(
    source: DataFrame,
    target: DataFrame,
    output: Location,
    hot_spots: HotSpots | None = None,
) -> VerificationResult:
    """Compare current cells row by row and publish the row keys that need to be recopied.

    The verdicts for all keys are returned and also written to ``_verdicts`` under ``output``. Pass
    ``hot_spots`` if they are already known for the two tables.
    """
    observation = Observation()
    verdict = col("verdict")
    counts = (count_if(verdict == name).alias(name) for name in ROW_VERDICTS)
    rows = publish(
        compare_rows(source, target, hot_spots).observe(observation, *counts),
        output / "_verdicts",
    ).rows
    publish(rows.where(verdict != EQUAL).select("row_key", "verdict"), output)
    return _log_verification(
        VerificationResult(
            rows, {name: count for name, count in observation.get.items() if count}
        )
    )


@scratch_scope()
def verify_copied(
    source: DataFrame, target: DataFrame, options: CopyOptions, output: Location
) -> VerificationResult:
    """Verify a copy version by version, using the options it was created with.

    The target is filtered like the source: the same unsalted key range, the same families under
    their new names, and the same time range and version limit. A cell with an incorrect salt never
    matches. Mismatched cells are published and returned.
    """
    logical_key = substr("row_key", lit(options.salt_bytes + 1))
    in_scope = filter_families(target, options.target_families).where(
        row_key_within(options.start_row, options.stop_row, logical_key)
    )
    target_cells = select_cells(
        in_scope, replace(options, start_row=b"", stop_row=b"", families=None)
    )
    observation = Observation()
    verdict = col("verdict")
    counts = (
        count_if(verdict == name).alias(name)
        for name in (EQUAL, "changed", "missing", "extra")
    )
    compared = compare_cells(cells_to_write(source, options), target_cells).observe(
        observation, *counts
    )
    rows = publish(compared.where(verdict != EQUAL), output).rows
    return _log_verification(
        VerificationResult(
            rows, {name: count for name, count in observation.get.items() if count}
        )
    )


def _log_verification(result: VerificationResult) -> VerificationResult:
    log.info(
        "verification %s: %s",
        "passed" if result.passed else "failed",
        result.verdict_counts,
    )
    return result


@scratch_scope()
def recopy(
    source: DataFrame,
    target: CellTable,
    keys: DataFrame,
    hot_spots: HotSpots | None = None,
) -> Load:
    """Recopy the given rows with all versions and delete markers, leaving other rows unchanged.

    ``keys`` has either a ``row_key`` column, or a ``prefix`` column and a ``single_key`` flag. With row
    keys, pass ``hot_spots`` if they are already known for the source.
    """
    raw_options = CopyOptions(versions=ALL_VERSIONS, all_cells=True)
    if "prefix" in keys.columns:
        return copy_listed_ranges(source, prefix_ranges(keys), target, raw_options)
    hot_spots = hot_spots or HotSpots.of(source)
    return copy_cells(
        salted_lookup_join(
            source, keys.select("row_key").distinct(), hot_spots.rows, "left_semi"
        ),
        target,
        raw_options,
        hot_spots,
    )


@dataclass(frozen=True)
class RecopyResult:
    """The load that recopied mismatched rows, with the verification results before and after it."""

    before: VerificationResult
    load: Load
    after: VerificationResult


def recopy_mismatched_rows(
    source: DataFrame,
    target: CellTable,
    families: Collection[str] | None,
    report_dir: Location,
) -> RecopyResult:
    """Verify the given column families, recopy mismatched rows, and verify again.

    Nothing is deleted from the target, so its existing Puts and delete markers can leave a row
    mismatched. Mismatched keys are written to ``unequal`` and ``still_unequal`` under ``report_dir``.
    """
    source = filter_families(source, families)
    target_cells = filter_families(target.read(), families)
    with scratch_scope():
        sample = materialize_sample(union_with_side(source=source, target=target_cells))
        source_sample = sample.where("side = 0")
        target_sample = sample.where("side = 1")
        # The copy only adds source cells, so both verifications can use the same hot spots.
        comparison_hot_spots = find_comparison_hot_spots(source_sample, target_sample)
        # Unlike verification, the copy shuffles cell values, so it can be skewed on different rows.
        copy_hot_spots = HotSpots.of(source_sample)
    before = verify(source, target_cells, report_dir / "unequal", comparison_hot_spots)
    load = recopy(source, target, read_latest(report_dir / "unequal"), copy_hot_spots)
    return RecopyResult(
        before,
        load,
        verify(
            source,
            filter_families(target.read(), families),
            report_dir / "still_unequal",
            comparison_hot_spots,
        ),
    )


@dataclass(frozen=True)
class RepairResult:
    """The load written by a repair, and a report with one row per affected cell."""

    load: Load
    findings: DataFrame


def synchronize(
    source: DataFrame,
    target: CellTable,
    report_dir: Location,
    families: Collection[str] | None,
    versions: int,
) -> RepairResult:
    """Apply the minimal puts and deletes for ``target`` to match the source's latest ``versions``.

    All actions are published to ``report_dir``, partitioned by action. Those in ``action=blocked``
    could not be applied because a delete marker in the target masks their coordinate.
    """
    planned_actions = sync_actions(
        filter_families(source, families),
        filter_families(target.read(), families),
        versions,
    )
    actions = publish(planned_actions, report_dir, ["action"])
    cell_type = when(col("action") == "put", PUT).otherwise(DELETE)
    load = target.put(
        actions.rows.where("action != 'blocked'").withColumn("cell_type", cell_type)
    )
    blocked_dir = actions.folder / "action=blocked"
    if blocked_dir.exists():
        log.warning(
            "%s: its markers block the cells listed in %s", target.location, blocked_dir
        )
    return RepairResult(load, actions.rows)


@scratch_scope()
def restore_markers(
    source: DataFrame, target: DataFrame, output_table: CellTable
) -> RepairResult:
    """Rewrite ``target`` to ``output_table``, restoring source delete markers that were copied as empty Puts.

    The findings list the cells that are no longer live after the repair. Their ``reason`` is
    ``false_put`` for a removed Put and ``hidden`` for a Put masked by a restored marker.
    """
    markers = last_writes(source.where(has_cell_type(*MARKER_TYPES)))
    restored_markers = materialize(
        markers.join(false_puts(source, target), list(COORDINATE), "left_semi")
    )
    false_put_keys = restored_markers.select(
        *COORDINATE, lit(PUT).alias("cell_type")
    ).distinct()
    hot_spots = HotSpots.of(target)
    merged_cells = standing_cells(target.unionByName(restored_markers), hot=hot_spots)
    load = output_table.put(
        merged_cells.join(false_put_keys, list(TYPED_COORDINATE), "left_anti").drop(
            "seq"
        )
    )

    affected_families = restored_markers.select(*FAMILY_KEY_FIELDS).distinct()
    affected_cells = salted_lookup_join(
        target.drop("cell_value"), affected_families, hot_spots.families, "left_semi"
    )
    put_visibility = judged_puts(
        union_with_markers(live_cells(affected_cells, hot=hot_spots), restored_markers),
        hot=hot_spots,
    )
    hidden_puts = put_visibility.where(is_hidden()).join(
        false_put_keys.withColumn("reason", lit("false_put")),
        list(TYPED_COORDINATE),
        "left",
    )
    findings = hidden_puts.select(*COORDINATE, "reason").fillna("hidden", ["reason"])
    return RepairResult(load, materialize(findings, is_result=True))
