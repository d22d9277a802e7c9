"""Compact a table's loads into one, dropping cells that should no longer be visible."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cellferry.functions.cells import cell_size, has_cell_type
from cellferry.model import CELL_FIELDS, PUT, TYPED_COORDINATE
from cellferry.operators.skew import HotSpots
from cellferry.operators.totals import with_cell_sizes
from cellferry.operators.visibility import (
    is_hidden,
    judged_puts,
    last_writes,
    rank_live_versions,
)
from cellferry.plans.families import FamilySettings, is_expired
from cellferry.settings import session_settings
from cellferry.sources.files import (
    Draft,
    Location,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from cellferry.sources.layouts import RANGE_PARTITIONED_LAYOUT
from cellferry.sources.parts import publish, read_latest
from cellferry.sources.tables import CellTable, Load

log = logging.getLogger(__name__)

KEPT = "kept"

_DISPOSITION_FIELDS = ("seq", *TYPED_COORDINATE, "bytes", "fate")


@dataclass(frozen=True)
class CompactionResult:
    """The compacted load, the disposition (``fate``) of each deduplicated cell, and ``dropped`` totals."""

    load: Load
    fates: DataFrame
    dropped: DataFrame


@scratch_scope()
def compact(
    table: CellTable, settings: FamilySettings, now_ms: int, report: Location
) -> CompactionResult:
    """Rewrite a table, keeping only live cells within their family's TTL and version limit.

    Undeclared families have no limits. Kept cells retain their ``seq`` and are written to files
    range-partitioned by family and key. Delete markers are removed, so they no longer mask Puts that
    arrive later.

    Two datasets are written under ``report``: ``fates`` holds each cell's disposition, without its value,
    and ``dropped`` holds cell and byte counts per family and reason. Overwritten and duplicate writes
    are counted there as ``overwritten``.

    Puts are classified once and staged in the shared folder, which needs temporary space for the kept cells.
    """
    hot_spots = HotSpots.of(table.read())
    with Draft(get_shared_folder(table.spark)) as staging:

        def compact_and_report(stored: DataFrame) -> DataFrame:
            kept_puts, dropped_puts = _materialize_kept_and_dropped(
                _classify_puts(stored, settings, now_ms, hot_spots), staging.folder
            )
            stored_totals = materialize(
                _aggregate_stored_cells(with_cell_sizes(stored))
            )
            markers = last_writes(stored_totals.where(~has_cell_type(PUT))).withColumn(
                "fate", lit("marker")
            )
            dispositions = reduce(
                DataFrame.unionByName,
                (
                    cells.select(*_DISPOSITION_FIELDS)
                    for cells in (markers, dropped_puts, kept_puts)
                ),
            )
            publish(
                _summarize_dropped_cells(
                    stored_totals, publish(dispositions, report / "fates").rows
                ),
                report / "dropped",
            )
            return kept_puts

        load = table.rewrite(compact_and_report, RANGE_PARTITIONED_LAYOUT)
    log.info(
        "%s: %d cells kept; those dropped are counted in %s",
        table,
        load.counters.cells,
        report / "dropped",
    )
    return CompactionResult(
        load, read_latest(report / "fates"), read_latest(report / "dropped")
    )


def _classify_puts(
    cells: DataFrame, settings: FamilySettings, now_ms: int, hot_spots: HotSpots
) -> DataFrame:
    """Return deduplicated Puts with ``bytes`` and ``fate`` columns, nulling the values of dropped Puts."""
    disposition = (
        when(is_hidden(), "deleted")
        .when(is_expired(now_ms), "expired")
        .when(col("version_no") > col("max_versions"), "old_version")
        .otherwise(KEPT)
    )
    return (
        settings.attach(_rank_put_versions(cells, hot_spots))
        .select(*CELL_FIELDS, cell_size().alias("bytes"), disposition.alias("fate"))
        .withColumn("cell_value", when(col("fate") == KEPT, col("cell_value")))
    )


def _rank_put_versions(cells: DataFrame, hot_spots: HotSpots) -> DataFrame:
    """Resolve visibility, then rank versions. Hot rows run separately, as only they need a shuffle in between."""
    regular_puts = judged_puts(cells.where(~hot_spots.rows.matches), hot=HotSpots())
    ranked = rank_live_versions(regular_puts, hot=HotSpots(), judged=True)
    if not hot_spots.rows:
        return ranked
    hot_row_puts = materialize(
        judged_puts(cells.where(hot_spots.rows.matches), hot=hot_spots)
    )
    return ranked.unionByName(
        rank_live_versions(hot_row_puts, hot=hot_spots, judged=True)
    )


def _materialize_kept_and_dropped(
    puts: DataFrame, folder: Location
) -> tuple[DataFrame, DataFrame]:
    """Materialize the Puts once and return ``(kept, dropped)``, each read from its own partition."""
    # Below this limit Spark writes both partitions concurrently instead of sorting by the partition column.
    with session_settings(
        puts.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": 3}
    ):
        stored = publish(
            puts.withColumn("is_kept", col("fate") == KEPT), folder, ["is_kept"]
        ).rows
    return stored.where("is_kept"), stored.where("NOT is_kept")


def _aggregate_stored_cells(cells: DataFrame) -> DataFrame:
    """Compute ``cells`` and ``all_bytes`` totals, per family for Puts and individually for delete markers."""
    column_names = ("seq", "row_key", "qualifier", "ts", "bytes")
    marker_columns = (
        when(~has_cell_type(PUT), col(name)).alias(name) for name in column_names
    )
    return cells.groupBy("family", "cell_type", *marker_columns).agg(
        count("*").alias("cells"), F.sum("bytes").alias("all_bytes")
    )


def _summarize_dropped_cells(
    stored_totals: DataFrame, dispositions: DataFrame
) -> DataFrame:
    """Total dropped cells per family and reason. ``overwritten`` is stored minus deduplicated cells."""
    return (
        dispositions.groupBy("family", "fate")
        .agg(count("*").alias("cells"), F.sum("bytes").alias("bytes"))
        .selectExpr(
            "family",
            "stack(2, fate, cells, bytes, 'overwritten', -cells, -bytes) AS (reason, cells, bytes)",
        )
        .unionByName(
            stored_totals.selectExpr(
                "family", "'overwritten' AS reason", "cells", "all_bytes AS bytes"
            )
        )
        .groupBy("family", "reason")
        .agg(F.sum("cells").alias("cells"), F.sum("bytes").alias("bytes"))
        .where((col("reason") != KEPT) & (col("cells") > 0))
    )
