"""Compare a source table with its copy and compute the changes needed to reconcile them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    crc32,
    first,
    greatest,
    length,
    lit,
    max_by,
    struct,
    when,
)

from cellferry.functions.binary import fingerprint
from cellferry.functions.cells import format_cell, has_cell_type
from cellferry.functions.numbers import sum_or_zero
from cellferry.model import (
    COLUMN_KEY_FIELDS,
    COORDINATE,
    DELETE,
    DELETE_COLUMN,
    DELETE_FAMILY,
    MARKER_TYPES,
    PUT,
    TYPED_COORDINATE,
)
from cellferry.operators.ranges import BOUNDS, RangeLookup
from cellferry.operators.skew import WEIGHT, HotSpots
from cellferry.operators.tallies import count_row_diffs
from cellferry.operators.totals import aggregate_with_empty_groups
from cellferry.operators.visibility import (
    get_current_cells,
    is_hidden,
    judged_puts,
    live_cells,
    partition_annotated_puts,
    partition_ranked_versions,
    union_with_markers,
)

EQUAL = "equal"
ROW_VERDICTS = (EQUAL, "different", "only_source", "only_target")

_SIDES = ("source", "target")
_DIGEST_MODULUS = 2**32


def union_with_side(**tables: DataFrame) -> DataFrame:
    """Union the tables, adding a ``side`` column with each table's argument index."""
    tagged_dfs = (
        cells.withColumn("side", lit(index))
        for index, cells in enumerate(tables.values())
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def align_current_cells(
    hot_spots: HotSpots | None = None, **tables: DataFrame
) -> DataFrame:
    """Return one row per column key, with each table's current cell in a struct named after the table.

    Delete markers apply only within their own table, but all tables share one shuffle.
    """
    side_aggs = _side_structs(list(tables), struct("ts", "cell_value"))
    subsets = partition_ranked_versions(
        union_with_side(**tables), 1, scope=["side"], hot=hot_spots
    )
    return reduce(
        DataFrame.unionByName,
        (subset.aggregate(COLUMN_KEY_FIELDS, *side_aggs) for subset in subsets),
    )


def has_same_value(left: str, right: str) -> Column:
    """Compare the values of two cell structs using null-safe equality."""
    return col(left)["cell_value"].eqNullSafe(col(right)["cell_value"])


def fingerprint_values(cells: DataFrame) -> DataFrame:
    """Replace long cell values with digests, for comparisons that don't return values."""
    return cells.withColumn("cell_value", fingerprint(col("cell_value")))


def find_comparison_hot_spots(source: DataFrame, target: DataFrame) -> HotSpots:
    """Find keys with too much data for one task when comparing two tables by value fingerprint."""
    return HotSpots.of(
        union_with_side(source=source, target=target).drop("cell_value", WEIGHT)
    )


def compare_rows(
    source: DataFrame, target: DataFrame, hot_spots: HotSpots | None = None
) -> DataFrame:
    """Count the target's ``missing``, ``extra`` and ``changed`` current cells per row key.

    The ``verdict`` is ``equal``, ``different``, ``only_source`` or ``only_target``.
    """
    cells = fingerprint_values(union_with_side(source=source, target=target))
    row_diffs = count_row_diffs(
        cells, hot_spots or find_comparison_hot_spots(source, target)
    )
    verdict = (
        when(col("missing") == col("columns"), "only_source")
        .when(col("extra") == col("columns"), "only_target")
        .when(greatest("missing", "extra", "changed") > 0, "different")
        .otherwise(EQUAL)
    )
    return row_diffs.select(
        "row_key", verdict.alias("verdict"), "missing", "extra", "changed"
    )


def compare_cells(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare two sets of deduplicated cells, matching on coordinate and cell type.

    The ``verdict`` is ``equal``, ``changed``, ``missing`` or ``extra``. ``expected_value`` and
    ``found_value`` are null where that side has no cell.
    """
    side_aggs = _side_structs(["expected", "found"], struct("cell_value"))
    verdict = (
        when(col("found").isNull(), "missing")
        .when(col("expected").isNull(), "extra")
        .when(has_same_value("expected", "found"), EQUAL)
        .otherwise("changed")
    )
    paired = (
        union_with_side(expected=expected, found=actual)
        .groupBy(*TYPED_COORDINATE)
        .agg(*side_aggs)
    )
    value_cols = (
        col(f"{side}.cell_value").alias(f"{side}_value")
        for side in ("expected", "found")
    )
    return paired.select(*TYPED_COORDINATE, verdict.alias("verdict"), *value_cols)


def region_checksums(
    source: DataFrame, target: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute each side's current cell count and CRC-32 sum per region, with an ``in_sync`` flag."""
    fields = map(col, ("family", "qualifier", "ts", "cell_value"))
    serialized_cell = concat(F.hex("row_key"), lit("|"), format_cell("|", *fields))
    # Sum as decimal to avoid overflow, however many cells a row or region has.
    checksum = crc32(serialized_cell.cast("binary")).cast("decimal(10,0)")
    row_checksums = (
        get_current_cells(union_with_side(source=source, target=target), scope=["side"])
        .groupBy("row_key", "side")
        .agg(count("*").alias("cells"), F.sum(checksum).alias("checksums"))
    )
    agg_exprs = []
    for index, side in enumerate(_SIDES):
        matches_side = col("side") == index
        digest = sum_or_zero(when(matches_side, col("checksums"))) % _DIGEST_MODULUS
        agg_exprs.append(
            sum_or_zero(when(matches_side, col("cells"))).alias(f"{side}_count")
        )
        agg_exprs.append(digest.cast("long").alias(f"{side}_digest"))
    rows_with_region = RangeLookup(regions.select("region_id", *BOUNDS)).label(
        row_checksums
    )
    return aggregate_with_empty_groups(
        rows_with_region, regions.select("region_id"), *agg_exprs
    ).selectExpr(
        "region_id",
        "source_count",
        "target_count",
        "source_digest",
        "target_digest",
        "source_count = target_count AND source_digest = target_digest AS in_sync",
    )


def merge_latest_cells(source: DataFrame, target: DataFrame) -> DataFrame:
    """Merge two tables, keeping the latest current cell per column and preferring the source on ties.

    ``origin`` names the side of the selected cell. If both sides have a cell and the values differ,
    ``conflict`` is true and ``loser`` holds the discarded cell's timestamp and value.
    """
    source_cell = col("source")
    target_cell = col("target")
    use_source = coalesce(source_cell["ts"] >= target_cell["ts"], target_cell.isNull())
    selected_cell = when(use_source, source_cell).otherwise(target_cell)
    discarded_cell = when(use_source, target_cell).otherwise(source_cell)
    has_conflict = discarded_cell.isNotNull() & ~has_same_value(*_SIDES)
    return align_current_cells(source=source, target=target).select(
        *COLUMN_KEY_FIELDS,
        selected_cell["ts"].alias("ts"),
        lit(PUT).alias("cell_type"),
        selected_cell["cell_value"].alias("cell_value"),
        when(use_source, "source").otherwise("target").alias("origin"),
        has_conflict.alias("conflict"),
        when(has_conflict, discarded_cell).alias("loser"),
    )


def classify_merge_outcomes(cells: DataFrame, is_copied: Column) -> DataFrame:
    """Deduplicate a target table's cells after a copy and label each with its merge ``outcome``.

    ``is_copied`` distinguishes copied cells from pre-existing ones. The outcome is ``inserted``,
    ``updated``, ``unchanged`` or, for a cell that the copy didn't write, ``kept``.
    """
    value = struct("cell_value")
    merged = cells.groupBy(*TYPED_COORDINATE).agg(
        max_by(value, when(is_copied, col("seq"))).alias("new"),
        max_by(value, when(~is_copied, col("seq"))).alias("old"),
    )
    outcome = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .when(has_same_value("old", "new"), "unchanged")
        .otherwise("updated")
    )
    merged_value = coalesce("new", "old")["cell_value"]
    return merged.select(
        *TYPED_COORDINATE, merged_value.alias("cell_value"), outcome.alias("outcome")
    )


def sync_actions(source: DataFrame, target: DataFrame, max_versions: int) -> DataFrame:
    """Compute the minimal writes so the target exposes exactly the source's latest ``max_versions``.

    The ``action`` for a coordinate is ``put``, ``delete``, or ``blocked`` if a delete marker in the
    target would mask the desired cell regardless of what is written.
    """
    hot_spots = HotSpots.of(source.unionByName(target))
    desired = union_with_markers(
        live_cells(source, max_versions, hot=hot_spots), target
    )
    annotated = partition_annotated_puts(
        union_with_side(wanted=desired, present=target), scope=["side"], hot=hot_spots
    )
    put_struct = struct("cell_value", is_hidden().alias("hidden"))
    paired = annotated.aggregate(
        COORDINATE, *_side_structs(["wanted", "present"], put_struct)
    )
    action = (
        when(col("wanted").isNull(), when(~col("present.hidden"), "delete"))
        .when(col("wanted.hidden"), "blocked")
        .when(col("present").isNull() | ~has_same_value("wanted", "present"), "put")
    )
    actions = paired.select(*COORDINATE, action.alias("action"), "wanted.cell_value")
    return actions.where(col("action").isNotNull())


def find_missed_deletes(source: DataFrame, target: DataFrame) -> DataFrame:
    """Find live target cells that a source delete marker would mask, each with the latest such marker.

    If several markers share that timestamp, the one with the broadest scope is reported.
    """
    source = source.drop("cell_value")
    target = target.drop("cell_value")
    hot_spots = HotSpots.of(union_with_markers(target, source))
    annotated = judged_puts(
        union_with_markers(live_cells(target, hot=hot_spots), source), hot=hot_spots
    )
    marker_ts = greatest("family_marker_ts", "column_marker_ts", "version_marker_ts")
    marker_type = (
        when(col("family_marker_ts") == marker_ts, DELETE_FAMILY)
        .when(col("column_marker_ts") == marker_ts, DELETE_COLUMN)
        .otherwise(DELETE)
    )
    return annotated.where(is_hidden()).select(
        *COORDINATE, marker_type.alias("marker_type"), marker_ts.alias("marker_ts")
    )


def false_puts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Find coordinates where the target's last-written Put is empty and the source has only delete markers.

    These spurious Puts come from raw copies that wrote delete markers as Puts.
    """
    source_cells = source.where(has_cell_type(PUT, *MARKER_TYPES)).select(
        *COORDINATE, has_cell_type(PUT).alias("is_put")
    )
    is_empty = (length("cell_value") == 0).alias("is_empty")
    target_puts = target.where(has_cell_type(PUT)).select(*COORDINATE, "seq", is_empty)
    # Each aggregate is null if its side has no cell, so the filter drops those coordinates.
    is_spurious = ~bool_or("is_put") & max_by("is_empty", "seq")
    return (
        source_cells.unionByName(target_puts, allowMissingColumns=True)
        .groupBy(*COORDINATE)
        .agg(is_spurious.alias("is_false"))
        .where("is_false")
        .drop("is_false")
    )


def _side_structs(side_names: Sequence[str], cell_struct: Column) -> list[Column]:
    """Build aggregates that pivot :func:`union_with_side` rows (at most one per side) into struct columns."""
    return [
        first(when(col("side") == index, cell_struct), ignorenulls=True).alias(name)
        for index, name in enumerate(side_names)
    ]
