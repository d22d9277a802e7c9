"""Resolve cell visibility by applying overwrites, delete markers and version limits.

All three are resolved with one shuffle and one sort. Hot rows are distributed across many tasks (see
:class:`~cellferry.operators.skew.Spread`), and the few markers that all those tasks need are
broadcast. The marker lookup reads only the keys of hot rows. It also finds the latest few versions
of each hot column, so the table is then scanned once and older values are never shuffled.
Only a high version limit on a hot column requires another scan of its row and a second shuffle.

Every function passes extra input columns through and none requires ``cell_value``, so callers can
keep values out of the shuffle. ``scope`` names low-cardinality columns that distinguish multiple
tables in one input. Pass ``hot`` to skip hot spot detection when the hot spots are already known.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    expr,
    lag,
    lit,
    row_number,
    when,
)

from cellferry.functions.cells import age, has_cell_type
from cellferry.model import (
    ALL_VERSIONS,
    COLUMN_KEY_FIELDS,
    DELETE,
    DELETE_COLUMN,
    DELETE_FAMILY,
    MARKER_TYPES,
    PUT,
    FAMILY_KEY_FIELDS,
    TYPED_COORDINATE,
)
from cellferry.operators.ordered import Lanes, total
from cellferry.operators.selection import explode_by_conditions, ts_within
from cellferry.operators.skew import HotKeys, HotSpots, Spread
from cellferry.sources.inputs import create_literal_df

_MARKER_TS_FIELDS = ("family_marker_ts", "column_marker_ts", "version_marker_ts")

# Sort order of cell kinds within a coordinate.
_WIDE_MARKER, _VERSION_MARKER, _PUT = range(3)

# Up to this many versions of a hot column are preselected and then processed in a single task.
_MAX_PRESELECTED_VERSIONS = 10


def last_writes(
    cells: DataFrame, order: Sequence[str] = ("seq",), scope: Sequence[str] = ()
) -> DataFrame:
    """Return the last cell by ``order`` per coordinate and type, deduplicating map-side before the shuffle."""
    latest_first = Window.partitionBy(*TYPED_COORDINATE, *scope).orderBy(
        *map(desc, order)
    )
    ranked = cells.withColumn("_place", row_number().over(latest_first))
    return ranked.where("_place = 1").drop("_place")


def standing_cells(
    cells: DataFrame, versions: int = ALL_VERSIONS, *, hot: HotSpots | None = None
) -> DataFrame:
    """Return a raw scan: the last write per coordinate and type, including markers and hidden Puts.

    ``versions`` limits each column to its latest Puts. Other cell types don't count toward the limit.
    """
    hot = hot or HotSpots.of(cells)
    cells = _deduplicate_hot_coordinates(cells, (), hot)
    if versions >= ALL_VERSIONS or not hot.columns:
        return _deduplicate_writes(cells, versions, hot)
    is_hot_put = has_cell_type(PUT) & hot.in_deep_column
    hot_puts = _rank_hot_column_versions(
        _deduplicate_writes(cells.where(is_hot_put), ALL_VERSIONS, hot),
        COLUMN_KEY_FIELDS,
        versions,
    )
    return _deduplicate_writes(cells.where(~is_hot_put), versions, hot).unionByName(
        hot_puts.drop("version_no")
    )


def live_cells(
    cells: DataFrame,
    versions: int = ALL_VERSIONS,
    *,
    scope: Sequence[str] = (),
    hot: HotSpots | None = None,
) -> DataFrame:
    """Return a normal scan: each column's latest ``versions`` Puts that are not overwritten or hidden."""
    if versions >= ALL_VERSIONS:
        return _filter_visible(judged_puts(cells, scope=scope, hot=hot))
    return rank_live_versions(cells, versions, scope=scope, hot=hot).drop("version_no")


def get_current_cells(
    cells: DataFrame, *, scope: Sequence[str] = (), hot: HotSpots | None = None
) -> DataFrame:
    """Return the latest live cell of each column."""
    return live_cells(cells, 1, scope=scope, hot=hot)


def rank_live_versions(
    cells: DataFrame,
    versions: int = ALL_VERSIONS,
    *,
    per: Sequence[str] = (),
    scope: Sequence[str] = (),
    hot: HotSpots | None = None,
    judged: bool = False,
) -> DataFrame:
    """Return :func:`live_cells` with a ``version_no`` that is 1 for a column's latest cell.

    Ranking restarts for each value of the ``per`` columns; markers still apply across those groups.

    Set ``judged`` if :func:`judged_puts` has already annotated the cells, so they are only ranked.
    Hidden cells are then retained with a null ``version_no``.
    """
    if judged:
        return _rank_annotated_versions(
            cells,
            (*FAMILY_KEY_FIELDS, *scope, "qualifier", *per),
            versions,
            hot or HotSpots.of(cells),
        )
    spreads = partition_ranked_versions(cells, versions, per=per, scope=scope, hot=hot)
    return reduce(DataFrame.unionByName, (spread.result() for spread in spreads))


def judged_puts(
    cells: DataFrame, *, scope: Sequence[str] = (), hot: HotSpots | None = None
) -> DataFrame:
    """Return the deduplicated Puts, annotated with the delete markers that hide them.

    ``family_marker_ts``, ``column_marker_ts`` and ``version_marker_ts`` hold the maximum ts of a
    DeleteFamily, DeleteColumn and Delete that hides the Put, or null. See also :func:`is_hidden`.
    """
    return partition_annotated_puts(cells, scope=scope, hot=hot).result()


@dataclass(frozen=True)
class Scan:
    """A read of each column's latest ``versions`` Puts before ``end_ts``, including hidden ones if ``raw``.

    The ``selects`` predicate is applied after the version limit.
    """

    selects: Column
    end_ts: int | None
    versions: int
    raw: bool


def get_puts_by_scan(
    cells: DataFrame, scans: Mapping[int, Scan], scan_id_col: str, hot: HotSpots
) -> DataFrame:
    """Return each deduplicated Put once per matching scan, with the scan's ID in ``scan_id_col``.

    Overwrites and delete markers don't depend on the scan, so the cells are shuffled and annotated once.
    """
    prepared = _preaggregate_hot_keys(cells, (), hot)

    def apply_scans(df: DataFrame, selected_scans: Mapping[int, Scan]) -> DataFrame:
        return _assign_to_scans(
            _annotate_with_markers(df, cells.columns, (), hot),
            selected_scans,
            scan_id_col,
        ).select(*cells.columns, scan_id_col)

    limited_scans = {
        scan_id: scan for scan_id, scan in scans.items() if scan.versions < ALL_VERSIONS
    }
    if not (hot.columns and limited_scans):
        return apply_scans(prepared, scans)
    # Each partition of a hot column yields its own latest versions, which are then ranked together.
    hot_cells = prepared.where(hot.in_deep_column)
    max_versions = max(scan.versions for scan in limited_scans.values())
    limit = coalesce(
        *(
            when(col(scan_id_col) == scan_id, scan.versions)
            for scan_id, scan in limited_scans.items()
        )
    )
    latest = _rank_hot_column_versions(
        apply_scans(hot_cells, limited_scans),
        (*COLUMN_KEY_FIELDS, scan_id_col),
        max_versions,
    ).where(col("version_no") <= limit)
    puts = apply_scans(prepared.where(~hot.in_deep_column), scans).unionByName(
        latest.drop("version_no")
    )
    unlimited_scans = {
        scan_id: scan for scan_id, scan in scans.items() if scan_id not in limited_scans
    }
    return (
        puts.unionByName(apply_scans(hot_cells, unlimited_scans))
        if unlimited_scans
        else puts
    )


def is_hidden() -> Column:
    """Return whether any delete marker hides a row of :func:`judged_puts`."""
    return coalesce(*_MARKER_TS_FIELDS).isNotNull()


def union_with_markers(puts: DataFrame, other: DataFrame) -> DataFrame:
    """Union ``puts`` with another table's delete markers, to check which Puts they would hide."""
    markers = other.where(has_cell_type(*MARKER_TYPES)).select("seq", *TYPED_COORDINATE)
    # A literal cell type lets Spark skip computing the Puts when filtering for markers.
    return puts.withColumn("cell_type", lit(PUT)).unionByName(
        markers, allowMissingColumns=True
    )


def select_puts_and_markers(cells: DataFrame) -> DataFrame:
    """Select the cells that affect visibility, setting the qualifier of family markers to null.

    That qualifier is unused, and a null sorts the marker before its family's columns.
    """
    qualifier = expr(f"IF(cell_type = '{DELETE_FAMILY}', NULL, qualifier)")
    return cells.where(has_cell_type(PUT, *MARKER_TYPES)).withColumn(
        "qualifier", qualifier
    )


def partition_annotated_puts(
    cells: DataFrame, *, scope: Sequence[str] = (), hot: HotSpots | None = None
) -> Spread:
    """Return :func:`judged_puts` with its partitioning, which co-locates each coordinate across scopes."""
    hot = hot or HotSpots.of(cells)
    return _annotate_with_markers(
        _preaggregate_hot_keys(cells, scope, hot), cells.columns, scope, hot
    )


def partition_ranked_versions(
    cells: DataFrame,
    versions: int,
    *,
    per: Sequence[str] = (),
    scope: Sequence[str] = (),
    hot: HotSpots | None = None,
) -> list[Spread]:
    """Return :func:`rank_live_versions` as spreads: regular columns, then any still too large for one task."""
    hot = hot or HotSpots.of(cells)
    if hot.columns and not per and versions <= _MAX_PRESELECTED_VERSIONS:
        prepared, hot = _preaggregate_hot_keys(cells, scope, hot, versions), replace(
            hot, columns=HotKeys(COLUMN_KEY_FIELDS)
        )
    else:
        prepared = _preaggregate_hot_keys(cells, scope, hot)

    def get_live_puts(df: DataFrame) -> Spread:
        return _annotate_with_markers(df, cells.columns, scope, hot).then(
            _filter_visible
        )

    regular_puts = get_live_puts(
        prepared.where(~hot.in_deep_column) if hot.columns else prepared
    )
    column_window = regular_puts.window("family", *scope, "qualifier", *per)
    spreads = [
        regular_puts.then(lambda puts: _rank_versions(puts, column_window, versions))
    ]
    if hot.columns:
        hot_puts = get_live_puts(prepared.where(hot.in_deep_column)).result()
        spreads.append(
            Spread(
                _rank_hot_column_versions(
                    hot_puts, (*COLUMN_KEY_FIELDS, *scope, *per), versions
                )
            )
        )
    return spreads


def partition_candidate_puts(
    cells: DataFrame, scope: Sequence[str], hot: HotSpots
) -> Spread:
    """Co-locate each Put that may be current with its markers and with its column across all scopes.

    Family markers have a null qualifier. Markers broadcast for hot rows have already been applied.
    """
    prepared = _preaggregate_hot_keys(cells, scope, hot, 1 if hot.columns else None)
    if hot.families:
        prepared = prepared.where(
            "(greatest(_shared_family_ts, _shared_column_ts) >= ts) IS NOT TRUE"
        )
    return Spread.of(
        prepared.select(*cells.columns),
        replace(hot, columns=HotKeys(COLUMN_KEY_FIELDS)),
    )


def _deduplicate_writes(cells: DataFrame, versions: int, hot: HotSpots) -> DataFrame:
    def filter_by_window(spread: Spread, windowed_condition: Column) -> Spread:
        return spread.then(
            lambda df: df.withColumn("_keep", windowed_condition).where("_keep")
        )

    spread = Spread.of(cells, hot)
    latest_first = spread.window("family", "qualifier", "cell_type").orderBy(
        desc("ts"), desc("seq")
    )
    spread = filter_by_window(spread, ~equal_null(lag("ts").over(latest_first), "ts"))
    if versions < ALL_VERSIONS:
        spread = filter_by_window(
            spread, ~has_cell_type(PUT) | (row_number().over(latest_first) <= versions)
        )
    return spread.result().drop("_keep")


def _deduplicate_hot_coordinates(
    cells: DataFrame, scope: Sequence[str], hot: HotSpots
) -> DataFrame:
    """Deduplicate hot coordinates up front, because a coordinate can't be split across tasks."""
    if not hot.coordinates:
        return cells
    is_hot = hot.coordinates.matches
    return cells.where(~is_hot).unionByName(
        last_writes(cells.where(is_hot), scope=scope)
    )


def _preaggregate_hot_keys(
    cells: DataFrame, scope: Sequence[str], hot: HotSpots, versions: int | None = None
) -> DataFrame:
    """Replace the markers of hot families and columns with their latest ts, joined onto each of their cells.

    If ``versions`` is set, each hot column keeps only the Puts of that many coordinates.
    """
    cells = select_puts_and_markers(cells)
    if not hot.families:
        return cells
    is_wide_marker = has_cell_type(DELETE_FAMILY) | has_cell_type(DELETE_COLUMN) & (
        hot.columns.share_count > 1
    )
    is_broadcast_marker = is_wide_marker & hot.families.matches
    key_cols = (*COLUMN_KEY_FIELDS, *scope)
    if versions is None:
        latest = (
            cells.where(is_broadcast_marker)
            .groupBy(*key_cols)
            .agg(F.max("ts").alias("ts"))
        )
    else:
        candidates = cells.where(hot.families.matches).where(
            is_wide_marker | hot.in_deep_column
        )
        latest = _get_latest_markers_and_versions(
            candidates, key_cols, is_wide_marker, versions
        )
    # One row per scope and hot family or column, so the number of hot keys bounds both broadcasts.
    latest = create_literal_df(cells.sparkSession, latest.collect(), latest.schema)
    family_lookup = latest.where("qualifier IS NULL").selectExpr(
        *FAMILY_KEY_FIELDS, *scope, "ts AS _shared_family_ts"
    )
    column_lookup = latest.withColumnRenamed("ts", "_shared_column_ts")
    prepared = (
        _deduplicate_hot_coordinates(cells.where(~is_broadcast_marker), scope, hot)
        .join(broadcast(family_lookup), [*FAMILY_KEY_FIELDS, *scope], "left")
        .join(broadcast(column_lookup), list(key_cols), "left")
    )
    if versions is None:
        return prepared
    return prepared.where(
        ~hot.in_deep_column | array_contains("_picked", col("ts"))
    ).drop("_picked")


def _get_latest_markers_and_versions(
    cells: DataFrame, key_cols: Sequence[str], is_wide_marker: Column, versions: int
) -> DataFrame:
    """Return each column's latest family or column marker ``ts`` and its ``_picked`` Put timestamps.

    The selected Puts are the latest that no Delete hides. A family or column marker that hides one of
    them also hides all older ones, so no other version can replace it.
    """
    undeleted = (
        cells.groupBy(*key_cols, is_wide_marker.alias("_is_marker"), "ts")
        .agg(bool_or(has_cell_type(DELETE)).alias("_is_deleted"))
        .where("NOT _is_deleted")
    )
    latest = _rank_versions(
        undeleted, Window.partitionBy(*key_cols, "_is_marker"), max(versions, 1)
    )
    return latest.groupBy(*key_cols).agg(
        expr("max(IF(_is_marker, ts, NULL)) AS ts"),
        expr("collect_list(IF(_is_marker, NULL, ts)) AS _picked"),
    )


def _annotate_with_markers(
    prepared: DataFrame, output_cols: Sequence[str], scope: Sequence[str], hot: HotSpots
) -> Spread:
    """Deduplicate Puts and add marker timestamps, sorting each family so markers precede the Puts they hide."""
    spread = Spread.of(prepared, hot)
    family_window = spread.window("family", *scope).orderBy(
        "qualifier", desc("ts"), "_kind", desc("seq")
    )
    running_window = family_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    kind = (
        when(has_cell_type(PUT), _PUT)
        .when(has_cell_type(DELETE), _VERSION_MARKER)
        .otherwise(_WIDE_MARKER)
    )
    # Qualifiers sort ascending, so the running max is this column's latest marker, if it has one.
    window_cols = {
        "_family_ts": expr(f"max(IF(cell_type = '{DELETE_FAMILY}', ts, NULL))").over(
            running_window
        ),
        "_column": expr(
            f"max(IF(cell_type = '{DELETE_COLUMN}', (qualifier, ts), NULL))"
        ).over(running_window),
        "_last_qualifier": lag("qualifier").over(family_window),
        "_last_ts": lag("ts").over(family_window),
        "_last_kind": lag("_kind").over(family_window),
    }
    # The previous cell at the same coordinate determines whether a Put is overwritten or deleted.
    previous_kind = (
        "IF(_last_ts = ts AND _last_qualifier = qualifier, _last_kind, NULL)"
    )
    family_ts, column_ts = (
        "_family_ts",
        "IF(_column.qualifier = qualifier, _column.ts, NULL)",
    )
    if hot.families:
        family_ts = f"coalesce(_shared_family_ts, {family_ts})"
        column_ts = f"coalesce(_shared_column_ts, {column_ts})"
    return spread.then(
        lambda cells: cells.withColumn("_kind", kind)
        .withColumns(window_cols)
        .where(f"_kind = {_PUT} AND {previous_kind} IS DISTINCT FROM {_PUT}")
        .selectExpr(
            *(f"`{name}`" for name in dict.fromkeys([*output_cols, *spread.cluster])),
            f"IF({family_ts} >= ts, {family_ts}, NULL) AS family_marker_ts",
            f"IF({column_ts} >= ts, {column_ts}, NULL) AS column_marker_ts",
            f"IF({previous_kind} = {_VERSION_MARKER}, ts, NULL) AS version_marker_ts",
        )
    )


def _assign_to_scans(
    judged: Spread, scans: Mapping[int, Scan], scan_id_col: str
) -> DataFrame:
    """Assign annotated Puts to matching scans. Scans that see the same versions share a running count."""
    column_window = judged.window("family", "qualifier").orderBy(desc("ts"))
    running_window = column_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    count_col_names = {}
    version_counts = {}
    conditions = {}
    for scan_id, scan in scans.items():
        is_visible = ts_within(None, scan.end_ts) & (lit(scan.raw) | col("_is_live"))
        conditions[scan_id] = is_visible & scan.selects
        if scan.versions < ALL_VERSIONS:
            count_col = count_col_names.setdefault(
                (scan.end_ts, scan.raw), f"_version_no_{scan_id}"
            )
            version_counts[count_col] = count(when(is_visible, 1)).over(running_window)
            conditions[scan_id] = (col(count_col) <= scan.versions) & conditions[
                scan_id
            ]
    puts = judged.cells.withColumn("_is_live", ~is_hidden()).drop(*_MARKER_TS_FIELDS)
    return explode_by_conditions(
        puts.withColumns(version_counts), conditions, scan_id_col
    )


def _filter_visible(judged: DataFrame) -> DataFrame:
    return judged.where(~is_hidden()).drop(*_MARKER_TS_FIELDS)


def _rank_versions(
    puts: DataFrame, column_window: WindowSpec, versions: int
) -> DataFrame:
    ranked = puts.withColumn(
        "version_no", row_number().over(column_window.orderBy(desc("ts")))
    )
    return ranked.where(f"version_no <= {versions}")


def _rank_annotated_versions(
    puts: DataFrame, key_cols: Sequence[str], versions: int, hot: HotSpots
) -> DataFrame:
    """Rank live Puts, reusing the annotation sort order. Only cells split across tasks are reshuffled."""
    latest_first = Window.partitionBy(*key_cols).orderBy(desc("ts"))
    running_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_live = ~is_hidden()
    ranked = (
        (puts.where(~hot.in_deep_column) if hot.columns else puts)
        .withColumn(
            "version_no",
            when(is_live, count_if(is_live).over(running_window).cast("int")),
        )
        .where(f"version_no IS NULL OR version_no <= {versions}")
    )
    if not hot.columns:
        return ranked
    hot_puts = puts.where(hot.in_deep_column)
    ranked = ranked.unionByName(
        _rank_hot_column_versions(hot_puts.where(is_live), key_cols, versions)
    )
    return ranked.unionByName(hot_puts.where(is_hidden()), allowMissingColumns=True)


def _rank_hot_column_versions(
    puts: DataFrame, key_cols: Sequence[str], versions: int
) -> DataFrame:
    """Rank hot column versions. Up to its window group limit threshold, Spark prunes before the shuffle."""
    if versions <= int(
        puts.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return _rank_versions(puts, Window.partitionBy(*key_cols), versions)
    running_counts = Lanes.cut(
        puts.withColumn("_age", age()), ["_age"], key_cols
    ).before(_newer=total(lit(1)))
    ranked = running_counts.result().withColumn(
        "version_no", expr(f"int(least(_newer + 1, {ALL_VERSIONS}))")
    )
    return ranked.where(f"version_no <= {versions}").drop("_age", "_newer")
