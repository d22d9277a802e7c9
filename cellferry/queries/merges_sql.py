"""DuckDB SQL equivalents of the queries in :mod:`cellferry.queries.merges`."""

from cellferry.queries.move_sql import (
    CELL,
    COLUMN,
    COORDINATE,
    EDITS,
    MOVED_FAMILY_FILTER,
    PUT,
    RENAMED_FAMILY,
    SOURCE,
    TARGET,
    EXPECTED_CELLS,
    current,
    hidden_by,
    holds,
    live,
    limit_versions,
    upsert_cells,
    ranges,
    select_and_rename_families,
    deduplicate_writes,
    scan_table,
    where,
)

CELL_APPEND = f"""
SELECT seq, {CELL} FROM {SOURCE} UNION ALL SELECT seq, {CELL} FROM {scan_table("edit_log")}
"""

CELL_UPSERT = f"SELECT {CELL} FROM {upsert_cells(TARGET, EDITS)}"

_WINDOW_CELLS = where(live(SOURCE), "ts >= 1265875194289 AND ts < 1265878794289")

COPY_WINDOW = (
    f"SELECT {PUT} FROM {select_and_rename_families(limit_versions(_WINDOW_CELLS))}"
)

COPY_UPSERT = f"""
SELECT {COORDINATE}, cell_type, if(s.seq IS NULL, t.value_hex, s.value_hex) AS value_hex, CASE
    WHEN s.seq IS NULL THEN 'kept'
    WHEN t.seq IS NULL THEN 'inserted'
    WHEN s.value_hex IS DISTINCT FROM t.value_hex THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM {EXPECTED_CELLS} s FULL JOIN {deduplicate_writes(TARGET)} t USING ({COORDINATE}, cell_type)
"""

COPY_CATCH_UP = f"""
SELECT {PUT}, if(is_newer, 'source', 'target') AS origin
FROM {current(upsert_cells(TARGET, where(SOURCE, f"{MOVED_FAMILY_FILTER} AND ts >= 1265587200000")))}
"""

_FINISHED = where(ranges("stopped_tasks"), "status = 'SUCCEEDED'")
_UNFINISHED = (
    f"(SELECT * FROM {EXPECTED_CELLS} ANTI JOIN {_FINISHED} r ON {holds('r')})"
)

COPY_RESUME = (
    f"SELECT {CELL}, is_newer AS copied FROM {upsert_cells(TARGET, _UNFINISHED)}"
)

_MIGRATION_FILTER = f"{MOVED_FAMILY_FILTER} OR family = 'old'"
_MIGRATED = deduplicate_writes(
    f"""(SELECT {CELL}, seq, 'target' AS origin FROM {TARGET}
    UNION ALL SELECT * REPLACE ({RENAMED_FAMILY} AS family) FROM (
        SELECT {CELL}, seq, 'source' FROM {where(SOURCE, _MIGRATION_FILTER)}
        UNION ALL SELECT {CELL}, seq, 'log' FROM {where(EDITS, _MIGRATION_FILTER)}))""",
    "origin, seq DESC",
)

MIGRATE_TABLE = f"""
WITH migrated AS MATERIALIZED {_MIGRATED}
SELECT {CELL}, origin, cell_type = 'Put' AND NOT {hidden_by("migrated")} AS live FROM migrated p
"""

MERGE_TABLES = f"""
SELECT {COLUMN}, greatest(s.ts, t.ts) AS ts,
    if(t.ts IS NULL OR s.ts >= t.ts, s.value_hex, t.value_hex) AS value_hex,
    if(t.ts IS NULL OR s.ts >= t.ts, 'source', 'target') AS origin,
    s.ts IS NOT NULL AND t.ts IS NOT NULL AND s.value_hex IS DISTINCT FROM t.value_hex AS conflict
FROM {current(SOURCE)} s FULL JOIN {current(TARGET)} t USING ({COLUMN})
"""
