"""DuckDB reference SQL for the queries in :mod:`cellferry.queries.scans`."""

from cellferry.queries.move_sql import (
    CELL,
    COLUMN,
    MOVED_FAMILY_FILTER,
    PUT,
    RENAMED_FAMILY,
    SOURCE,
    live,
    deduplicate_writes,
)

CELL_SCAN = f"SELECT seq, {CELL} FROM {SOURCE}"

TIME_RANGE = f"{CELL_SCAN} WHERE ts >= 1264982400000 AND ts < 1265587200000"

ROW_RANGE = f"{CELL_SCAN} WHERE row_hex >= hex('acct:2') AND row_hex < hex('tag:')"

FAMILY_SELECT = f"{CELL_SCAN} WHERE {MOVED_FAMILY_FILTER}"

FAMILY_RENAME = f"SELECT * REPLACE ({RENAMED_FAMILY} AS family) FROM ({CELL_SCAN})"

LIVE_CELLS = f"SELECT {PUT} FROM {live(SOURCE)}"

ALL_CELLS = f"SELECT {CELL} FROM {deduplicate_writes(SOURCE)}"

LATEST_VERSIONS = f"""
SELECT {PUT}, (row_number() OVER (PARTITION BY {COLUMN} ORDER BY ts DESC))::INT AS version_no
FROM {live(SOURCE)}
QUALIFY version_no <= 3
"""
