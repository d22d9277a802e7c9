"""DuckDB SQL equivalents of the queries in :mod:`cellferry.queries.history`."""

from cellferry.queries.move_sql import (
    COLUMN,
    COORDINATE,
    EDITS,
    MARKER_HIDES_PUT,
    IS_MARKER,
    PUT,
    SOURCE,
    current,
    floor_div,
    hidden_by,
    puts,
    deduplicate_writes,
    where,
)

_OLD_STATE = current(where(SOURCE, "ts < 1264982400000"))
_NEW_STATE = current(where(SOURCE, "ts < 1265587200000"))

SNAPSHOT_AS_OF = (
    f"SELECT {PUT}, {hidden_by(SOURCE)} AS deleted_since FROM {_OLD_STATE} p"
)

CHANGES_BETWEEN = f"""
SELECT {COLUMN},
    CASE WHEN o.ts IS NULL THEN 'insert' WHEN n.ts IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    o.ts AS old_ts, o.value_hex AS old_hex, n.ts AS new_ts, n.value_hex AS new_hex
FROM {_OLD_STATE} o FULL JOIN {_NEW_STATE} n USING ({COLUMN})
WHERE o.ts IS NULL OR n.ts IS NULL OR o.value_hex IS DISTINCT FROM n.value_hex
"""

VERSION_INTERVALS = f"""
WITH taken AS (
    SELECT *, lead(ts) OVER (PARTITION BY {COLUMN} ORDER BY ts) AS next_put
    FROM {puts(deduplicate_writes(SOURCE))} ANTI JOIN {where(SOURCE, "cell_type = 'Delete'")} USING ({COORDINATE})
), ended AS (
    SELECT *, (SELECT min(m.ts) FROM {where(SOURCE, IS_MARKER)} m WHERE {MARKER_HIDES_PUT}) AS next_marker
    FROM taken p
)
SELECT {PUT}, least(next_put, next_marker) AS valid_to,
    CASE valid_to WHEN next_marker THEN 'delete' WHEN next_put THEN 'put' END AS ended_by
FROM ended WHERE valid_to IS DISTINCT FROM ts
"""

MASKED_LATE_PUTS = f"""
SELECT {PUT}, marker_seq FROM (
    SELECT *, (SELECT max(m.seq) FROM {where(SOURCE, IS_MARKER)} m WHERE {MARKER_HIDES_PUT}) AS marker_seq
    FROM {puts(deduplicate_writes(SOURCE))} p
)
WHERE seq > marker_seq
"""

WINDOW_MISSES = f"""
SELECT {floor_div("ts", 3_600_000)} AS hour_no, count(*) AS missed,
    count(DISTINCT row_hex) AS row_keys, max(logged_ms) AS last_logged_ms
FROM {EDITS}
WHERE logged_ms >= (hour_no::HUGEINT + 1) * 3600000 + 600000
GROUP BY hour_no
"""
