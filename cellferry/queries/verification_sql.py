"""DuckDB SQL equivalents of the queries in :mod:`cellferry.queries.verification`."""

from cellferry.queries.move_sql import (
    COLUMN,
    COORDINATE,
    MARKER_HIDES_PUT,
    IS_MARKER,
    MOVED_FAMILY_FILTER,
    SOURCE,
    TARGET,
    EXPECTED_CELLS,
    crc32,
    current,
    hidden_by,
    holds,
    live,
    upsert_cells,
    puts,
    regions,
    deduplicate_writes,
    where,
)

_MOVED_SOURCE = current(where(SOURCE, MOVED_FAMILY_FILTER))
_MOVED_TARGET = current(where(TARGET, MOVED_FAMILY_FILTER))


def _row_verdicts_sql(target: str) -> str:
    return f"""
SELECT row_hex, CASE
        WHEN in_target = 0 THEN 'only_source'
        WHEN in_source = 0 THEN 'only_target'
        WHEN missing + extra + changed = 0 THEN 'equal'
        ELSE 'different' END AS verdict,
    missing, extra, changed
FROM (
    SELECT row_hex, count(s.ts) AS in_source, count(t.ts) AS in_target,
        count(*) FILTER (t.ts IS NULL) AS missing,
        count(*) FILTER (s.ts IS NULL) AS extra,
        count(*) FILTER (s.ts <> t.ts OR s.ts = t.ts AND s.value_hex IS DISTINCT FROM t.value_hex)
            AS changed
    FROM {_MOVED_SOURCE} s FULL JOIN {target} t USING ({COLUMN})
    GROUP BY ALL
)
"""


VERIFY_COPY = _row_verdicts_sql(_MOVED_TARGET)

RECOPY_DIFFERENCES = f"""
WITH unequal AS MATERIALIZED (SELECT row_hex, verdict FROM ({VERIFY_COPY}) WHERE verdict <> 'equal'),
copied AS MATERIALIZED (SELECT * FROM {deduplicate_writes(where(SOURCE, MOVED_FAMILY_FILTER))} SEMI JOIN unequal USING (row_hex)),
mended AS MATERIALIZED {upsert_cells(where(TARGET, MOVED_FAMILY_FILTER), "copied")}
SELECT row_hex, unequal.verdict AS verdict_before,
    (SELECT count(*) FROM copied WHERE copied.row_hex = unequal.row_hex) AS copied_cells,
    coalesce(again.verdict, 'equal') AS verdict_after,
    coalesce(missing, 0) AS missing, coalesce(extra, 0) AS extra, coalesce(changed, 0) AS changed
FROM unequal LEFT JOIN ({_row_verdicts_sql(current("mended"))}) again USING (row_hex)
"""

RANGE_CHECKSUMS = f"""
WITH texts AS (
    SELECT is_source, row_hex,
        hex(concat_ws('|', row_hex, family, qualifier_hex, ts, coalesce(value_hex, '-'))) AS text_hex
    FROM (SELECT true AS is_source, * FROM {_MOVED_SOURCE} UNION ALL SELECT false, * FROM {_MOVED_TARGET})
), checksums AS (
    SELECT is_source, row_hex, {crc32("text_hex")} AS checksum FROM texts
)
SELECT region_id,
    count(*) FILTER (is_source) AS source_count,
    count(*) FILTER (NOT is_source) AS target_count,
    (coalesce(sum(checksum) FILTER (is_source), 0) % 4294967296)::BIGINT AS source_digest,
    (coalesce(sum(checksum) FILTER (NOT is_source), 0) % 4294967296)::BIGINT AS target_digest,
    source_count = target_count AND source_digest = target_digest AS in_sync
FROM {regions("source_cells")} r LEFT JOIN checksums ON {holds("r")}
GROUP BY region_id
"""

SYNC_TARGET = f"""
SELECT {COORDINATE}, CASE
        WHEN w.seq IS NULL THEN 'delete'
        WHEN w.blocked THEN 'blocked'
        WHEN t.seq IS NULL OR w.value_hex IS DISTINCT FROM t.value_hex THEN 'put' END AS action,
    w.value_hex
FROM (SELECT *, {hidden_by(TARGET)} AS blocked FROM {EXPECTED_CELLS} p) w
FULL JOIN {live(where(TARGET, MOVED_FAMILY_FILTER))} t USING ({COORDINATE})
WHERE action IS NOT NULL
"""

MISSED_DELETES = f"""
SELECT p.row_hex, p.family, p.qualifier_hex, p.ts, m.cell_type AS marker_type, m.ts AS marker_ts
FROM {live(TARGET)} p JOIN {where(SOURCE, IS_MARKER)} m ON {MARKER_HIDES_PUT}
QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY m.ts DESC, m.cell_type DESC) = 1
"""

MARKER_PUT_REPAIR = f"""
WITH target AS {deduplicate_writes(TARGET)},
markers AS {where(SOURCE, IS_MARKER)},
false_puts AS (
    SELECT * FROM target
    SEMI JOIN markers USING ({COORDINATE})
    ANTI JOIN {puts(SOURCE)} USING ({COORDINATE})
    WHERE cell_type = 'Put' AND value_hex = ''
), repaired AS (
    SELECT * FROM target ANTI JOIN false_puts USING (seq)
    UNION ALL
    SELECT * FROM markers SEMI JOIN false_puts USING ({COORDINATE})
)
SELECT {COORDINATE}, if(seq IN (SELECT seq FROM false_puts), 'false_put', 'hidden') AS reason
FROM {live("target")} ANTI JOIN {live("repaired")} USING ({COORDINATE})
"""
