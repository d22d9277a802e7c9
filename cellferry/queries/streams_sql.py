"""DuckDB reference SQL for the results of :mod:`cellferry.queries.streams` once all input is processed."""

from cellferry.queries import scans_sql
from cellferry.queries.move_sql import (
    CELL,
    COORDINATE,
    EDITS,
    MOVED_FAMILY_FILTER,
    PUT,
    SOURCE,
    TARGET,
    current,
    floor_div,
    holds,
    upsert_cells,
    puts,
    regions,
    salted,
    select_and_rename_families,
    deduplicate_writes,
    where,
)

STREAM_COPY = f"SELECT seq, {CELL} FROM {salted(select_and_rename_families(EDITS), 2)}"

STREAM_CATCH_UP = f"""
SELECT {PUT}, if(is_newer, 'log', 'snapshot') AS origin FROM {current(upsert_cells(SOURCE, EDITS))}
"""

STREAM_LATEST_VERSIONS = scans_sql.LATEST_VERSIONS

STREAM_COPY_PROGRESS = f"""
SELECT {floor_div("logged_ms", 3_600_000)} * 3600000 AS hour_ms, coalesce(host, 'unknown') AS host,
    count(*) AS edits, count(DISTINCT row_hex) AS put_rows, sum(size)::BIGINT AS bytes,
    max(shipped_ms - logged_ms) AS max_lag_ms,
    count(*) FILTER (shipped_ms - logged_ms > 60000) AS slow,
    count(*) FILTER (shipped_ms IS NULL) AS unshipped
FROM {EDITS} GROUP BY 1, 2
"""

STREAM_HOT_REGIONS = f"""
SELECT (slide - back) * 900000 AS window_ms, region_id, count(*) AS edits,
    (sum(count(*)) OVER (PARTITION BY window_ms))::BIGINT AS window_edits
FROM (
    SELECT region_id, {floor_div("logged_ms", 900_000)} AS slide, unnest(range(4)) AS back
    FROM {EDITS} JOIN {regions("target_cells")} r ON {holds("r")}
)
GROUP BY window_ms, region_id
QUALIFY 10 * edits > window_edits
"""

STREAM_VERIFY = f"""
SELECT {COORDINATE}, CASE
    WHEN t.seq IS NULL THEN 'only_source'
    WHEN s.seq IS NULL THEN 'only_target'
    WHEN s.value_hex IS DISTINCT FROM t.value_hex THEN 'different' END AS verdict
FROM {puts(deduplicate_writes(where(SOURCE, MOVED_FAMILY_FILTER)))} s
FULL JOIN {puts(deduplicate_writes(where(TARGET, MOVED_FAMILY_FILTER)))} t USING ({COORDINATE})
WHERE verdict IS NOT NULL
"""
