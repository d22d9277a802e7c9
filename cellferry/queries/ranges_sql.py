"""DuckDB reference SQL for the queries in :mod:`cellferry.queries.ranges`.

Queries that need arithmetic on long keys, or recursion, have no reference SQL.
"""

from cellferry.queries.move_sql import (
    SOURCE,
    VOLUME_AGGREGATES,
    current,
    holds,
    live,
    ranges,
    regions,
    deduplicate_writes,
    range_stop,
)

KEY_RANGES = f"""
SELECT region_id, table_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY start_hex, region_id) - 1)::INT AS task_no,
    start_hex, stop_hex, host
FROM (
    SELECT * REPLACE (
        greatest(start_hex, hex('acct:2')) AS start_hex, least({range_stop("r")}, hex('tag:m')) AS stop_hex
    )
    FROM {ranges("table_regions")} r
)
WHERE start_hex < stop_hex
"""

BALANCED_SPLIT_POINTS = f"""
WITH weights AS (
    SELECT row_hex, sum(size) AS weight FROM {live(SOURCE)} GROUP BY row_hex
), numbered AS (
    SELECT *, 64 * (sum(weight) OVER (ORDER BY row_hex) - weight) // sum(weight) OVER () AS no
    FROM weights
)
SELECT no::INT AS range_no, if(no = 0, '', min(row_hex)) AS start_hex,
    lead(min(row_hex), 1, '') OVER (ORDER BY no) AS stop_hex,
    count(*) AS row_keys, sum(weight)::BIGINT AS bytes
FROM numbered GROUP BY no
"""

TIME_WINDOW_PLAN = f"""
WITH numbered AS (
    SELECT *,
        24 * (sum(size) OVER (ORDER BY ts) - sum(size) OVER (PARTITION BY ts)) // sum(size) OVER () AS no
    FROM {deduplicate_writes(SOURCE)}
)
SELECT no::INT AS window_no, min(ts) AS start_ts, lead(min(ts)) OVER (ORDER BY no) AS end_ts,
    count(*) AS cells, count(DISTINCT row_hex) AS row_keys, sum(size)::BIGINT AS bytes
FROM numbered GROUP BY no
"""

RANGE_REQUEST_UNION = f"""
WITH asked AS (
    SELECT start_hex, {range_stop("r")} AS reach FROM {ranges("range_requests")} r WHERE start_hex < reach
), openers AS (
    SELECT DISTINCT start_hex FROM asked a
    ANTI JOIN asked b ON b.start_hex < a.start_hex AND b.reach >= a.start_hex
)
SELECT o.start_hex, replace(max(reach), 'G', '') AS stop_hex, count(*) AS requests
FROM asked a ASOF JOIN openers o ON a.start_hex >= o.start_hex
GROUP BY o.start_hex
"""

RANGE_REQUEST_SIZES = f"""
SELECT request_id, {VOLUME_AGGREGATES}
FROM {ranges("range_requests")} r LEFT JOIN {current(SOURCE)} ON {holds("r")}
GROUP BY request_id
"""

_CELLS_WITH_HOSTS = f"""(SELECT c.*, s.region_id, coalesce(s.host, 'unknown') AS source_host,
        coalesce(t.host, 'unknown') AS target_host
    FROM {current(SOURCE)} c
    JOIN {regions("source_cells")} s ON {holds("s")}
    JOIN {regions("target_cells")} t ON {holds("t")})"""

SERVER_TRANSFER_MATRIX = f"SELECT source_host, target_host, {VOLUME_AGGREGATES} FROM {_CELLS_WITH_HOSTS} GROUP BY ALL"

TARGET_BATCHES = f"""
SELECT region_id, (row_no // 10001)::INT AS batch_no, target_host,
    count(DISTINCT row_hex) AS put_rows, count(*) AS cells,
    min(row_hex) AS first_hex, max(row_hex) AS last_hex
FROM (SELECT *, dense_rank() OVER (PARTITION BY region_id ORDER BY row_hex) - 1 AS row_no FROM {_CELLS_WITH_HOSTS})
GROUP BY ALL
"""
