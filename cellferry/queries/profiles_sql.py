"""DuckDB reference SQL for the queries in :mod:`cellferry.queries.profiles`."""

from cellferry.queries.move_sql import (
    COLUMN,
    SOURCE,
    TARGET,
    VOLUME_AGGREGATES,
    current,
    hidden_by,
    live,
    deduplicate_writes,
    where,
)

PUT_COUNT = f"""
SELECT 'family' AS count_scope, family, {VOLUME_AGGREGATES} FROM {current(SOURCE)} GROUP BY family
UNION ALL
SELECT 'total', '', {VOLUME_AGGREGATES} FROM {current(SOURCE)}
"""

TABLE_PROFILE = f"""
SELECT table_name, family, cell_type, count(*) AS stored_cells, count(DISTINCT seq) AS writes,
    count(DISTINCT row_hex) AS row_keys, count(*) - count(value_hex) AS null_values,
    sum(size)::BIGINT AS bytes, max(length(value_hex)) // 2 AS max_value_bytes,
    min(ts) AS min_ts, max(ts) AS max_ts
FROM (
    SELECT 'source_cells' AS table_name, * FROM {SOURCE}
    UNION ALL
    SELECT 'target_cells', * FROM {TARGET}
)
GROUP BY table_name, family, cell_type
"""

QUALIFIER_CENSUS = f"""
SELECT family, qualifier_hex, count(DISTINCT row_hex) AS row_keys, count(*) AS cells,
    max(versions) AS max_versions, min(bytes) AS min_value_bytes, max(bytes) AS max_value_bytes
FROM (
    SELECT *, count(*) OVER (PARTITION BY {COLUMN}) AS versions,
        coalesce(length(value_hex) // 2, 0) AS bytes
    FROM {live(SOURCE)}
)
GROUP BY family, qualifier_hex
"""

WIDEST_ROWS = f"""
SELECT row_hex, (row_number() OVER (ORDER BY sum(size) DESC, row_hex))::INT AS place,
    sum(size)::BIGINT AS bytes, count(*) AS cells,
    count(DISTINCT (family, qualifier_hex)) AS column_count
FROM {deduplicate_writes(SOURCE)}
GROUP BY row_hex
QUALIFY place <= 100
"""

VERSION_LIMIT_COSTS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {COLUMN} ORDER BY ts DESC) AS no FROM {live(SOURCE)}
)
SELECT family, versions, count(*) FILTER (no <= versions) AS cells,
    (sum(size) FILTER (no <= versions))::BIGINT AS bytes,
    count(DISTINCT (row_hex, qualifier_hex)) FILTER (no > versions) AS columns_cut
FROM (SELECT *, unnest([1, 2, 3, 5, 10, 100, 2147483647]) AS versions FROM numbered)
GROUP BY family, versions
"""

CELL_FATES = f"""
SELECT family, fate, count(*) AS cells, sum(size)::BIGINT AS bytes
FROM (
    SELECT family, size, CASE
        WHEN row_number() OVER (PARTITION BY seq) > 1 THEN 'repeat'
        WHEN seq NOT IN (SELECT seq FROM {deduplicate_writes(SOURCE)}) THEN 'overwritten'
        WHEN cell_type <> 'Put' THEN 'marker'
        WHEN {hidden_by(where(SOURCE, "cell_type = 'DeleteFamily'"))} THEN 'family_deleted'
        WHEN {hidden_by(where(SOURCE, "cell_type = 'DeleteColumn'"))} THEN 'column_deleted'
        WHEN {hidden_by(where(SOURCE, "cell_type = 'Delete'"))} THEN 'version_deleted'
        WHEN seq NOT IN (SELECT seq FROM {current(SOURCE)}) THEN 'old_version'
        ELSE 'current' END AS fate
    FROM {SOURCE} p
)
GROUP BY family, fate
"""

RUN_SUMMARY = """
WITH tasks AS (
    SELECT run_id, count(*) AS attempts, bool_or(status = 'SUCCEEDED') AS done,
        bool_or(status = 'RUNNING') AS running,
        first(put_rows ORDER BY attempt_id) FILTER (status = 'SUCCEEDED') AS put_rows
    FROM (SELECT DISTINCT * FROM task_history) GROUP BY run_id, task_no
)
SELECT run_id, CASE
        WHEN bool_and(done) THEN 'succeeded'
        WHEN bool_or(running AND NOT done) THEN 'running'
        ELSE 'failed' END AS outcome,
    count(*) AS tasks, count(*) FILTER (done) AS done_tasks, sum(attempts)::BIGINT AS attempts,
    coalesce(sum(put_rows), 0)::BIGINT AS put_rows
FROM tasks GROUP BY run_id
"""

WRITE_VOLUME_FORECAST = f"""
WITH daily AS (
    SELECT family, (ts - 1263513600000) // 86400000 AS day_no, sum(size) AS bytes
    FROM {deduplicate_writes(SOURCE)} WHERE ts >= 1263513600000 AND ts < 1266105600000 GROUP BY ALL
), lines AS (
    SELECT family, regr_slope(coalesce(bytes, 0), day_no) AS slope,
        regr_intercept(coalesce(bytes, 0), day_no) AS intercept
    FROM (SELECT DISTINCT family, unnest(range(30)) AS day_no FROM daily)
    LEFT JOIN daily USING (family, day_no)
    GROUP BY family
)
SELECT family, day_no::INT AS day_no, greatest(intercept + slope * day_no, 0) AS predicted_bytes, slope
FROM (SELECT *, unnest(range(30, 37)) AS day_no FROM lines)
"""
