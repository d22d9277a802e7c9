"""DuckDB reference SQL for the queries in :mod:`cellferry.queries.salts`."""

from cellferry.queries.move_sql import (
    CELL,
    EDITS,
    PUT,
    SALTED,
    SOURCE,
    current,
    floor_div,
    holds,
    regions,
    replace_columns,
    salt,
    salted,
    deduplicate_writes,
    where,
)

_UNSALTED = replace_columns(
    where(SALTED, "length(row_hex) > 4"), "substr(row_hex, 5) AS row_hex"
)

SALT_ROW_KEY = f"""
SELECT row_hex, salt_bytes, right(crc_hex, 2 * salt_bytes) || row_hex AS salted_hex
FROM (
    SELECT row_hex, crc_hex, unnest([1, 2, 3, 4]) AS salt_bytes
    FROM (SELECT row_hex, {salt("row_hex", 4)} AS crc_hex FROM {SOURCE} GROUP BY row_hex)
)
"""

SALT_AUDIT = f"""
WITH keys AS (
    SELECT row_hex, nullif(substr(row_hex, 5), '') AS logical_hex, count(DISTINCT seq) AS writes
    FROM {SALTED} GROUP BY row_hex
), checked AS (
    SELECT *, {salt("logical_hex", 2)} AS expected_hex FROM keys
)
SELECT row_hex, CASE
        WHEN logical_hex IS NULL THEN 'too_short'
        WHEN starts_with(row_hex, expected_hex) THEN 'ok'
        ELSE 'wrong_salt' END AS verdict,
    logical_hex, expected_hex,
    if(logical_hex IS NULL, NULL, count(*) OVER (PARTITION BY logical_hex)) AS copies, writes
FROM checked
"""

RESALT_TABLE = f"SELECT {CELL} FROM {deduplicate_writes(salted(_UNSALTED, 4))}"

SALTED_RANGE_SCAN = f"""
SELECT {PUT} FROM {current(_UNSALTED)} WHERE row_hex >= hex('acct:3') AND row_hex < hex('idx:m')
"""

SALTED_ROW_LOOKUP = f"""
WITH asked AS (
    SELECT request_id, nullif(hex(row_key), '') AS logical_hex
    FROM row_requests WHERE table_name = 'salted_cells'
), placed AS (
    SELECT *, {salt("logical_hex", 2)} || logical_hex AS row_hex FROM asked
)
SELECT request_id, count(c.ts) AS cells, max(c.ts) AS newest_ts, (
        SELECT count(DISTINCT s.row_hex) FROM {SALTED} s
        WHERE substr(s.row_hex, 5) = r.logical_hex AND s.row_hex <> r.row_hex
    ) AS strays
FROM placed r LEFT JOIN {current(SALTED)} c ON c.row_hex = r.row_hex
GROUP BY request_id, r.logical_hex, r.row_hex
"""

SALT_SPREAD = f"""
WITH cells AS {current(SOURCE)},
placed AS (
    SELECT salt_bytes, region_id, salted_hex
    FROM cells JOIN ({SALT_ROW_KEY}) USING (row_hex)
    JOIN {regions("salted_cells")} r ON {holds("r", "salted_hex")}
)
SELECT salt_bytes, region_id, count(DISTINCT salted_hex) AS put_rows, count(salted_hex) AS cells,
    count(salted_hex) / greatest((SELECT count(*) FROM cells), 1) AS cell_share
FROM (SELECT unnest([0, 1, 2, 3, 4]) AS salt_bytes, region_id FROM {regions("salted_cells")})
LEFT JOIN (
    SELECT * FROM placed
    UNION ALL
    SELECT 0, region_id, row_hex FROM cells JOIN {regions("salted_cells")} r ON {holds("r")}
) USING (salt_bytes, region_id)
GROUP BY salt_bytes, region_id
"""

WRITE_HOTSPOTS = f"""
WITH hits AS (
    SELECT 'plain' AS layout, logged_ms, region_id, start_hex
    FROM {EDITS} JOIN {regions("target_cells")} r ON {holds("r")}
    UNION ALL
    SELECT 'salted', logged_ms, region_id, start_hex
    FROM {salted(EDITS, 2)} JOIN {regions("salted_cells")} r ON {holds("r")}
), per_region AS (
    SELECT {floor_div("logged_ms", 3_600_000)} * 3600000 AS hour_ms, layout, region_id, start_hex,
        count(*) AS hits
    FROM hits GROUP BY ALL
)
SELECT hour_ms, layout, sum(hits)::BIGINT AS edits, count(*) AS regions_hit,
    first(region_id ORDER BY hits DESC, start_hex) AS top_region_id, max(hits) AS top_edits
FROM per_region GROUP BY hour_ms, layout
"""
