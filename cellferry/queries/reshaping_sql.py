"""DuckDB reference SQL for the queries in :mod:`cellferry.queries.reshaping`."""

from cellferry.queries.move_sql import (
    SOURCE,
    VOLUME_AGGREGATES,
    current,
    live,
    limit_versions,
    deduplicate_writes,
)

SPLIT_TABLE_BY_FAMILY = f"""
SELECT family, {VOLUME_AGGREGATES}, min(ts) AS min_ts, max(ts) AS max_ts FROM {live(SOURCE)} GROUP BY family
"""

SPLIT_TABLE_BY_KEY = f"""
WITH cells AS (
    SELECT row_hex,
        len(list_filter(['acct:5', 'idx:', 'post:', 'tag:m'], lambda cut: hex(cut) <= row_hex)) AS shard
    FROM {deduplicate_writes(SOURCE)}
)
SELECT shard::INT AS shard, count(DISTINCT row_hex) AS put_rows, count(row_hex) AS cells,
    min(row_hex) AS first_hex, max(row_hex) AS last_hex
FROM range(5) shards(shard) LEFT JOIN cells USING (shard)
GROUP BY ALL
"""

ROWS_TO_CELLS = """
SELECT hex(row_key) AS row_hex, cell.family, hex(cell.qualifier) AS qualifier_hex, cell.ts,
    hex(cell.cell_value) AS value_hex
FROM (
    SELECT record_id, row_key, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
    FROM row_exports
)
WHERE octet_length(row_key) > 0
    AND cell.family IS NOT NULL AND cell.qualifier IS NOT NULL AND cell.ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY row_key, cell.family, cell.qualifier, cell.ts ORDER BY record_id DESC, place DESC
) = 1
"""

CELLS_TO_ROWS = f"""
SELECT row_hex, (place // 1000)::INT AS piece, count(*) AS cells,
    string_agg(concat_ws(':', family, qualifier_hex, ts, coalesce(value_hex, '-')), ',' ORDER BY place)
        AS cell_list
FROM (
    SELECT *, row_number() OVER (PARTITION BY row_hex ORDER BY family, qualifier_hex, ts DESC) - 1 AS place
    FROM {limit_versions(live(SOURCE), 3)}
)
GROUP BY ALL
"""

CELLS_TO_WIDE_TABLE = f"""
WITH decoded AS (
    SELECT row_hex, ts, family, qualifier_hex, try(decode(unhex(value_hex))) AS text,
        if(length(value_hex) = 16, unhex(value_hex), NULL)::BIT::BIGINT AS number
    FROM {current(SOURCE)} WHERE starts_with(row_hex, hex('post:'))
)
SELECT row_hex,
    max(text) FILTER (family = 'd' AND qualifier_hex = hex('author')) AS author,
    max(text) FILTER (family = 'd' AND qualifier_hex = hex('text')) AS body,
    max(text) FILTER (family = 'd' AND qualifier_hex = hex('lang')) AS lang,
    max(number) FILTER (family = 'stats' AND qualifier_hex = hex('likes')) AS likes,
    max(number) FILTER (family = 'stats' AND qualifier_hex = hex('shares')) AS shares,
    max(ts) AS updated_ts
FROM decoded GROUP BY row_hex
"""
