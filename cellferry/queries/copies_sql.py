"""DuckDB SQL equivalents of the queries in :mod:`cellferry.queries.copies`."""

from cellferry.queries.move_sql import (
    CELL,
    COLUMN,
    COORDINATE,
    PUT,
    SOURCE,
    TARGET,
    current,
    hidden_by,
    holds,
    live,
    limit_versions,
    puts,
    ranges,
    salt,
    salted,
    select_and_rename_families,
    deduplicate_writes,
    where,
)

_SLICE_FILTER = """row_hex >= hex('acct:2') AND row_hex < hex('tag:')
    AND ts >= 1264118400000 AND ts < 1265932800000"""

COPY_TABLE = f"SELECT {PUT} FROM {salted(select_and_rename_families(limit_versions(where(live(SOURCE), _SLICE_FILTER), 3)), 2)}"

COPY_TABLE_DEFAULTS = f"SELECT {PUT} FROM {current(SOURCE)}"

COPY_TO_PEER_STORE = COPY_TABLE_DEFAULTS

COPY_ALL_VERSIONS = f"SELECT {PUT} FROM {live(SOURCE)}"

COPY_ALL_CELLS = f"SELECT {CELL} FROM {deduplicate_writes(SOURCE)}"

_WEEK_CELLS = where(
    deduplicate_writes(SOURCE), "ts >= 1264982400000 AND ts < 1265587200000"
)

COPY_RAW_VERSIONS = f"""
SELECT {CELL} FROM {_WEEK_CELLS} WHERE cell_type <> 'Put'
UNION ALL
SELECT {CELL} FROM {limit_versions(puts(_WEEK_CELLS), 2)}
"""

COPY_DAILY_WINDOWS = f"""
SELECT {PUT}, ((ts - 1263513600000) // 86400000)::INT AS window_no
FROM {where(live(SOURCE), "ts >= 1263513600000 AND ts < 1266105600000")}
QUALIFY row_number() OVER (PARTITION BY {COLUMN}, window_no ORDER BY ts DESC) = 1
"""

_TARGET_FAMILIES = where("table_families", "table_name = 'target_cells'")

COPY_VALIDATED = f"""
SELECT {COORDINATE}, CASE
    WHEN row_hex = '' OR length(row_hex) / 2 + 4 > 32767 THEN 'bad_key'
    WHEN family NOT IN (SELECT family FROM {_TARGET_FAMILIES}) THEN 'unknown_family'
    WHEN ts < 0 THEN 'negative_ts'
    WHEN length(value_hex) / 2 > 65536 THEN 'too_large'
    ELSE 'ok' END AS verdict
FROM {current(SOURCE)}
"""

_UNEXPIRED = f"""(SELECT * FROM {live(SOURCE)} JOIN {_TARGET_FAMILIES} USING (family)
    WHERE ttl_seconds IS NULL OR ts >= 1266105600000 - 1000 * ttl_seconds::BIGINT)"""

COPY_WITH_RETENTION = f"SELECT {PUT} FROM {limit_versions(_UNEXPIRED, 'max_versions')}"

_FILTERED_SOURCE = where(SOURCE, "row_hex >= hex('idx:') AND ts >= 1264118400000")

MAP_ONLY_COPY = (
    f"SELECT seq, {CELL} FROM {salted(select_and_rename_families(_FILTERED_SOURCE), 1)}"
)

RETABLE = f"SELECT seq, {CELL} FROM {TARGET}"

FAMILY_MERGE = f"""
SELECT row_hex, 'd' AS family, qualifier_hex, ts, value_hex, c.family AS source_family
FROM {limit_versions(live(SOURCE), 3)} c
WHERE c.family IN ('old', 'd')
QUALIFY row_number() OVER (PARTITION BY row_hex, qualifier_hex, ts ORDER BY seq DESC) = 1
"""

COPY_KEY_LIST = f"""
{COPY_ALL_CELLS}
WHERE row_hex IN (SELECT hex(row_key) FROM row_requests WHERE table_name = 'source_cells')
"""

COPY_RANGE_LIST = (
    f"{COPY_TABLE_DEFAULTS} SEMI JOIN {ranges('range_requests')} r ON {holds('r')}"
)

COPY_ROW_SAMPLE = f"{COPY_ALL_CELLS} WHERE {salt('row_hex', 1)} < '10'"

_VALIDATED_REQUESTS = """(
WITH arguments AS (
    SELECT request_id, unnest(args) AS arg, generate_subscripts(args, 1) AS place FROM copy_requests
), options AS (
    SELECT *, regexp_extract(arg, '^--([^=]*)=', 1) AS name, substr(arg, length(name) + 4) AS text,
        if(regexp_full_match(text, '[+-]?[0-9]+'), try_cast(text AS BIGINT), NULL) AS number
    FROM arguments
), given AS (
    SELECT request_id,
        bool_or(arg = '-h' OR starts_with(arg, '--h')) AS asks_help,
        bool_or(starts_with(arg, '--all.cells')) AS all_cells,
        bool_or(name IN ('starttime', 'endtime') AND number IS NULL
            OR name IN ('versions', 'region.split', 'salt.bytes') AND try_cast(number AS INT) IS NULL
        ) AS bad_number,
        bool_or(name = 'salt.bytes' AND number NOT BETWEEN 1 AND 4) AS bad_salt,
        arg_max(text, place) FILTER (name = 'new.name') AS target_table,
        arg_max(text, place) FILTER (name = 'startrow') AS start_row,
        arg_max(text, place) FILTER (name = 'stoprow') AS stop_row,
        arg_max(text, place) FILTER (name = 'families') AS families,
        nullif(arg_max(number, place) FILTER (name = 'starttime'), 0) AS start_ts,
        nullif(arg_max(number, place) FILTER (name = 'endtime'), 0) AS end_time,
        arg_max(number, place) FILTER (name = 'versions') AS version_limit,
        arg_max(number, place) FILTER (name = 'salt.bytes') AS salt_width
    FROM options GROUP BY request_id
)
SELECT request_id, CASE
        WHEN coalesce(len(args), 0) = 0 OR asks_help THEN 'usage'
        WHEN bad_number THEN 'bad_number'
        WHEN bad_salt THEN 'bad_salt'
        WHEN coalesce(target_table, '') = '' THEN 'no_target'
        WHEN coalesce(start_ts, 0) > end_time THEN 'bad_time_range'
        WHEN args[-1] IS NULL OR starts_with(args[-1], '--') THEN 'no_source'
        ELSE 'ok' END AS verdict,
    args[-1] AS source_table, target_table, families, start_ts,
    if(start_ts IS NULL, NULL, end_time) AS end_ts,
    coalesce(hex(start_row), '') AS start_hex, coalesce(hex(stop_row), '') AS stop_hex,
    try_cast(if(version_limit >= 0, version_limit, 1) AS INT) AS versions,
    try_cast(coalesce(salt_width, 0) AS INT) AS salt_bytes,
    coalesce(given.all_cells, false) AS all_cells
FROM copy_requests LEFT JOIN given USING (request_id))"""

COPY_OPTIONS = f"""
WITH lines AS {_VALIDATED_REQUESTS}
SELECT l.request_id, l.verdict, (l.verdict <> 'ok')::INT AS exit_code, ok.source_table,
    ok.target_table, ok.start_ts, ok.end_ts, ok.versions, ok.salt_bytes, ok.all_cells
FROM lines l LEFT JOIN lines ok ON ok.request_id = l.request_id AND ok.verdict = 'ok'
"""

COPY_REQUEST_BATCH = f"""
WITH runs AS (
    SELECT *, string_split(families, ',') AS entries FROM {_VALIDATED_REQUESTS}
    WHERE verdict = 'ok' AND source_table IN ('source_cells', 'target_cells')
), cells AS (
    SELECT 'source_cells' AS source_table, {CELL}, {hidden_by(SOURCE)} AS hidden
    FROM {deduplicate_writes(SOURCE)} p
    UNION ALL
    SELECT 'target_cells', {CELL}, {hidden_by(TARGET)} FROM {deduplicate_writes(TARGET)} p
), written AS (
    SELECT DISTINCT request_id, row_hex, qualifier_hex, ts, cell_type, coalesce(
        substr(list_filter(entries, lambda e: starts_with(e, family || ':'))[-1], length(family) + 2),
        family) AS new_family
    FROM runs r JOIN cells USING (source_table)
    WHERE {holds("r")} AND coalesce(ts >= start_ts, true) AND coalesce(ts < end_ts, true)
        AND (entries IS NULL
            OR list_contains(list_transform(entries, lambda e: split_part(e, ':', 1)), family))
        AND (all_cells OR cell_type = 'Put' AND NOT hidden)
    QUALIFY cell_type <> 'Put'
        OR row_number() OVER (PARTITION BY request_id, {COLUMN}, cell_type ORDER BY ts DESC) <= versions
), counters AS (
    SELECT request_id, count(DISTINCT row_hex) AS put_rows, count(row_hex) AS cells
    FROM runs LEFT JOIN written USING (request_id) GROUP BY request_id
)
SELECT request_id, (cells IS NULL)::INT AS exit_code, put_rows, cells
FROM copy_requests LEFT JOIN counters USING (request_id)
"""
