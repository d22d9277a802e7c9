"""DuckDB SQL builders for the cell model, shared by the other ``*_sql`` modules.

The SQL implements the definitions literally and is not optimized for scale, so that it is an
independent check of the Spark plans. Bytes are encoded as upper-case hex, which preserves sort order.
"""

import zlib

COLUMN = "row_hex, family, qualifier_hex"
COORDINATE = f"{COLUMN}, ts"
PUT = f"{COORDINATE}, value_hex"
CELL = f"{COORDINATE}, cell_type, value_hex"

MOVED_FAMILY_FILTER = "family IN ('d', 'stats', 'edges', 'raw')"
SLIM_FAMILY_FILTER = "family IN ('d', 'stats', 'old')"
RENAMED_FAMILY = "if(family = 'old', 'meta', family)"
IS_MARKER = "cell_type IN ('Delete', 'DeleteColumn', 'DeleteFamily')"

VOLUME_AGGREGATES = """count(DISTINCT row_hex) AS put_rows, count(row_hex) AS cells,
    coalesce(sum(size), 0)::BIGINT AS bytes"""

# True when delete marker m masks the coordinate of Put p.
MARKER_HIDES_PUT = """m.row_hex = p.row_hex AND m.family = p.family AND CASE m.cell_type
    WHEN 'DeleteFamily' THEN m.ts >= p.ts
    WHEN 'DeleteColumn' THEN m.ts >= p.ts AND m.qualifier_hex = p.qualifier_hex
    WHEN 'Delete' THEN m.ts = p.ts AND m.qualifier_hex = p.qualifier_hex END"""


def scan_table(table: str) -> str:
    """Select all rows of a cell table, hex-encoding binary columns and adding the cell ``size``."""
    return f"""(SELECT * EXCLUDE (row_key, qualifier, cell_value),
        hex(row_key) AS row_hex, hex(qualifier) AS qualifier_hex, hex(cell_value) AS value_hex,
        20 + octet_length(row_key) + strlen(family) + octet_length(qualifier)
            + coalesce(octet_length(cell_value), 0) AS size
        FROM {table})"""


def where(relation: str, condition: str) -> str:
    """Filter a relation by a condition."""
    return f"(SELECT * FROM {relation} WHERE {condition})"


def replace_columns(relation: str, replacements: str) -> str:
    """Replace columns of a relation with the given aliased expressions."""
    return f"(SELECT * REPLACE ({replacements}) FROM {relation})"


def deduplicate_writes(cells: str, order_by: str = "seq DESC") -> str:
    """Keep the latest write per coordinate and cell type. ``order_by`` must sort it first."""
    return f"""(SELECT * FROM {cells}
        QUALIFY row_number() OVER (PARTITION BY {COORDINATE}, cell_type ORDER BY {order_by}) = 1)"""


def upsert_cells(existing: str, updates: str) -> str:
    """Upsert ``updates`` into ``existing`` and deduplicate, flagging upserted cells ``is_newer``."""
    combined = f"""(SELECT {CELL}, seq, false AS is_newer FROM {existing}
        UNION ALL SELECT {CELL}, seq, true FROM {updates})"""
    return deduplicate_writes(combined, "is_newer DESC, seq DESC")


def hidden_by(cells: str) -> str:
    """Build a predicate that is true when a delete marker in ``cells`` masks the outer row ``p``."""
    return (
        f"EXISTS (SELECT 1 FROM {where(cells, IS_MARKER)} m WHERE {MARKER_HIDES_PUT})"
    )


def puts(cells: str) -> str:
    """Select only the Put cells."""
    return where(cells, "cell_type = 'Put'")


def live(cells: str) -> str:
    """Select the deduplicated Puts that are not masked by a delete marker."""
    return f"(SELECT p.* FROM {puts(deduplicate_writes(cells))} p ANTI JOIN {where(cells, IS_MARKER)} m ON {MARKER_HIDES_PUT})"


def limit_versions(cells: str, max_versions: int | str = 1) -> str:
    """Keep the latest ``max_versions`` versions of each column."""
    return f"""(SELECT * FROM {cells}
        QUALIFY row_number() OVER (PARTITION BY {COLUMN} ORDER BY ts DESC) <= {max_versions})"""


def current(cells: str) -> str:
    """Select the latest live version of each column."""
    return limit_versions(live(cells))


def ranges(table: str) -> str:
    """Select a table of key ranges, adding their bounds as ``start_hex`` and ``stop_hex``."""
    return f"""(SELECT *, coalesce(hex(start_key), '') AS start_hex,
        coalesce(hex(stop_key), '') AS stop_hex FROM {table})"""


def regions(table_name: str) -> str:
    """Select the regions of one table."""
    return where(ranges("table_regions"), f"table_name = '{table_name}'")


def range_stop(alias: str) -> str:
    """Build a comparable stop key. An unbounded stop becomes 'G', which sorts after any hex string."""
    return f"coalesce(nullif({alias}.stop_hex, ''), 'G')"


def holds(alias: str, key: str = "row_hex") -> str:
    """Build a predicate that is true when the range ``alias`` contains ``key``."""
    return f"{alias}.start_hex <= {key} AND {key} < {range_stop(alias)}"


def crc32(hex_expr: str) -> str:
    """Compute the CRC-32 of hex-encoded bytes. Each step XORs in a precomputed constant per set bit."""
    update_expr = "crc >> 8"
    for bit in range(8):
        xor_mask = zlib.crc32(bytes([1 << bit])) ^ zlib.crc32(bytes(1))
        update_expr = (
            f"xor({update_expr}, ((xor(crc, byte) >> {bit}) & 1) * {xor_mask})"
        )
    return f"""xor(4294967295, list_reduce(
        list_transform(regexp_extract_all({hex_expr}, '..'), lambda pair: ('0x' || pair)::BIGINT),
        lambda crc, byte: {update_expr},
        4294967295))"""


def salt(key: str, salt_bytes: int | str) -> str:
    """Compute the hex-encoded salt of a key."""
    return f"right(lpad(hex({crc32(key)}), 8, '0'), 2 * {salt_bytes})"


def salted(cells: str, salt_bytes: int) -> str:
    """Prefix each cell's row key with its salt."""
    return replace_columns(
        cells, f"{salt('row_hex', salt_bytes)} || row_hex AS row_hex"
    )


def select_and_rename_families(cells: str) -> str:
    """Keep the column families matching ``SLIM_FAMILY_FILTER`` and rename 'old' to 'meta'."""
    return replace_columns(
        where(cells, SLIM_FAMILY_FILTER), f"{RENAMED_FAMILY} AS family"
    )


def floor_div(dividend: str, divisor: int) -> str:
    """Build an integer division that rounds toward negative infinity."""
    return f"({dividend} // {divisor} - ({dividend} % {divisor} < 0)::BIGINT)"


SOURCE = scan_table("source_cells")
TARGET = scan_table("target_cells")
SALTED = scan_table("salted_cells")
EDITS = f"(SELECT DISTINCT * FROM {scan_table('edit_log')})"

EXPECTED_CELLS = limit_versions(live(where(SOURCE, MOVED_FAMILY_FILTER)), 3)
