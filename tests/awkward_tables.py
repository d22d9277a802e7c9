"""Generators for small synthetic test tables that are dense in edge cases.

Cells are concentrated on a few coordinates, so overwrites, ties and delete markers often overlap. One
hot row is skewed at every level: a wide family, a column with many versions and a frequently overwritten cell.
"""

import datetime
import math
import random
from itertools import pairwise
from pathlib import Path

from pyspark.sql.types import DoubleType, TimestampNTZType

from cellferry.model import DAY_MS, HOUR_MS
from cellferry.queries.merges import GAP_START_TS
from cellferry.queries.move import FEBRUARY_1, FEBRUARY_8, FEBRUARY_14, JANUARY_15
from cellferry.sources import inputs
from cellferry.sources.inputs import LONG, TEXT, schema_of
from tests.brute_force import Cell, salt
from tests.helpers import write_rows

HOT_KEY = b"acct:5"

KEYS = [
    *(
        b"",
        b"\x00",
        bytes(4),
        b"\x7f",
        b"\x80",
        b"\xff",
        b"\xff\xff",
        b"acct:2",
        b"acct:3",
    ),
    *(b"acct:5\x00", b"idx:", b"idx:m", b"post:", b"post:\x01", b"post:\xfe", b"post;"),
    *(b"tag:", b"tag:m", "tag:é".encode(), "tag:é".encode(), b"url:" + b"a" * 300),
]
FAMILIES = (
    ["d"] * 4
    + ["stats"] * 3
    + ["old"] * 2
    + ["edges", "raw", "meta", "Stats", "d ", "", "é/=%"]
)
QUALIFIERS = [b"", b"\x00", b"\xff", b"text", b"likes"]
TIMES = [
    *(
        -(2**63),
        -1,
        0,
        2**63 - 1,
        JANUARY_15,
        JANUARY_15 + 9 * DAY_MS,
        FEBRUARY_1 - 1,
        FEBRUARY_1,
    ),
    *(
        FEBRUARY_8 - 1,
        FEBRUARY_8,
        GAP_START_TS,
        GAP_START_TS + HOUR_MS,
        FEBRUARY_14 - 1,
        FEBRUARY_14,
    ),
]
TYPES = (
    ["Put"] * 40 + ["Delete"] * 6 + ["DeleteColumn"] * 2 + ["DeleteFamily", "put", ""]
)

# Deliberately includes invalid UTF-8, and long values that differ only at the end.
VALUES = [
    None,
    b"",
    b"",
    b"v",
    "ž ".encode(),
    b"\xc5",
    b"\xff" * 8,
    bytes(7) + b"\x09",
    b"x" * 40,
    b"x" * 41,
]

COMMAND_LINE_ARGS = [
    None,
    [],
    [None],
    ["--hurry", "--versions=x"],
    ["--new.name=a", "source_cells"],
    [
        "--new.name=a",
        "--all.cells=no",
        "--versions=2",
        "--families=old:d,d,d ,",
        "source_cells",
    ],
    [
        "--new.name=a",
        "--families=d:stats,stats:d,d",
        "--starttime=-5",
        "--endtime=0",
        "target_cells",
    ],
    [
        "--new.name=a",
        "--versions=0",
        "--all.cells",
        "--startrow=tag:é",
        "--salt.bytes=+03",
        "source_cells",
    ],
    ["--new.name=a", "--starttime=7", "--endtime=7", "source_cells"],
    ["--new.name=a", "--endtime=5", "--versions=-2147483648", "no_such_table"],
    ["--new.name=a", "--endtime=-1", "source_cells"],
    ["--new.name=a", "--versions=3\n", "source_cells"],
    ["--new.name=a", "--versions=٣", "source_cells"],
    ["--new.name=a", "--region.split=2147483648", "--salt.bytes=9", "source_cells"],
    ["--new.name=a", "--salt.bytes=0", "--salt.bytes=1", "source_cells"],
    ["--new.name=a", "--new.name=", "source_cells"],
    ["--new.name=a=b", "--versions", ""],
    ["--new.name=a", "source_cells", None],
]


def random_cells(rng: random.Random, count: int, first_seq: int = 0) -> list[Cell]:
    """Generate ``count`` distinct cells numbered from ``first_seq``, plus some duplicates, in random order."""
    cells = []
    for seq in range(first_seq, first_seq + count):
        cell_type = rng.choice(TYPES)
        value = None if cell_type.startswith("Delete") else rng.choice(VALUES)
        row_key, family, qualifier, ts = _random_coordinate(rng)
        if row_key == HOT_KEY and cell_type in ("DeleteColumn", "DeleteFamily"):
            ts = min(ts, JANUARY_15 + rng.randrange(12) * DAY_MS)
        cells.append(Cell(seq, row_key, family, qualifier, ts, cell_type, value))
    cells += rng.choices(cells, k=count // 10)
    rng.shuffle(cells)
    return cells


def random_edits(rng: random.Random, count: int, first_seq: int = 0) -> list[tuple]:
    """Generate edit feed rows, including some duplicate deliveries."""
    cells = random_cells(rng, count, first_seq)
    deliveries = {}
    for cell in cells:
        logged_ms = rng.choice([FEBRUARY_14, 0]) + rng.choice(
            [-1, 0, 599_999, 600_000, 900_000, HOUR_MS]
        )
        lag_ms = rng.choice([None, -5, 60_000, 60_001])
        shipped_ms = None if lag_ms is None else logged_ms + lag_ms
        deliveries[cell.seq] = (
            rng.choice([None, "unknown", "a", ""]),
            logged_ms,
            shipped_ms,
        )
    return [(*cell, *deliveries[cell.seq]) for cell in cells]


def random_key(rng: random.Random) -> bytes:
    """Generate a short row key. Generated keys are often prefixes of each other."""
    return bytes(
        rng.choices([0x00, 0x01, 0x80, 0xFF], [5, 3, 1, 1], k=rng.randrange(7))
    )


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Write all input tables for the built-in queries."""
    rng = random.Random(seed)
    source = random_cells(rng, 2000, first_seq=-1000) + [
        Cell(5000, b"k" * 32_764, "d", b"q", 1, "Put", b"v"),
        Cell(5001, b"large", "raw", b"q", 1, "Put", bytes(65_537)),
    ]
    tables = {
        "source_cells": (source,),
        "target_cells": (_copy_with_drift(rng, source[:-2]),),
        "salted_cells": (_salted_cells(rng),),
        "edit_log": (random_edits(rng, 800, first_seq=500), inputs.EDIT_SCHEMA),
        "row_exports": (_records(rng), inputs.ROW_EXPORT_SCHEMA),
        "row_requests": (_row_requests(rng), inputs.ROW_REQUEST_SCHEMA),
        "range_requests": (_range_requests(), inputs.RANGE_REQUEST_SCHEMA),
        "task_history": (_task_attempts(rng), inputs.TASK_HISTORY_SCHEMA),
        "table_regions": (_regions(rng), inputs.REGION_SCHEMA),
        "table_families": (_column_families(), inputs.FAMILY_SCHEMA),
        "stopped_tasks": (_interrupted_copy_tasks(), inputs.STOPPED_TASK_SCHEMA),
        "copy_requests": (enumerate(COMMAND_LINE_ARGS), inputs.COPY_REQUEST_SCHEMA),
        "orders": _orders(),
    }
    for name, write_args in tables.items():
        write_rows(folder / f"{name}.parquet", *write_args)


def _random_coordinate(rng: random.Random) -> tuple:
    match rng.choices(["any", "thin", "wide", "deep", "rewritten"], [9, 3, 3, 3, 2])[0]:
        case "thin":
            return random_key(rng), "d", b"q", rng.choice(TIMES)
        case "wide":
            return HOT_KEY, "edges", bytes([rng.randrange(120)]), rng.choice(TIMES)
        case "deep":
            return (
                HOT_KEY,
                "stats",
                b"likes",
                JANUARY_15 + rng.randrange(120) * 6 * HOUR_MS,
            )
        case "rewritten":
            return HOT_KEY, "d", b"text", FEBRUARY_8
    return (
        rng.choice(KEYS),
        rng.choice(FAMILIES),
        rng.choice(QUALIFIERS),
        rng.choice(TIMES),
    )


def _copy_with_drift(rng: random.Random, source: list[Cell]) -> list[Cell]:
    """Copy most source cells, altering some values, turning some delete markers into empty Puts and adding cells."""
    copied = []
    for cell in sorted(set(source), key=lambda cell: cell.seq):
        random_value = rng.random()
        if cell.cell_type.startswith("Delete") and random_value < 0.5:
            copied.append(cell._replace(cell_type="Put", cell_value=b""))
        elif cell.cell_type == "Put" and random_value < 0.1:
            copied.append(cell._replace(cell_value=rng.choice(VALUES)))
        elif random_value < 0.85:
            copied.append(cell)
    return copied + random_cells(rng, 300, first_seq=2000)


def _salted_cells(rng: random.Random) -> list[Cell]:
    cells = random_cells(rng, 1000)
    salts = {
        cell.seq: rng.choice([salt(cell.row_key, 2)] * 3 + [b"\x00\x00", b"\xff\x01"])
        for cell in cells
    }
    short_key_cells = [Cell(-1, b"", "d", b"q", 1), Cell(-2, b"a", "d", b"q", 1)]
    return [
        cell._replace(row_key=salts[cell.seq] + cell.row_key) for cell in cells
    ] + short_key_cells


def _records(rng: random.Random) -> list[tuple]:
    def generate_cell_struct() -> tuple | None:
        field_choices = (
            ["d", "", None],
            [b"", b"q", b"r", None],
            [-1, 5, 6, None],
            VALUES,
        )
        return (
            tuple(rng.choice(choices) for choices in field_choices)
            if rng.random() < 0.9
            else None
        )

    records = [
        (
            record_id,
            rng.choice([None, *KEYS[:6]]),
            [generate_cell_struct() for _ in range(rng.randrange(9))],
        )
        for record_id in range(-20, 40)
    ]
    return [*records, *records[:9], (40, b"k", None)]


def _row_requests(rng: random.Random) -> list[tuple]:
    table_names = ["source_cells", "salted_cells", "salted_cells", "SOURCE_CELLS", None]
    keys = [*KEYS[:14], *[HOT_KEY] * 8, None, b"absent"]
    return [
        (request_id, rng.choice(table_names), rng.choice(keys))
        for request_id in range(120)
    ]


def _range_requests() -> list[tuple]:
    key_ranges = [
        *[(b"acct:2", HOT_KEY)] * 30,
        *(
            (None, b"\x00"),
            (b"", b"\x00\x00\x01"),
            (HOT_KEY, HOT_KEY + b"\x00"),
            (b"acct:3", b"acct:4"),
        ),
        *(
            (b"idx:", b"idx:"),
            (b"post;", b"post:"),
            (b"post:\x01", b"post:\xfe"),
            (b"tag:m", None),
        ),
        *(
            (b"\xff", b""),
            (b"\x01", b"\x01\x01"),
            (b"\x01\x00", b"\x01\x80"),
            (b"\x01\x80\x00", b"\x02"),
        ),
    ]
    return [(request_id, *bounds) for request_id, bounds in enumerate(key_ranges)]


def _task_attempts(rng: random.Random) -> list[tuple]:
    field_choices = (
        range(12),
        range(3),
        ["SUCCEEDED"] * 3 + ["FAILED", "RUNNING", "succeeded"],
        [None, "a", "b"],
        [None, -1, 0, 10**9, 2**63 - 1],
        [None, -1, 0, 10**6],
        [None, 0, 100],
        [None, 2],
        [None, 3, 70],
        [None, math.nan, math.inf, -1.0, 0.0, 8.5, 60.0, 900.0],
    )
    attempts = [
        (attempt_id, *map(rng.choice, field_choices)) for attempt_id in range(-20, 90)
    ]
    return attempts + attempts[:15]


def _regions(rng: random.Random) -> list[tuple]:
    split_keys = {
        "source_cells": [
            b"\x00",
            b"\x00\x01",
            b"acct:2",
            HOT_KEY,
            HOT_KEY + b"\x00",
            b"b",
            b"c",
            b"\xff",
        ],
        "target_cells": [
            b"\x01",
            b"acct:4",
            b"post:\x80",
            b"tag:m",
            b"url:" + b"a" * 40,
        ],
        "salted_cells": [b"\x40\x00", b"\x80\x00", b"\x80\x01", b"\xc0\x00"],
        "row_exports": [],
    }
    regions = [
        (table_name, start, stop, rng.choice([None, "a.example", "B.example", ""]))
        for table_name, keys in split_keys.items()
        for start, stop in pairwise([b"", *keys, b""])
    ]
    regions.append(("source_cells", b"b", b"b", "holds-no-key.example"))
    rng.shuffle(regions)
    return [(region_id, *region) for region_id, region in enumerate(regions)]


def _column_families() -> list[tuple]:
    return [
        ("target_cells", "d", 2, None),
        ("target_cells", "stats", 2**31 - 1, 21 * 86_400),
        ("target_cells", "edges", 1, 2**31 - 1),
        ("target_cells", "raw", 0, None),
        ("target_cells", "", 3, 0),
        ("source_cells", "old", 3, None),
    ]


def _interrupted_copy_tasks() -> list[tuple]:
    return [
        (b"", b"\x01", "SUCCEEDED"),
        (b"\x00\x80", b"acct:3", "SUCCEEDED"),
        (b"\x00\x80", b"acct:3", "FAILED"),
        (b"acct:3", b"idx:", "succeeded"),
        (b"post;", b"post:", "SUCCEEDED"),
        (b"tag:m", b"", "SUCCEEDED"),
    ]


def _orders() -> tuple:
    schema = schema_of(
        o_orderkey=LONG,
        o_custkey=LONG,
        o_orderstatus=TEXT,
        o_totalprice=DoubleType(),
        o_orderdate=TimestampNTZType(),
    )
    rows = [
        (-1, -(2**63), "", -0.0, datetime.datetime(1969, 12, 31, 23, 59, 59, 999_500)),
        (0, None, None, None, None),
        (1, 7, " ž ", math.nan, datetime.datetime(2021, 3, 14, 2, 30)),
        (
            2**63 - 1,
            0,
            None,
            5e-324,
            datetime.datetime(9999, 12, 31, 23, 59, 59, 999_999),
        ),
        (2, None, "F", -math.inf, datetime.datetime(1, 1, 1)),
    ]
    return rows, schema
