"""Pure-Python reference implementation of the cell model, used to verify the Spark results."""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple


class Cell(NamedTuple):
    seq: int
    row_key: bytes
    family: str
    qualifier: bytes
    ts: int
    cell_type: str = "Put"
    cell_value: bytes | None = None

    @property
    def column(self) -> tuple:
        return self.row_key, self.family, self.qualifier

    @property
    def size(self) -> int:
        return 20 + len(
            self.row_key
            + self.family.encode()
            + self.qualifier
            + (self.cell_value or b"")
        )


def deduplicate_cells(cells: Iterable[Cell]) -> list[Cell]:
    sorted_cells = sorted(cells, key=lambda cell: cell.seq)
    return list(
        {(cell.column, cell.ts, cell.cell_type): cell for cell in sorted_cells}.values()
    )


def is_masking(marker: Cell, put: Cell) -> bool:
    match marker.cell_type:
        case "Delete":
            return marker.column == put.column and marker.ts == put.ts
        case "DeleteColumn":
            return marker.column == put.column and marker.ts >= put.ts
        case "DeleteFamily":
            return marker.column[:2] == put.column[:2] and marker.ts >= put.ts
    return False


def live(cells: Iterable[Cell]) -> list[Cell]:
    cells = deduplicate_cells(cells)
    markers = [cell for cell in cells if cell.cell_type != "Put"]
    puts = [cell for cell in cells if cell.cell_type == "Put"]
    return [
        put for put in puts if not any(is_masking(marker, put) for marker in markers)
    ]


def rank_versions(puts: Iterable[Cell]) -> Iterator[tuple[Cell, int]]:
    version_counts = Counter()
    for put in sorted(puts, key=lambda cell: -cell.ts):
        version_counts[put.column] += 1
        yield put, version_counts[put.column]


def get_latest_versions(puts: Iterable[Cell], max_versions: int) -> list[Cell]:
    return [
        put for put, version_no in rank_versions(puts) if version_no <= max_versions
    ]


def current(cells: Iterable[Cell]) -> list[Cell]:
    return get_latest_versions(live(cells), 1)


def weights(cells: Iterable[Cell]) -> Counter[bytes]:
    row_sizes = Counter()
    for cell in cells:
        row_sizes[cell.row_key] += cell.size
    return row_sizes


def salt(key: bytes, width: int) -> bytes:
    return zlib.crc32(key).to_bytes(4, "big")[-width:]


def holds(start: bytes | None, stop: bytes | None, key: bytes) -> bool:
    return (start or b"") <= key and (not stop or key < stop)


def pieces(start: bytes, stop: bytes, num_splits: int) -> list[tuple[bytes, bytes]]:
    effective_stop = stop or b"\xff" * max(len(start), 1)
    digits = 2 * max(len(start), len(effective_stop))
    low, high = (
        int(bound.hex().ljust(digits, "0"), 16) for bound in (start, effective_stop)
    )
    if high - low < num_splits:
        return [(start, stop)]
    split_points = (
        low + i * ((high - low) // num_splits) for i in range(1, num_splits)
    )
    return list(
        pairwise(
            [
                start,
                *(bytes.fromhex(f"{bound:0{digits}x}") for bound in split_points),
                stop,
            ]
        )
    )


def bisect_range(
    start: bytes, stop: bytes, row_sizes: dict[bytes, int], max_bytes, depth: int = 0
) -> Iterator[tuple]:
    row_sizes = {
        key: size for key, size in row_sizes.items() if holds(start, stop, key)
    }
    if len(row_sizes) < 2 or sum(row_sizes.values()) <= max_bytes:
        yield start, stop, depth, len(row_sizes), sum(row_sizes.values())
        return
    min_key = [*min(row_sizes), -1]
    max_key = max(row_sizes)
    prefix_len = next(i for i, byte in enumerate(max_key) if byte != min_key[i])
    split_key = max_key[:prefix_len] + bytes(
        [(min_key[prefix_len] + max_key[prefix_len] + 1) // 2]
    )
    yield from bisect_range(start, split_key, row_sizes, max_bytes, depth + 1)
    yield from bisect_range(split_key, stop, row_sizes, max_bytes, depth + 1)


def expand_prefixes(
    mismatch_by_key: dict[bytes, bool], max_keys: int, prefix: bytes = b""
) -> Iterator[tuple]:
    mismatch_by_key = {
        key: is_mismatch
        for key, is_mismatch in mismatch_by_key.items()
        if key.startswith(prefix)
    }
    if not any(mismatch_by_key.values()):
        return
    if len(mismatch_by_key) <= max_keys or all(mismatch_by_key.values()):
        yield prefix, False, len(mismatch_by_key), sum(mismatch_by_key.values())
        return
    if mismatch_by_key.get(prefix):
        yield prefix, True, 1, 1
    for child_prefix in {key[: len(prefix) + 1] for key in mismatch_by_key} - {prefix}:
        yield from expand_prefixes(mismatch_by_key, max_keys, child_prefix)
