"""Test row-level table comparison against a brute-force reference implementation."""

import hashlib
import random
from collections import Counter

import pytest

from cellferry.operators.compare import compare_rows
from cellferry.settings import session_settings
from tests import brute_force as brute
from tests.brute_force import Cell
from tests.helpers import create_cell_df, count_plan_operators, collect_rows


def random_colliding_cells(
    rng: random.Random, first_seq: int, count: int
) -> list[Cell]:
    cell_types = (
        ["Put"] * 30 + ["Delete"] * 5 + ["DeleteColumn", "DeleteFamily", "Other"]
    )
    cells = []
    for seq in range(first_seq, first_seq + count):
        cell_type = rng.choice(cell_types)
        value = rng.choice([None, b"", b"v", b"v" * 600, b"v" * 601])
        column = (
            bytes([rng.randrange(0, 256, 9)]),
            rng.choice("fg"),
            rng.choice([b"", b"\xfe", b"\xff"]),
        )
        ts = rng.choice([-(2**63), 0, 1, 2, 2**63 - 1])
        if seq % 2:
            column = (b"hot", "f", rng.choice([b"q"] * 9 + [b"p"]))
            ts = rng.randrange(200)
        cells.append(Cell(seq, *column, ts, cell_type, value))
    return cells


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_diff_counts_are_independent_of_arrow_batch_size(
    spark, either_plans, batch_rows
):
    rng = random.Random(batch_rows)
    source = random_colliding_cells(rng, 0, 800)
    target = rng.choices(source, k=900) + random_colliding_cells(rng, 800, 60)
    source_puts, target_puts = (
        {put.column: (put.ts, put.cell_value) for put in brute.current(cells)}
        for cells in (source, target)
    )
    changed = {
        column
        for column in source_puts.keys() & target_puts.keys()
        if source_puts[column] != target_puts[column]
    }
    column_diffs = (
        source_puts.keys() - target_puts.keys(),
        target_puts.keys() - source_puts.keys(),
        changed,
    )
    expected = Counter(
        (
            row_key,
            *(sum(column[0] == row_key for column in diff) for diff in column_diffs),
        )
        for row_key in {column[0] for column in source_puts | target_puts}
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert (
            collect_rows(
                compare_rows(
                    create_cell_df(spark, source), create_cell_df(spark, target)
                ).drop("verdict")
            )
            == expected
        )


def test_comparison_plan_has_single_sort(spark):
    cells_df = create_cell_df(
        spark, [Cell(1, b"r", "f", b"q", 1), Cell(2, b"r", "f", b"q", 1, "Delete")]
    )
    comparison_df = compare_rows(cells_df, cells_df)
    assert count_plan_operators(comparison_df, "Sort") == 1
    assert comparison_df.collect() == []


def test_long_value_differs_from_its_own_digest(spark):
    values = b"v" * 600, hashlib.sha256(b"v" * 600).digest()
    source_df, target_df = (
        create_cell_df(spark, [Cell(1, b"r", "f", b"q", 1, "Put", value)])
        for value in values
    )
    assert compare_rows(source_df, target_df).collect() == [
        (b"r", "different", 0, 0, 1)
    ]
