"""Check that streaming jobs match batch results regardless of micro-batch boundaries, duplicates or restarts."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cellferry import CELL_SCHEMA, CellTable, CopyOptions, Location, Store
from cellferry.operators.visibility import last_writes
from cellferry.queries import streams_sql
from cellferry.queries.move import MOVED_FAMILIES, SLIM_FAMILIES, select_output
from cellferry.sources.inputs import (
    BYTES,
    EDIT_SCHEMA,
    LONG,
    create_literal_df,
    schema_of,
)
from cellferry.sources.layouts import SORTED_LAYOUT
from cellferry.sources.parts import read_latest
from cellferry.streaming.job import StreamJob, read_stream
from cellferry.streaming.monitors import (
    FeedProgressMonitor,
    HotRegionMonitor,
    PutMatcher,
)
from cellferry.streaming.replication import EditForwarder, Replica
from cellferry.streaming.state import KeyedState, batch_row_key_predicate
from cellferry.streaming.versions import LatestVersions
from tests.brute_force import Cell
from tests.helpers import create_cell_df, read_rows, collect_rows, run_sql, write_rows

NUM_BATCHES = 3


def loaded_replica(location: Location, store: Store) -> Replica:
    replica = Replica(CellTable(store.spark, location))
    replica.load(store.cells("source_cells"))
    return replica


def forwarder(location: Location, store: Store) -> EditForwarder:
    return EditForwarder(
        CellTable(store.spark, location),
        CopyOptions(families=SLIM_FAMILIES, salt_bytes=2),
    )


# Job name -> (job factory, input tables, reference SQL for the final result).
JOBS = {
    "forwarder": (forwarder, ["edit_log"], streams_sql.STREAM_COPY),
    "replica": (loaded_replica, ["edit_log"], streams_sql.STREAM_CATCH_UP),
    "latest versions": (
        lambda location, store: LatestVersions(location, 3),
        ["source_cells"],
        streams_sql.STREAM_LATEST_VERSIONS,
    ),
    "progress": (
        lambda location, store: FeedProgressMonitor(location),
        ["edit_log"],
        streams_sql.STREAM_COPY_PROGRESS,
    ),
    "hot regions": (
        lambda location, store: HotRegionMonitor(
            location, store.regions("target_cells")
        ),
        ["edit_log"],
        streams_sql.STREAM_HOT_REGIONS,
    ),
    "put matcher": (
        lambda location, store: PutMatcher(location, MOVED_FAMILIES),
        ["source_cells", "target_cells"],
        streams_sql.STREAM_VERIFY,
    ),
}


def get_table_schema(table_name: str):
    return EDIT_SCHEMA if table_name == "edit_log" else CELL_SCHEMA


def write_input_batch(
    tables_dir: str, table_name: str, batch_index: int, input_dir: Path
) -> None:
    """Write one batch of a table to the stream input directory, plus duplicates sampled from all batches."""
    rows = [tuple(row.values()) for row in read_rows(tables_dir, table_name)]
    batch_rows = rows[batch_index::NUM_BATCHES] + random.Random(batch_index).sample(
        rows, 50
    )
    write_rows(
        input_dir / table_name / f"{batch_index}.parquet",
        batch_rows,
        get_table_schema(table_name),
    )


def fail_before_commit(job: StreamJob) -> StreamJob:
    """Patch a job to fail after writing a batch but before Spark commits it to the checkpoint."""
    original_process = job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise ConnectionAbortedError("made-up crash")

    job.process = process_and_crash
    return job


@pytest.mark.parametrize(("make_job", "tables", "statement"), JOBS.values(), ids=JOBS)
def test_restarts_and_replays_do_not_change_result(
    spark, awkward_dir, folder, tmp_path, make_job, tables, statement
):
    store = Store(spark, awkward_dir)
    for batch_index in range(NUM_BATCHES):
        for table_name in tables:
            write_input_batch(awkward_dir, table_name, batch_index, tmp_path / "inbox")
        streams = [
            read_stream(folder / f"inbox/{table_name}", get_table_schema(table_name))
            for table_name in tables
        ]
        stream_df = PutMatcher.both(*streams) if len(streams) > 1 else streams[0]
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                fail_before_commit(make_job(folder / "job", store)).catch_up(stream_df)
        else:
            result_df = make_job(folder / "job", store).catch_up(stream_df)
    columns, expected = run_sql(awkward_dir, statement)
    assert collect_rows(select_output(result_df, *columns)) == Counter(expected)


def test_late_delete_markers_mask_puts_and_expose_previous_version(
    spark, either_plans, folder
):
    def make_put(seq: int, ts: int, qualifier: bytes = b"q") -> Cell:
        return Cell(seq, b"r", "f", qualifier, ts)

    batches = [
        (
            [
                make_put(1, 10),
                make_put(2, 20),
                make_put(3, 30),
                make_put(9, 20),
                make_put(4, 5, b"other"),
            ],
            {3, 4},
        ),
        (
            [
                Cell(5, b"r", "f", b"q", 30, "Delete"),
                Cell(6, b"r", "f", b"", 7, "DeleteFamily"),
            ],
            {9},
        ),
        ([make_put(7, 30), make_put(8, 20), make_put(10, 6, b"other")], {9}),
    ]
    job = LatestVersions(folder, versions=1)
    for batch_id, (cells, expected_seqs) in enumerate(batches):
        job.process(create_cell_df(spark, cells), batch_id)
        assert {row.seq for row in job.result().collect()} == expected_seqs


def test_keyed_state_is_consistent_across_snapshots(spark, folder):
    schema, rng, expected = schema_of(key=LONG, value=LONG), random.Random(0), {}
    state = KeyedState(folder, schema, ["key"], snapshot_every=3)
    for batch_id in range(5):
        deleted_keys, upserts = rng.sample(range(12), 4), dict.fromkeys(
            rng.sample(range(12), 4), batch_id
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        deletes_df = create_literal_df(
            spark, [(key,) for key in deleted_keys], schema[:1]
        )
        state.update(
            batch_id, create_literal_df(spark, upserts.items(), schema), deletes_df
        )
        assert collect_rows(state.read()) == Counter(expected.items())


def test_rows_scanned_for_small_batch_do_not_scale_with_state_size(spark, folder):
    schema = schema_of(row_key=BYTES)
    batch_df = create_literal_df(
        spark, [(b"%d" % i,) for i in range(1000, 10_000, 700)], schema
    )

    def count_scanned_rows(state_size: int) -> int:
        state = KeyedState(folder / str(state_size), schema, ["row_key"])
        state.update(
            0,
            spark.range(state_size, numPartitions=1).selectExpr(
                "binary(string(id)) AS row_key"
            ),
        )
        matched_df = state.read().where(batch_row_key_predicate(batch_df))
        assert collect_rows(matched_df) == collect_rows(batch_df)
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(300_000) < 1.5 * count_scanned_rows(30_000)


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [b"", b"\xff"],
        [b"a", b"k" * 5000],
        *([b"%d" % i for i in range(count)] for count in (256, 257)),
    ],
    ids=["no rows", "edge keys", "a long key", "the most named rows", "one row more"],
)
def test_batch_row_key_predicate_matches_all_batch_rows(spark, folder, keys):
    batch_df = create_literal_df(
        spark, [(key,) for key in keys], schema_of(row_key=BYTES)
    )
    state = KeyedState(folder, batch_df.schema, ["row_key"])
    state.update(0, batch_df)
    assert collect_rows(
        state.read().where(batch_row_key_predicate(batch_df))
    ) == collect_rows(batch_df)


def test_running_job_processes_new_table_loads(spark, folder):
    source = CellTable(spark, folder / "source")
    cells = [Cell(1, b"r", "f", b"q", 1)]
    source.create()
    job = EditForwarder(CellTable(spark, folder / "target"), CopyOptions())
    query = job.start(
        read_stream(source.location, CELL_SCHEMA), every="200 milliseconds"
    )
    try:
        source.put(create_cell_df(spark, cells))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.result()) == Counter(cells)


@pytest.mark.parametrize("last_seq", [9, 2**63 - 1])
def test_edit_overrides_snapshot_cell_regardless_of_seq(spark, folder, last_seq):
    snapshot = [
        (-5, b"a", b"stale"),
        (last_seq - 1, b"a", b"loaded"),
        (last_seq, b"b", b"loaded"),
    ]
    replica = Replica(CellTable(spark, folder / "replica"))
    replica.load(
        create_cell_df(
            spark,
            [Cell(seq, key, "f", b"", 1, "Put", value) for seq, key, value in snapshot],
        )
    )
    replica.process(
        create_cell_df(spark, [Cell(-7, b"b", "f", b"", 1, "Put", b"edit")]), 0
    )
    actual = collect_rows(replica.result().select("row_key", "cell_value", "origin"))
    assert actual == Counter([(b"a", b"loaded", "snapshot"), (b"b", b"edit", "log")])
    assert replica.target.read().count() == 3


def test_replica_requires_initial_load_before_streaming(spark, awkward_dir, folder):
    edits_df = read_stream(Store(spark, awkward_dir).locate("edit_log"), EDIT_SCHEMA)
    with pytest.raises(RuntimeError, match="before following"):
        Replica(CellTable(spark, folder / "replica")).catch_up(edits_df)


def test_streamed_edits_and_batch_puts_share_write_order(spark, folder):
    table = CellTable(spark, folder / "table")
    job = EditForwarder(table, CopyOptions())

    def create_puts_df(value: bytes, **seq_by_key: int):
        cells = [
            Cell(seq, key.encode(), "f", b"", 1, "Put", value)
            for key, seq in seq_by_key.items()
        ]
        return create_cell_df(spark, cells)

    def read_latest_values() -> list[bytes]:
        return [
            row.cell_value
            for row in last_writes(table.read()).orderBy("row_key").collect()
        ]

    table.put(create_puts_df(b"copied", a=900, b=901, c=902))
    job.process(create_puts_df(b"edit", a=10, b=11), 0)
    assert read_latest_values() == [b"edit", b"edit", b"copied"]
    table.put(create_puts_df(b"repair", b=1, c=2))
    table.rewrite(last_writes, SORTED_LAYOUT)
    job.process(create_puts_df(b"replay", a=10, b=11), 0)
    job.process(create_puts_df(b"late", a=5, c=6), 1)
    assert read_latest_values() == [b"edit", b"repair", b"late"]
    job.process(create_puts_df(b"last", b=12, c=-3), 2)
    assert read_latest_values() == [b"edit", b"last", b"late"]


def test_streaming_read_of_working_copy_matches_batch_read(spark, folder, tmp_path):
    write_rows(
        tmp_path / "original.parquet",
        [Cell(1, b"a", "f", b"", 1), Cell(2, b"b", "f", b"", 1)],
    )
    table = CellTable(spark, tmp_path / "original.parquet").working_copy(
        folder / "copy"
    )
    table.put(create_cell_df(spark, [Cell(1, b"b", "f", b"", 1, "Put", b"new")]))
    for name in ("as loaded", "as rewritten"):
        job = EditForwarder(CellTable(spark, folder / name), CopyOptions())
        assert collect_rows(
            job.catch_up(read_stream(table.location, CELL_SCHEMA))
        ) == collect_rows(table.read())
        table.rewrite(last_writes, SORTED_LAYOUT)


def test_monitor_output_is_readable_without_job_instance(spark, awkward_dir, folder):
    store = Store(spark, awkward_dir)
    source_df, target_df = (
        read_stream(store.locate(name), CELL_SCHEMA)
        for name in ("source_cells", "target_cells")
    )
    unmatched_df = PutMatcher(folder / "matcher").catch_up(
        PutMatcher.both(source_df, target_df)
    )
    assert collect_rows(
        KeyedState.open(folder / "matcher/unmatched").read()
    ) == collect_rows(unmatched_df)
    job = HotRegionMonitor(folder / "regions", store.regions("target_cells"))
    hot_regions_df = job.catch_up(read_stream(store.locate("edit_log"), EDIT_SCHEMA))
    assert collect_rows(read_latest(folder / "regions/hot_regions")) == collect_rows(
        hot_regions_df
    )
