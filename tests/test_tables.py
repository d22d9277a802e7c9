"""Check that cell table writes are atomic, idempotent and never overwrite another writer's data."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import StructType

from cellferry import CELL_SCHEMA, CellTable, Store
from cellferry.operators.profile import profile_stored_cells
from cellferry.operators.visibility import standing_cells
from cellferry.sources.files import (
    Draft,
    Location,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from cellferry.sources.inputs import SchemaMismatch
from cellferry.sources.parts import publish, read_latest
from tests.brute_force import Cell
from tests.helpers import (
    create_cell_df,
    collect_cells,
    count_cells_ignoring_seq,
    write_rows,
)

EXISTING_CELLS = [
    Cell(70, b"a", "f", b"q", 1, "Put", b"old"),
    Cell(80, b"b", "f", b"q", 1, "Put", b"kept"),
]
NEW_CELLS = [
    Cell(1, b"a", "f", b"q", 1, "Put", b"new"),
    Cell(2, b"a", "f", b"r", 1, "Put", None),
]


@pytest.fixture
def table(spark, folder) -> CellTable:
    table = CellTable(spark, folder / "table")
    table.put(create_cell_df(spark, EXISTING_CELLS))
    return table


def test_new_table_stores_cells_unchanged_as_plain_parquet(spark, table):
    assert collect_cells(table.read()) == Counter(EXISTING_CELLS)
    assert collect_cells(spark.read.parquet(table.location.path)) == Counter(
        EXISTING_CELLS
    )


def test_put_upserts_by_coordinate_regardless_of_seq(spark, table):
    load = table.put(create_cell_df(spark, NEW_CELLS))
    assert (load.counters.row_keys, load.counters.cells) == (1, 2)
    assert count_cells_ignoring_seq(
        collect_cells(standing_cells(table.read()))
    ) == count_cells_ignoring_seq([*NEW_CELLS, EXISTING_CELLS[1]])
    assert count_cells_ignoring_seq(
        collect_cells(table.read().where(load.wrote))
    ) == count_cells_ignoring_seq(NEW_CELLS)


def test_put_is_idempotent(spark, table):
    first_load = table.put(create_cell_df(spark, NEW_CELLS))
    stored_cells = collect_cells(table.read())
    assert (
        table.put(create_cell_df(spark, reversed(NEW_CELLS))).counters
        == first_load.counters
    )
    assert table.put(create_cell_df(spark, [])).counters.cells == 0
    assert collect_cells(table.read()) == stored_cells


def test_empty_value_is_not_duplicate_of_null(spark, table):
    table.put(create_cell_df(spark, NEW_CELLS))
    table.put(
        create_cell_df(spark, [NEW_CELLS[0], NEW_CELLS[1]._replace(cell_value=b"")])
    )
    assert (
        standing_cells(table.read()).where("qualifier = binary('r')").first().cell_value
        == b""
    )


def test_put_overrides_cells_appended_with_high_seq(spark, table):
    assert (
        table.append(create_cell_df(spark, [EXISTING_CELLS[0]._replace(seq=2**60)] * 2))
        == 2
    )
    table.put(create_cell_df(spark, NEW_CELLS))
    assert count_cells_ignoring_seq(
        collect_cells(standing_cells(table.read()))
    ) == count_cells_ignoring_seq([*NEW_CELLS, EXISTING_CELLS[1]])


def test_failed_put_leaves_table_unchanged(spark, table):
    names_before = table.location.names("*")
    failing_df = (
        create_cell_df(spark, NEW_CELLS)
        .repartition(2)
        .where(assert_true(col("seq") < 2).isNull())
    )
    with pytest.raises(PySparkException):
        table.put(failing_df)
    assert sorted(table.location.names("*")) == sorted(names_before)
    assert collect_cells(table.read()) == Counter(EXISTING_CELLS)


def test_retried_task_writes_each_cell_exactly_once(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionAbortedError("made-up loss of an executor")

    table.put(
        create_cell_df(spark, NEW_CELLS).mapInArrow(fail_first_attempt, CELL_SCHEMA)
    )
    assert count_cells_ignoring_seq(
        collect_cells(table.read()).elements()
    ) == count_cells_ignoring_seq(EXISTING_CELLS + NEW_CELLS)


def test_put_raises_on_seq_overflow(spark, table):
    table.append(create_cell_df(spark, [EXISTING_CELLS[0]._replace(seq=2**63 - 1)]))
    with pytest.raises(PySparkException, match="no seq numbers left"):
        table.put(create_cell_df(spark, NEW_CELLS))


def test_writes_to_working_copy_and_original_are_isolated(spark, table, folder):
    working_copy = table.working_copy(folder / "copy")
    working_copy.put(create_cell_df(spark, NEW_CELLS[:1]))
    table.put(create_cell_df(spark, NEW_CELLS[1:]))
    assert count_cells_ignoring_seq(
        collect_cells(CellTable(spark, folder / "copy").read())
    ) == count_cells_ignoring_seq(EXISTING_CELLS + NEW_CELLS[:1])
    assert count_cells_ignoring_seq(
        collect_cells(table.read())
    ) == count_cells_ignoring_seq(EXISTING_CELLS + NEW_CELLS[1:])
    with pytest.raises(FileExistsError):
        table.working_copy(folder / "copy")


def test_single_file_table_is_read_only(spark, tmp_path):
    write_rows(tmp_path / "cells.parquet", EXISTING_CELLS)
    external_table = CellTable(spark, tmp_path / "cells.parquet")
    with pytest.raises(PermissionError, match="working copy"):
        external_table.put(create_cell_df(spark, NEW_CELLS))
    assert collect_cells(external_table.read()) == Counter(EXISTING_CELLS)


@pytest.mark.parametrize("folders", [[], ["family"]])
def test_put_to_external_directory_is_visible_to_plain_parquet_readers(
    spark, folder, folders
):
    create_cell_df(spark, EXISTING_CELLS).write.partitionBy(*folders).parquet(
        (folder / "foreign").path
    )
    assert (
        CellTable(spark, folder / "foreign")
        .put(create_cell_df(spark, NEW_CELLS))
        .counters.cells
        == 2
    )
    parquet_df = spark.read.parquet((folder / "foreign").path)
    assert count_cells_ignoring_seq(
        collect_cells(standing_cells(parquet_df))
    ) == count_cells_ignoring_seq([*NEW_CELLS, EXISTING_CELLS[1]])


@pytest.mark.parametrize("lacking", ["cell_type", "cell_value"])
def test_read_raises_if_any_file_is_missing_a_column(spark, tmp_path, lacking):
    schema = StructType([field for field in CELL_SCHEMA if field.name != lacking])
    write_rows(tmp_path / "a table/1.parquet", EXISTING_CELLS)
    write_rows(
        tmp_path / "a table/2.parquet",
        [[getattr(NEW_CELLS[0], name) for name in schema.names]],
        schema,
    )
    with pytest.raises(SchemaMismatch, match=f"{lacking} is missing"):
        CellTable(spark, tmp_path / "a table").read()


def test_read_raises_on_schema_mismatch_or_missing_table(spark, folder):
    invalid_df = (
        create_cell_df(spark, EXISTING_CELLS)
        .drop("seq")
        .withColumn("ts", col("ts").cast("string"))
    )
    invalid_df.write.parquet((folder / "misfit").path)
    with pytest.raises(SchemaMismatch, match="seq is missing.*ts is string"):
        CellTable(spark, folder / "misfit").read()
    with pytest.raises(FileNotFoundError):
        CellTable(spark, folder / "absent").read()


def test_profile_raises_on_null_required_field(spark):
    with pytest.raises(PySparkException, match="required field"):
        profile_stored_cells(
            create_cell_df(
                spark, [*EXISTING_CELLS, NEW_CELLS[0]._replace(qualifier=None)]
            )
        ).collect()


def test_newly_created_table_is_empty(spark, folder):
    table = CellTable(spark, folder / "table")
    table.create()
    assert (
        table.is_new() and table.read().schema == CELL_SCHEMA and table.read().isEmpty()
    )


def test_second_concurrent_writer_to_same_part_fails(folder):
    with Draft(folder) as first, Draft(folder) as second:
        (first.folder / "note").write_json("first")
        (second.folder / "note").write_json("second")
        first.publish(folder / "part")
        with pytest.raises(FileExistsError):
            second.publish(folder / "part")
    assert folder.names("*") == ["part"]
    assert (folder / "part/note").read_json() == "first"


def test_republishing_adds_new_version_and_retains_previous(spark, folder):
    first_version = publish(create_cell_df(spark, EXISTING_CELLS), folder)
    publish(create_cell_df(spark, NEW_CELLS), folder)
    assert collect_cells(first_version.rows) == Counter(EXISTING_CELLS)
    assert collect_cells(read_latest(folder)) == Counter(NEW_CELLS)


@pytest.mark.parametrize(
    "name", ["", "..", "../other", "/etc", "hdfs:x", "_draft", "t*"]
)
def test_store_rejects_unsafe_table_names(spark, folder, name):
    with pytest.raises(ValueError, match="table name"):
        Store(spark, folder).table(name)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_file = Location(spark, materialize(spark.range(3)).inputFiles()[0])
        assert inner_file.exists() and inner_file.absolute.startswith(
            get_shared_folder(spark).absolute
        )
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session).path == "hdfs:///shared"
