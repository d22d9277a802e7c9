"""Tests for copy options, the CLI, and the copy request queue."""

from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql.functions import lit

from cellferry import CELL_SCHEMA, CopyOptions, Store
from cellferry.cli import main
from cellferry.jobs.requests import SPLIT_REPORT_DIR, get_request_table, run_queue
from cellferry.settings import CLUSTER_PREFIX, HOME, session_settings
from cellferry.sources.inputs import (
    COPY_REQUEST_SCHEMA,
    REGION_SCHEMA,
    create_literal_df,
)
from cellferry.sources.parts import read_latest
from tests.brute_force import Cell, salt, deduplicate_cells
from tests.helpers import (
    create_cell_df,
    collect_cells,
    count_cells_ignoring_seq,
    collect_rows,
    write_rows,
)

POST_CELLS = [
    Cell(1, b"a", "old", b"q", 10, "Put", b"1"),
    Cell(2, b"a", "old", b"q", 20, "Put", b"2"),
    Cell(3, b"\xf0", "d", b"q", 30, "Put", b"3"),
]


@pytest.fixture
def home(spark, tmp_path) -> Iterator[Store]:
    write_rows(tmp_path / "home/posts.parquet", POST_CELLS)
    with session_settings(spark, {HOME: tmp_path / "home"}):
        yield Store(spark, tmp_path / "home")


@pytest.mark.parametrize(
    "values",
    [
        {"start_ts": 2, "end_ts": 1},
        {"versions": -1},
        {"salt_bytes": 5},
        {"salt_bytes": -1},
        {"start_row": "a"},
    ],
)
def test_rejects_invalid_options(values):
    with pytest.raises(ValueError):
        CopyOptions(**values)


def test_family_list_is_parsed_verbatim():
    options = CopyOptions(families="a:x, b,c:d:e,a:y,a")
    assert options.source_families == ["a", " b", "c"]
    assert options.renames == {"a": "y", "c": "d:e"}
    assert not options.merges_families
    assert CopyOptions(families="a:b,b").merges_families


def test_copy_reports_counts_and_is_idempotent(home, capsys):
    args = [
        "copy",
        "--starttime=15",
        "--families=old:meta",
        "--salt.bytes=1",
        "--new.name=copy",
        "posts",
    ]
    assert main(args) == 0 and main(args) == 0
    assert capsys.readouterr().out == "1 rows, 1 cells\n" * 2
    expected = POST_CELLS[1]._replace(row_key=salt(b"a", 1) + b"a", family="meta")
    assert collect_cells(home.cells("copy")) == Counter([expected])


@pytest.mark.parametrize(
    ("args", "complaint"),
    [
        ([], "usage:"),
        (["copy", "--help"], "usage:"),
        (["copy", "posts"], "--new.name must"),
        (["copy", "--salt.bytes=5", "--new.name=copy", "posts"], "--salt.bytes takes"),
        (
            ["copy", "--starttime=9", "--endtime=8", "--new.name=copy", "posts"],
            "lies after",
        ),
        (["copy", "--new.name=copy", "absent"], "there is no table"),
        (
            ["copy", "--new.name=copy", "--zk.quorum=nowhere.example", "posts"],
            "unknown cluster",
        ),
    ],
)
def test_invalid_args_exit_with_1_and_write_nothing(home, capsys, args, complaint):
    assert main(args) == 1
    assert complaint in capsys.readouterr().err
    assert home.root.names("*") == ["posts.parquet"]


@pytest.mark.parametrize(
    "address", ["--zk.quorum=a.example,b.example", "--peer.adr=b.example:2181:/store"]
)
def test_copy_resolves_peer_cluster_by_address(spark, home, tmp_path, address):
    with session_settings(
        spark, {CLUSTER_PREFIX + "b.example": (tmp_path / "peer").as_uri()}
    ):
        assert main(["copy", address, "--new.name=posts", "posts"]) == 0
    assert collect_cells(Store(spark, tmp_path / "peer").cells("posts")) == Counter(
        POST_CELLS[1:]
    )


def test_end_time_without_start_time_is_ignored_with_warning(home, caplog):
    assert main(["copy", "--endtime=15", "--new.name=copy", "posts"]) == 0
    assert "ignored" in caplog.text
    assert collect_cells(home.cells("copy")) == Counter(POST_CELLS[1:])


def test_region_split_report_uses_unsalted_regions(home, tmp_path):
    write_rows(
        tmp_path / "home/table_regions.parquet",
        [(7, "posts", b"", b"", None)],
        REGION_SCHEMA,
    )
    assert (
        main(["copy", "--region.split=2", "--salt.bytes=4", "--new.name=copy", "posts"])
        == 0
    )
    report_df = read_latest(home.locate("copy") / SPLIT_REPORT_DIR).select(
        "region_id", "piece", "put_rows"
    )
    assert collect_rows(report_df) == Counter([(7, 0, 0), (7, 1, 1), (7, 2, 1)])


def test_clone_passes_verification_until_modified(home):
    assert main(["clone", "posts", "clone"]) == 0
    assert main(["verify", "posts", "clone", "report"]) == 0
    assert main(["probe", "clone"]) == 0
    assert main(["verify", "posts", "clone", "report"]) == 1
    assert collect_rows(read_latest(home.locate("report"))) == Counter(
        [(bytes(4), "only_target")]
    )


def test_check_validates_target_using_copy_options(spark, home):
    args = [
        "--families=old:meta",
        "--versions=2",
        "--stoprow=b",
        "--salt.bytes=2",
        "--new.name=copy",
        "posts",
    ]
    assert main(["copy", *args]) == 0 and main(["check", "report", *args]) == 0
    modified_cell = POST_CELLS[0]._replace(
        row_key=salt(b"a", 2) + b"a", family="meta", cell_value=None
    )
    home.table("copy").put(create_cell_df(spark, [modified_cell]))
    assert main(["check", "report", *args]) == 1
    assert collect_rows(read_latest(home.locate("report"))) == Counter(
        [(*modified_cell[1:6], "changed", b"1", None)]
    )


def test_copy_to_catalog_table_preserves_schema_and_unrelated_cells(
    spark, home, tmp_path
):
    existing_cells = [
        POST_CELLS[1]._replace(seq=50, cell_value=b"stale"),
        Cell(60, b"own", "d", b"q", 1),
    ]
    existing_df = create_cell_df(spark, existing_cells).select(
        lit(7).alias("note"), *reversed(CELL_SCHEMA.names)
    )
    existing_df.write.saveAsTable("served_posts", path=str(tmp_path / "served"))
    existing_df.drop("ts").write.saveAsTable(
        "misfit_posts", path=str(tmp_path / "misfit")
    )
    assert (
        main(["copy", "--new.name=default.served_posts", home.locate("posts").path])
        == 0
    )
    assert spark.table("served_posts").columns == existing_df.columns
    assert count_cells_ignoring_seq(
        deduplicate_cells(collect_cells(spark.table("served_posts")))
    ) == count_cells_ignoring_seq([*POST_CELLS[1:], existing_cells[1]])
    assert main(["copy", "--new.name=misfit_posts", "served_posts"]) == 1
    assert spark.table("misfit_posts").count() == 2


def test_builtin_queries_are_listed_and_run_by_name(home, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "cell_scan: " in capsys.readouterr().out
    write_rows(tmp_path / "home/source_cells.parquet", POST_CELLS)
    assert main(["query", "cell_scan", "result"]) == 0
    assert read_latest(home.locate("result")).count() == len(POST_CELLS)


def test_failed_request_writes_nothing_and_does_not_block_queue(spark, home, folder):
    request_args = [
        ["--new.name=t", "lost"],
        ["--new.name=t", "posts"],
        ["--new.name=t", "secret"],
        ["-h"],
    ]
    requests_df = create_literal_df(spark, enumerate(request_args), COPY_REQUEST_SCHEMA)
    results = sorted(
        run_queue(requests_df, home, ["posts", "lost"], folder / "out").collect()
    )
    assert [row[:4] for row in results] == [
        (0, 1, None, None),
        (1, 0, 2, 2),
        (2, 1, None, None),
        (3, 1, None, None),
    ]
    assert [bool(row.message) for row in results] == [True, False, True, True]
    assert (folder / "out").names("request_*") == ["request_1"]
    assert collect_cells(get_request_table(folder / "out", 1).read()) == Counter(
        POST_CELLS[1:]
    )
