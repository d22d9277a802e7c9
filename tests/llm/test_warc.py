"""Test WARC archive round trips, the on-disk format and indexed reads."""

import gzip
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from cellferry.llm.warc import WarcArchive, coalesce_reads
from cellferry.llm.warc_records import payload_digest
from cellferry.sources.files import Location
from tests.helpers import collect_rows
from tests.llm.corpus import create_df, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
PAGES = [
    (1, "https://a.example/1", "<p>même</p>"),
    (3, "https://a.example/3", "<p>même</p>"),
    (3, "https://a.example/3", "<p>même</p>"),
    (None, None, "<p>même</p>"),
    (4, "https://a.example/a b\r\nWARC-Type: forged", "WARC/1.1\r\n\r\n\x00"),
    (5, "https://a.example/5", None),
    (6, "", ""),
    (6, "https://a.example/long", generate_text(1, 300_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES, PAGE_SCHEMA), "payload", "offset", "content"
    )
    return WarcArchive.write(
        pages_df, Location(spark, tmp_path_factory.mktemp("web") / "a folder"), "crawl"
    )


def test_pages_round_trip_with_null_html_as_empty_string(archive):
    assert collect_rows(archive.pages(archive.index())) == Counter(
        (*page[:2], page[2] or "") for page in PAGES
    )
    assert collect_rows(
        archive.pages(archive.index().where("url = 'https://a.example/1'"))
    ) == Counter(PAGES[:1])


def test_deduplicates_payloads_keeping_max_page_id_as_response(archive):
    expected_types_and_refs = [
        ("revisit", 3),
        ("response", None),
        ("revisit", 3),
        ("revisit", 3),
        ("response", None),
        ("revisit", 6),
    ]
    expected_types_and_refs += [("response", None)] * 2
    payloads = [(html or "").encode() for _, _, html in PAGES]
    records_df = archive.records(archive.index())
    assert collect_rows(
        records_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    ) == Counter(
        (page[0], len(payload), payload_digest(payload), *type_and_ref)
        for page, payload, type_and_ref in zip(
            PAGES, payloads, expected_types_and_refs, strict=True
        )
    )
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_writes_valid_deterministic_warc_files(spark, folder, tmp_path):
    write_options = {
        "min_revisit_bytes": 1,
        "max_file_bytes": 1,
        "captured_at": datetime(2020, 1, 2, tzinfo=UTC),
    }
    for name in ("first", "second"):
        WarcArchive.write(
            create_df(spark, PAGES[:-1], PAGE_SCHEMA), folder, name, **write_options
        )
    first_files, second_files = (
        {f.name: f.read_bytes() for f in (tmp_path / name).glob("*.gz")}
        for name in ("first", "second")
    )
    assert first_files == second_files and len(first_files) == 7
    records = [gzip.decompress(content) for content in first_files.values()]
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
    assert sum(b"\r\nWARC-Type: revisit" in record for record in records) == 3


def test_read_fails_on_truncated_record(spark, folder, tmp_path):
    archive = WarcArchive.write(
        create_df(spark, PAGES[:1], PAGE_SCHEMA), folder, "crawl"
    )
    (file,) = (tmp_path / "crawl").glob("*.gz")
    # Truncate the file to simulate corruption.
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(PythonException, match="unreadable record"):
        archive.records(archive.index()).collect()


def test_coalesces_nearby_reads_within_gap_and_size_limits():
    file_offsets = [("a", 0), ("a", 10), ("a", 25), ("a", 35), ("a", 51), ("b", 61)]
    entries = [
        {"file": file, "offset": offset, "length": 10} for file, offset in file_offsets
    ]
    groups = coalesce_reads(entries, max_gap=5, max_read=40)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [35],
        [51],
        [61],
    ]


def test_empty_input_writes_empty_archive(spark, folder):
    archive = WarcArchive.write(create_df(spark, [], PAGE_SCHEMA), folder, "crawl")
    assert archive.records(archive.index()).collect() == []
