"""Write and read indexed WARC archives.

The writer stores the file, offset, length, URL and digest of every record in a Parquet index. A reader
first selects from that index with any Spark filter or join. The selected entries are sorted by file
and offset, and nearby entries are coalesced into one byte-range read. Fetching a few pages therefore
takes a few small reads, while a full archive is read sequentially.

Tasks access the files through PyArrow, so an archive must be on a file system that both PyArrow and
Spark support.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    floor,
    length,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cellferry.llm.batches import iter_slices, to_valid_utf8
from cellferry.llm.frames import max_per_key
from cellferry.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    RESPONSE,
    REVISIT,
    CorruptRecordError,
    serialize_record,
    payload_digest,
    target_uri,
    parse_record,
)
from cellferry.sources.files import Draft, Location

INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "response_id": pa.string(),
    }
)

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "response_id": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

MAX_FILE_BYTES = 1 << 30

# Reading through a gap up to this size is cheaper than issuing another request.
MAX_GAP_BYTES = 64 << 10

# Maximum size of one read, unless a single record is larger. Files are split across tasks in ranges of this size.
MAX_READ_BYTES = 4 << 20

_BATCH_ROWS = 2048


class WarcArchive:
    """A folder of ``.warc.gz`` files with their index."""

    def __init__(self, folder: Location):
        self.folder = folder

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        parent: Location,
        name: str,
        *,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        max_file_bytes: int = MAX_FILE_BYTES,
    ) -> "WarcArchive":
        """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder.

        The payload is the full HTML in UTF-8; null is treated as empty. Identical payloads of at least
        ``min_revisit_bytes`` are deduplicated: exactly one row is written as a response, the one with
        the largest id and then the largest URL, with nulls sorting lowest. The other rows, including
        duplicates of that row, are written as revisits that refer to it. Null ids and URLs are read
        back as null. Other columns are ignored, and empty input produces an empty archive.

        The completed folder is published with a single rename. Writes are idempotent: a retried task
        overwrites its files with identical bytes.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        with Draft(parent) as staging:
            staging.folder.make_folder()
            writer = _WarcWriter(_to_uri(staging.folder), date, max_file_bytes)
            captures_df = _deduplicate_captures(
                pages, min_revisit_bytes
            ).sortWithinPartitions("key")
            index_df = captures_df.mapInArrow(
                writer.write, from_arrow_schema(INDEX_SCHEMA)
            )
            index_df.write.parquet((staging.folder / "index").path)
            staging.publish(parent / name)
        return cls(parent / name)

    def index(self) -> DataFrame:
        """Return the index, with one row per record. ``response_id`` identifies the record storing its payload."""
        return self.folder.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            (self.folder / "index").path
        )

    def records(self, entries_df: DataFrame) -> DataFrame:
        """Read the records for the given index entries and validate them against those entries.

        A response's size and digest are computed from the bytes read. A revisit has no ``payload``
        and reports the size and digest of the page it ``refers_to``. A corrupt record fails the job.
        """
        folder_uri = _to_uri(self.folder)
        sorted_df = (
            entries_df.select(
                "file", "offset", "length", "url", "payload_digest", "page_id"
            )
            .repartition("file", floor(col("offset") / MAX_READ_BYTES))
            .sortWithinPartitions("file", "offset")
        )
        return sorted_df.mapInArrow(
            lambda batches: _read_record_batches(folder_uri, batches),
            from_arrow_schema(RECORD_SCHEMA),
        )

    def pages(self, entries_df: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for the given index entries, including revisits.

        Each response is read once, regardless of how many entries refer to it.
        """
        responses_df = self.index().where(col("record_type") == RESPONSE)
        referenced_df = responses_df.join(
            entries_df.select("response_id").distinct(), "response_id"
        )
        bodies_df = self.records(referenced_df).select(
            "response_id", col("payload").cast("string").alias("html")
        )
        return (
            entries_df.select("page_id", "url", "response_id")
            .join(bodies_df, "response_id")
            .drop("response_id")
        )


def _to_uri(folder: Location) -> str:
    return quote(folder.absolute, safe=":/@")


def _deduplicate_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the distinct rows with their ``copies`` count and, if eligible for revisits, their ``original``.

    Originals are selected using digests. Payloads are shuffled only by a hash of the whole row, so
    even a payload shared by a third of the table does not cause skew.
    """
    rows_df = pages.select(
        col("page_id").cast("long"),
        to_valid_utf8("url").alias("url"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    rows_df = rows_df.withColumn(
        "key", unhex(sha2(to_json(struct("content", "page_id", "url")), 256))
    )
    eligible_df = (
        rows_df.where(length("payload") >= min_revisit_bytes)
        .select("content", "page_id", "url", "key")
        .distinct()
    )
    originals_df = max_per_key(
        eligible_df, "content", struct("page_id", "url", "key").alias("original")
    )
    distinct_df = rows_df.groupBy("key").agg(
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("page_id", "url", "payload")),
    )
    return distinct_df.join(
        eligible_df.join(originals_df, "content").select("key", "original"),
        "key",
        "left",
    )


@dataclass(frozen=True)
class _WarcWriter:
    """Writes one task's records to files, naming each file by the hash of its first record."""

    folder: str
    date: str
    max_file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            row
            for batch in batches
            for row_slice in iter_slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        records = chain.from_iterable(map(self._records, captures))
        entries = chain.from_iterable(
            self._fill_file(first_record, records) for first_record in records
        )
        for entry_batch in batched(entries, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(entry_batch), INDEX_SCHEMA)

    def _fill_file(
        self, first_record: tuple[bytes, dict], remaining: Iterator[tuple[bytes, dict]]
    ) -> Iterator[dict]:
        """Write records until the file reaches ``max_file_bytes``, and yield their index entries."""
        fs, folder = FileSystem.from_uri(self.folder)
        name = f"{hashlib.sha256(first_record[0]).hexdigest()[:32]}.warc.gz"
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
        offset = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for gzip_member, entry in chain([first_record], remaining):
                stream.write(gzip_member)
                yield entry | {
                    "file": name,
                    "offset": offset,
                    "length": len(gzip_member),
                }
                offset += len(gzip_member)
                if offset >= self.max_file_bytes:
                    break
        fs.move(temp_path, f"{folder}/{name}")

    def _records(self, capture: dict) -> Iterator[tuple[bytes, dict]]:
        """Yield the compressed record and index entry for each copy of a row."""
        payload = capture["payload"]
        original = capture["original"]
        entry = {
            "page_id": capture["page_id"],
            "url": capture["url"],
            "payload_digest": payload_digest(payload),
        }
        for copy_index in range(capture["copies"]):
            record_id = self._record_id(capture["key"], copy_index)
            response_id = self._record_id(original["key"], 0) if original else record_id
            record_type = RESPONSE if record_id == response_id else REVISIT
            fields = {
                "WARC-Type": record_type,
                "WARC-Record-ID": record_id,
                "WARC-Date": self.date,
                "WARC-Target-URI": target_uri(capture["url"]),
                "WARC-Payload-Digest": f"sha1:{entry['payload_digest']}",
                "WARC-Page-ID": capture["page_id"],
            }
            if record_type == REVISIT:
                fields |= {
                    "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
                    "WARC-Refers-To": response_id,
                    "WARC-Refers-To-Target-URI": target_uri(original["url"]),
                    "WARC-Refers-To-Date": self.date,
                    "WARC-Refers-To-Page-ID": original["page_id"],
                }
            gzip_member = serialize_record(
                fields, len(payload), payload if record_type == RESPONSE else b""
            )
            yield gzip_member, entry | {
                "record_type": record_type,
                "response_id": response_id,
            }

    def _record_id(self, key: bytes, copy_index: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.date}/{key.hex()}/{copy_index}').urn}>"


def coalesce_reads(
    entries: Iterable[dict],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[list[dict]]:
    """Group index entries into single byte-range reads. The entries must be sorted by file and offset."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - _end(group[-1]) > max_gap
            or _end(entry) - group[0]["offset"] > max_read
            or len(group) == _BATCH_ROWS
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _read_record_batches(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(folder_uri)
    for group in coalesce_reads(
        entry for batch in batches for entry in batch.to_pylist()
    ):
        read_start = group[0]["offset"]
        with fs.open_input_file(f"{folder}/{group[0]['file']}") as stream:
            data = stream.read_at(_end(group[-1]) - read_start, read_start)
        rows, batch_bytes = [], 0
        for entry in group:
            rows.append(
                _parse_and_validate_record(
                    entry, data[entry["offset"] - read_start : _end(entry) - read_start]
                )
            )
            batch_bytes += len(rows[-1]["payload"] or b"")
            if batch_bytes >= MAX_READ_BYTES or entry is group[-1]:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, batch_bytes = [], 0


def _parse_and_validate_record(entry: dict, gzip_member: bytes) -> dict:
    fields, http_fields, body = parse_record(gzip_member)
    is_response = fields["WARC-Type"] == RESPONSE
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    digest = (
        payload_digest(body)
        if is_response
        else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    )
    actual = (page_id, fields["WARC-Target-URI"], digest)
    if actual != (entry["page_id"], target_uri(entry["url"]), entry["payload_digest"]):
        raise CorruptRecordError(
            f"{entry['file']} at {entry['offset']} is not the record that the index describes"
        )
    return {
        "page_id": page_id,
        "url": entry["url"],
        "record_type": fields["WARC-Type"],
        "response_id": fields["WARC-Record-ID" if is_response else "WARC-Refers-To"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(body) if is_response else int(http_fields["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": body if is_response else None,
    }
