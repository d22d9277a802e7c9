"""Shared infrastructure for streaming jobs: file sources, checkpoints and triggers."""

from abc import ABC, abstractmethod
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cellferry.settings import STREAM_BATCH_MAX_BYTES
from cellferry.sources.files import Location, scratch_scope
from cellferry.sources.parts import PART
from cellferry.sources.tables import CellTable


def read_stream(location: Location, schema: StructType) -> DataFrame:
    """Read a Parquet directory or a single file as a stream of size-limited micro-batches.

    For a cell table, read the same data as :meth:`CellTable.read`, followed by each new load.
    """
    table = CellTable(location.spark, location)
    if not table.has_loads():
        return _read_file_stream(location, schema).select(*schema.names)
    load_number = regexp_extract("_metadata.file_path", rf".*/{PART}=(\d+)/", 1).cast(
        "long"
    )
    table_stream = _read_file_stream(location, schema).where(
        load_number >= table.first_load_number()
    )
    referenced_streams = (
        _read_file_stream(reference, schema) for reference in chain(*table.borrowed())
    )
    return reduce(
        DataFrame.unionByName,
        (df.select(*schema.names) for df in (table_stream, *referenced_streams)),
    )


def _read_file_stream(location: Location, schema: StructType) -> DataFrame:
    spark, path = location.spark, location.path
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", STREAM_BATCH_MAX_BYTES.get(spark)
    )
    if location.is_file():
        # The file source requires a directory or a glob, so match the single file with a glob.
        path = f"{path.removesuffix(location.name)}{{{location.name}}}"
    elif not location.names("family=*"):
        # Disable partition discovery so other subdirectories, such as cell table loads, add no columns.
        reader = reader.option("recursiveFileLookup", True)
    return reader.parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and all state in one directory.

    Input can arrive arbitrarily late, so state never expires. Each micro-batch's output is committed
    under its batch ID, so restarting a job on the same directory neither loses nor duplicates input.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter, project or aggregate the stream. For aggregations, each batch contains the updated rows."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one prepared micro-batch. Must be idempotent, as a batch can be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for the input processed so far."""

    def start(self, stream: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start the streaming query in the background with ``every`` as the trigger interval."""
        return self._writer(stream).trigger(processingTime=every).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the :meth:`result`."""
        self._writer(stream).trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(scratch_scope()(self.process))
        )
        return writer.option("checkpointLocation", (self.folder / "_checkpoint").path)
