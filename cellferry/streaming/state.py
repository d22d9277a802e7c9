"""Streaming state stored as Parquet tables with one partition per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, length, lit, row_number, when
from pyspark.sql.types import BooleanType, StructType

from cellferry.sources.files import Draft, Location
from cellferry.sources.inputs import LONG, create_literal_df, schema_of
from cellferry.sources.parts import get_part_location, list_part_numbers

_STATE_FILE = "_state.json"

# Maximum rows per Parquet page. A key lookup in a sorted file reads one page.
_PAGE_ROWS = 512

# Limits on the number and length of row keys pushed down to a scan as equality predicates.
_MAX_IN_LIST_KEYS = 256
_MAX_IN_LIST_KEY_BYTES = 4096


def filter_to_batch_range(df: DataFrame, batch: DataFrame, col_name: str) -> DataFrame:
    """Filter ``df`` to rows between the batch's minimum and maximum value of a column.

    The bounds are pushed down as literals, so Parquet can skip data outside the batch's range.
    """
    return df.where(_batch_range_predicate(batch, col_name))


def batch_row_key_predicate(batch: DataFrame) -> Column:
    """Build a predicate that matches every ``row_key`` in the batch, for page skipping in sorted files.

    Uses equality predicates for small batches and falls back to a min/max range otherwise.
    """
    short_key = when(length("row_key") <= _MAX_IN_LIST_KEY_BYTES, col("row_key"))
    keys = [
        key for (key,) in batch.select(short_key).distinct().take(_MAX_IN_LIST_KEYS + 1)
    ]
    if len(keys) > _MAX_IN_LIST_KEYS or None in keys:
        return _batch_range_predicate(batch, "row_key")
    # Use OR because Parquet's page index would only use the minimum and maximum of a long IN list.
    return expr(" OR ".join(f"row_key = X'{key.hex()}'" for key in keys) or "false")


def _batch_range_predicate(batch: DataFrame, col_name: str) -> Column:
    min_value, max_value = batch.agg(F.min(col_name), F.max(col_name)).first()
    return col(col_name).between(lit(min_value), lit(max_value))


class BatchStateStore:
    """Stores at most one partition per micro-batch, with files sorted by ``order`` for fast lookups."""

    def __init__(self, folder: Location, schema: StructType, order: Sequence[str] = ()):
        self.folder = folder
        self.schema = schema
        self.order = order

    def batch_ids(self) -> list[int]:
        return list_part_numbers(self.folder)

    def has(self, batch_id: int) -> bool:
        return get_part_location(self.folder, batch_id).exists()

    def write(self, batch_id: int, rows: DataFrame) -> None:
        typed = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        writer = typed.write
        if self.order:
            writer = typed.sortWithinPartitions(*self.order).write.option(
                "parquet.page.row.count.limit", _PAGE_ROWS
            )
        with Draft(self.folder) as staging:
            writer.parquet(staging.folder.path)
            staging.publish(get_part_location(self.folder, batch_id))

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        spark = self.folder.spark
        if not batch_ids:
            return create_literal_df(spark, [], self.schema)
        paths = (
            get_part_location(self.folder, batch_id).path for batch_id in batch_ids
        )
        return spark.read.schema(self.schema).parquet(*paths)


def deduplicate_batch(batch: DataFrame, previous_writes: DataFrame | None) -> DataFrame:
    """Return the batch's distinct writes, excluding any whose ``seq`` appears in ``previous_writes``."""
    writes = batch.distinct()
    if previous_writes is None:
        return writes
    return writes.join(
        filter_to_batch_range(previous_writes, batch, "seq").select("seq"),
        "seq",
        "left_anti",
    )


class DeduplicationLog:
    """Records each distinct write in a feed to detect duplicate deliveries."""

    def __init__(self, folder: Location, schema: StructType):
        self._parts = BatchStateStore(folder, schema)

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the writes from previous batches, or ``None`` for the first batch."""
        previous_ids = [
            stored_id for stored_id in self._parts.batch_ids() if stored_id < batch_id
        ]
        return self._parts.read(previous_ids) if previous_ids else None

    def admit(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the writes first seen in this batch."""
        if not self._parts.has(batch_id):
            self._parts.write(batch_id, deduplicate_batch(batch, self.before(batch_id)))
        return self._parts.read([batch_id])


class KeyedState:
    """A merge-on-read table with one row per key, where each batch writes only its changed rows.

    Every ``snapshot_every``-th batch writes a full snapshot instead, so a reader merges at most that
    many partitions. Batch IDs must be consecutive, as Spark's are.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        key: Sequence[str],
        snapshot_every: int = 64,
    ):
        internal_fields = schema_of(batch_id=LONG, removed=BooleanType())
        self._parts = BatchStateStore(
            folder, StructType([*schema, *internal_fields]), order=key
        )
        self._fields = schema.names
        self._key = key
        self._snapshot_every = snapshot_every
        if not (metadata_file := folder / _STATE_FILE).exists():
            metadata_file.write_json(
                {
                    "schema": schema.jsonValue(),
                    "key": key,
                    "snapshot_every": snapshot_every,
                }
            )

    @classmethod
    def open(cls, folder: Location) -> "KeyedState":
        """Open an existing state table from its stored metadata, independently of the job that writes it."""
        metadata = (folder / _STATE_FILE).read_json()
        return cls(
            folder,
            StructType.fromJson(metadata["schema"]),
            metadata["key"],
            metadata["snapshot_every"],
        )

    def has(self, batch_id: int) -> bool:
        """Return whether this batch's update has been committed."""
        return self._parts.has(batch_id)

    def read(self) -> DataFrame:
        """Return the current rows. Filters and semi-joins on the key are pushed down below the merge."""
        batch_ids = self._recent_batch_ids()
        rows = self._parts.read(batch_ids)
        return (self._latest(rows) if len(batch_ids) > 1 else rows).select(
            *self._fields
        )

    def update(
        self, batch_id: int, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removed``, then upsert ``rows``."""
        changes = rows.withColumn("removed", lit(False))
        if removed is not None:
            tombstones = removed.select(*self._key, lit(True).alias("removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.apply(batch_id, changes)

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Apply ``changes``, deleting the keys flagged ``removed`` and upserting the other rows."""
        changes = changes.withColumn("batch_id", lit(batch_id))
        if batch_id % self._snapshot_every == 0:
            if previous_ids := self._recent_batch_ids():
                changes = self._latest(
                    changes.unionByName(self._parts.read(previous_ids))
                )
            changes = changes.where(~col("removed"))
        self._parts.write(batch_id, changes)

    def _recent_batch_ids(self) -> list[int]:
        """Return the IDs of the latest full snapshot and all subsequent batches."""
        batch_ids = self._parts.batch_ids()
        snapshot_id = (
            max(batch_ids, default=0) // self._snapshot_every * self._snapshot_every
        )
        return [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]

    def _latest(self, rows: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self._key).orderBy(
            desc("batch_id"), "removed"
        )
        ranked = rows.withColumn("_place", row_number().over(latest_first))
        return ranked.where("_place = 1").where("NOT removed").drop("_place")
