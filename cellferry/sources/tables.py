"""Cell tables backed by Parquet directories or the session catalog.

Writes are append-only: new cells get higher ``seq`` numbers and supersede those at the same coordinate.
The cost of a write therefore depends on the new cells rather than the table size, and any reader can
determine the write order from ``seq`` alone.

A table created by this library is a directory of *loads*. Each load is an atomically published, numbered
part that can include metadata. For external tables, created by other tools, files are appended in place.
"""

import logging
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    raise_error,
    try_add,
)
from pyspark.sql.types import StructType

from cellferry.model import CELL_FIELDS, CELL_SCHEMA
from cellferry.sources.files import Draft, Location
from cellferry.sources.inputs import check_columns, create_literal_df, read_parquet
from cellferry.sources.layouts import SORTED_LAYOUT, Layout
from cellferry.sources.parts import (
    next_part_location,
    get_part_location,
    list_part_numbers,
    list_parts,
)

log = logging.getLogger(__name__)

_TABLE_FILE = "_table.json"
_COUNTERS_FILE = "_counters.json"
_BATCH_FILE = "_batch.json"
_BASE_FILE = "_base.json"
_HIGHEST_SEQ_FILE = "_highest_seq.json"
_RECORDS_FOLDER = "_records"


@dataclass(frozen=True)
class Counters:
    """Statistics for one load. The ``seq`` bounds are ``None`` if the load is empty."""

    row_keys: int = 0
    cells: int = 0
    first_seq: int | None = None
    last_seq: int | None = None

    @staticmethod
    def aggregates() -> list[Column]:
        return [count_distinct("row_key"), count("*"), F.min("seq"), F.max("seq")]


@dataclass(frozen=True)
class Load:
    """The result of a write: its counters and the written cells, read back from the table."""

    counters: Counters
    cells: DataFrame

    @classmethod
    def of(cls, cells: DataFrame) -> "Load":
        return cls(Counters(*cells.agg(*Counters.aggregates()).first()), cells)

    @property
    def wrote(self) -> Column:
        """A predicate that matches the table cells written by this load."""
        if not self.counters.cells:
            return lit(False)
        return col("seq").between(self.counters.first_seq, self.counters.last_seq)


@dataclass(frozen=True)
class SideOutput:
    """Routes cells that match ``condition`` to the ``store`` callback instead of the table."""

    condition: Column
    store: Callable[[DataFrame], object]


class CellTable:
    """A path-based cell table. The path does not need to exist before the first write."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.location = Location(spark, path)

    def read(self) -> DataFrame:
        """Read a snapshot of all stored cells, without resolving versions or deletes."""
        if not self.location.exists():
            raise FileNotFoundError(f"there is no table at {self.location}")
        inherited, load_dirs = self._contents()
        dfs = [read_parquet(location, CELL_SCHEMA) for location in inherited]
        if load_dirs or not dfs:
            dfs.append(self.read_loads(load_dirs))
        return reduce(DataFrame.unionByName, dfs)

    def read_loads(
        self, load_dirs: Sequence[Location], schema: StructType = CELL_SCHEMA
    ) -> DataFrame:
        """Read directories written by this library, regardless of their layout."""
        if not load_dirs:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *map(str, load_dirs), recursiveFileLookup=True
        )

    def is_new(self) -> bool:
        """Return whether the table has never been written to. An empty load counts as a write."""
        return not any(self._contents())

    def has_loads(self) -> bool:
        """Return whether this is a directory of loads, rather than a missing or external table."""
        return (self.location / _TABLE_FILE).exists()

    def create(self) -> None:
        """Initialize an empty directory of loads if one does not already exist."""
        if self.location.is_vacant():
            self._describe([], [])
        elif not self.has_loads():
            raise PermissionError(
                f"{self.location} can't take this write; write to a working copy of it"
            )

    def working_copy(self, path: str | os.PathLike) -> "CellTable":
        """Create an independently writable shallow clone of this table.

        The clone references this table's files instead of copying them, so they must be retained until
        the clone has been compacted.
        """
        clone = CellTable(self.spark, path)
        if not self.location.exists():
            raise FileNotFoundError(f"there is no table at {self.location}")
        if not clone.location.is_vacant():
            raise FileExistsError(f"{clone.location} is not empty")
        clone._describe(*self._contents())
        return clone

    def put(
        self,
        cells: DataFrame,
        layout: Layout = SORTED_LAYOUT,
        *,
        records: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
        aside: SideOutput | None = None,
    ) -> Load:
        """Atomically add cells as the table's latest writes, creating the table if needed.

        ``cells`` must be unique by coordinate and type. An existing ``seq`` column is preserved
        for a new table and reassigned otherwise. Repeating the last write is a no-op.

        ``records`` maps names to functions that derive metadata rows from the written cells. These
        rows are committed together with the cells and can be read with :meth:`records`.

        For an external Parquet directory, files are appended with its existing partitioning, using
        Spark's commit protocol. Metadata records, side outputs and passthrough columns are not supported there.
        """
        is_cells_only = not (records or aside or layout.carried)
        if is_cells_only and not (
            self.has_loads() or self.location.is_file() or self.location.is_vacant()
        ):
            return _write_in_place(
                self,
                cells,
                lambda sequenced_df: self._add_files(layout.arrange(sequenced_df)),
            )
        self.create()
        target = next_part_location(self.location)
        is_new = self.is_new()
        if not is_new or "seq" not in cells.columns:
            cells = cells.withColumn("seq", _seq_above(self.highest_seq()))
        with Draft(self.location) as draft:
            staged_dir = self._write(cells, layout, draft, aside)
            schema = layout.schema_of(cells)
            load = Load.of(self.read_loads([staged_dir], schema))
            stored_load = (
                None
                if is_new or layout.folders or not is_cells_only
                else self._already_stored(load)
            )
            if stored_load is None:
                for name, build_records in (records or {}).items():
                    build_records(load.cells).write.parquet(
                        (staged_dir / _RECORDS_FOLDER / name).path
                    )
                (staged_dir / _COUNTERS_FILE).write_json(asdict(load.counters))
                draft.publish(target, staged_dir)
                stored_load = Load(load.counters, self.read_loads([target], schema))
        log.info(
            "%s: %d row keys written, %d cells",
            self,
            load.counters.row_keys,
            load.counters.cells,
        )
        return stored_load

    def start_with(
        self, draft: Draft, staged_dir: Location, counters: Counters
    ) -> None:
        """Publish a staged directory as the first load. The directory may be missing if the load is empty."""
        if not self.is_new():
            raise FileExistsError(f"{self} is not a new table")
        self.create()
        (staged_dir / _COUNTERS_FILE).write_json(asdict(counters))
        draft.publish(next_part_location(self.location), staged_dir)

    def append(
        self,
        cells: DataFrame,
        batch_id: int | None = None,
        *,
        note: Any = None,
        highest_seq: int | None = None,
    ) -> int:
        """Append cells as is, preserving ``seq`` and duplicates, and return the number written.

        Does not shuffle. Streaming callers pass ``batch_id`` so that replayed batches are skipped. They
        can also attach a ``note`` for :meth:`batches` and record the table's new ``highest_seq``.
        """
        self.create()
        if batch_id is not None and self.has_batch(batch_id):
            return 0
        target = next_part_location(self.location)
        observation = Observation()
        observed_df = cells.select(*CELL_FIELDS).observe(
            observation, count("*").alias("cells")
        )
        with Draft(self.location) as draft:
            observed_df.write.parquet(draft.folder.path)
            if batch_id is not None:
                (draft.folder / _BATCH_FILE).write_json(
                    {"batch_id": batch_id, "note": note}
                )
            if highest_seq is not None:
                (draft.folder / _HIGHEST_SEQ_FILE).write_json(highest_seq)
            draft.publish(target)
        log.info("%s: %d cells written", self, observation.get["cells"])
        return observation.get["cells"]

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], layout: Layout
    ) -> Load:
        """Apply ``transform`` to the stored cells and replace the table's contents with the resulting load.

        Earlier loads and inherited files are no longer referenced, and are left for their owner to
        delete. Readers see the previous contents unless and until the new load is published.
        """
        self.create()
        target = next_part_location(self.location)
        with Draft(self.location) as draft:
            layout.write(transform(self.read()), draft.folder)
            counters = Load.of(self.read_loads([draft.folder])).counters
            (draft.folder / _COUNTERS_FILE).write_json(asdict(counters))
            (draft.folder / _BASE_FILE).write_json({})
            (draft.folder / _HIGHEST_SEQ_FILE).write_json(self.highest_seq())
            for last_batch_dir in list_parts(self.location, holding=_BATCH_FILE)[-1:]:
                (draft.folder / _BATCH_FILE).write_json(
                    (last_batch_dir / _BATCH_FILE).read_json()
                )
            draft.publish(target)
        return Load(counters, self.read_loads([target]))

    def records(self, name: str, schema: StructType) -> DataFrame:
        """Read the metadata rows that this table's loads recorded under ``name``."""
        subdir = f"{_RECORDS_FOLDER}/{name}"
        return self.read_loads(
            [
                load_dir / subdir
                for load_dir in list_parts(self.location, holding=subdir)
            ],
            schema,
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been appended."""
        last_batch_dirs = list_parts(self.location, holding=_BATCH_FILE)[-1:]
        return any(
            batch_id <= (load_dir / _BATCH_FILE).read_json()["batch_id"]
            for load_dir in last_batch_dirs
        )

    def batches(self) -> Iterator[tuple[Location, Any]]:
        """Yield the location and batch note of each streaming load, newest first."""
        first_part = self.first_load_number()
        for part_number in reversed(
            list_part_numbers(self.location, holding=_BATCH_FILE)
        ):
            if part_number >= first_part:
                load_dir = get_part_location(self.location, part_number)
                yield load_dir, (load_dir / _BATCH_FILE).read_json()["note"]

    def highest_seq(self) -> int | None:
        """Return the highest ``seq`` assigned so far, or ``None`` if the table has never had cells."""
        for load_dir in list_parts(self.location)[-1:]:
            if (load_dir / _HIGHEST_SEQ_FILE).exists():
                return (load_dir / _HIGHEST_SEQ_FILE).read_json()
        last_load = self._last_load()
        if last_load and last_load.counters.cells:
            return last_load.counters.last_seq
        return None if self.is_new() else self.read().agg(F.max("seq")).first()[0]

    def first_load_number(self) -> int:
        """Return the number of the first active load. Earlier loads were superseded by :meth:`rewrite`."""
        return max(list_part_numbers(self.location, holding=_BASE_FILE), default=0)

    def borrowed(self) -> tuple[list[Location], list[Location]]:
        """Return the external data and other tables' loads that a working copy still references."""
        if list_part_numbers(self.location, holding=_BASE_FILE):
            return [], []
        manifest = (self.location / _TABLE_FILE).read_json()
        inherited, load_dirs = (
            [Location(self.spark, path) for path in manifest[key]]
            for key in ("inherited", "loads")
        )
        return inherited, load_dirs

    def __str__(self) -> str:
        return self.location.path

    def _contents(self) -> tuple[list[Location], list[Location]]:
        """Return the locations of the table's external data and of the loads written by this library."""
        if not self.has_loads():
            return ([] if self.location.is_vacant() else [self.location]), []
        (inherited, load_dirs), first_part = self.borrowed(), self.first_load_number()
        return inherited, load_dirs + [
            get_part_location(self.location, n)
            for n in list_part_numbers(self.location)
            if n >= first_part
        ]

    def _describe(
        self, inherited: Sequence[Location], load_dirs: Sequence[Location]
    ) -> None:
        (self.location / _TABLE_FILE).write_json(
            {
                "inherited": [location.absolute for location in inherited],
                "loads": [location.absolute for location in load_dirs],
            }
        )

    def _write(
        self, cells: DataFrame, layout: Layout, draft: Draft, aside: SideOutput | None
    ) -> Location:
        """Stage all cells in a single write and return the directory to publish, excluding any side output."""
        if aside is None:
            layout.write(cells, draft.folder)
            return draft.folder
        layout.within("aside").write(
            cells.withColumn("aside", aside.condition), draft.folder
        )
        main_dir = draft.folder / "aside=false"
        side_output_dir = draft.folder / "aside=true"
        main_dir.make_folder()
        aside.store(
            self.read_loads([side_output_dir] if side_output_dir.exists() else [])
        )
        return main_dir

    def _add_files(self, cells: DataFrame) -> None:
        """Append to an external table, inferring its partition columns from the directory structure."""
        partition_cols, current_dir = [], self.location
        while partition_dirs := current_dir.names("*=*"):
            partition_cols.append(partition_dirs[0].partition("=")[0])
            current_dir /= partition_dirs[0]
        cells.select(*CELL_FIELDS).write.partitionBy(*partition_cols).mode(
            "append"
        ).parquet(self.location.path)

    def _last_load(self) -> Load | None:
        """Return the latest load if it exists and has counters, otherwise ``None``."""
        load_dirs = list_parts(self.location)
        if not load_dirs or not (load_dirs[-1] / _COUNTERS_FILE).exists():
            return None
        return Load(
            Counters(**(load_dirs[-1] / _COUNTERS_FILE).read_json()),
            self.read_loads(load_dirs[-1:]),
        )

    def _already_stored(self, new_load: Load) -> Load | None:
        """Return the result to report if ``new_load`` is empty or duplicates the last load, otherwise ``None``."""
        if not new_load.counters.cells:
            return Load(new_load.counters, self.read_loads([]))
        last_load = self._last_load()
        if last_load is None or last_load.counters.cells != new_load.counters.cells:
            return None
        return (
            last_load
            if new_load.cells.drop("seq")
            .exceptAll(last_load.cells.drop("seq"))
            .isEmpty()
            else None
        )


class CatalogTable:
    """An existing session catalog table, in any format, that has the cell columns."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def read(self) -> DataFrame:
        """Read all stored cells, without resolving versions or deletes."""
        df = self.spark.table(self.name)
        check_columns(df, CELL_SCHEMA, self.name)
        return df.select(*CELL_FIELDS)

    def put(self, cells: DataFrame, layout: Layout = SORTED_LAYOUT) -> Load:
        """Insert cells as the table's latest writes. Any extra table columns are set to null."""

        def insert(sequenced_df: DataFrame) -> None:
            table_cols = self.spark.table(self.name).columns
            select_cols = (
                col(name) if name in CELL_FIELDS else lit(None).alias(name)
                for name in table_cols
            )
            layout.arrange(sequenced_df).select(*select_cols).write.insertInto(
                self.name
            )

        return _write_in_place(self, cells, insert)

    def __str__(self) -> str:
        return self.name


def _write_in_place(
    table: CellTable | CatalogTable,
    cells: DataFrame,
    insert: Callable[[DataFrame], None],
) -> Load:
    """Append to a table that has no load metadata. The initial read also validates its schema."""
    max_seq = table.read().agg(F.max("seq")).first()[0] or 0
    insert(cells.withColumn("seq", _seq_above(max_seq)))
    load = Load.of(table.read().where(col("seq") > max_seq))
    log.info(
        "%s: %d row keys written, %d cells",
        table,
        load.counters.row_keys,
        load.counters.cells,
    )
    return load


def _seq_above(max_seq: int | None) -> Column:
    """Return a column of unique sequence numbers greater than ``max_seq``."""
    seq = try_add(monotonically_increasing_id() + 1, lit(max_seq or 0))
    return coalesce(seq, raise_error("the table has no seq numbers left"))
