"""Replicate a source's edit feed to a target table.

The feed and the target assign sequence numbers independently, so each edit's ``seq`` is shifted by an
offset that orders it after the target's existing writes. Batches that share an offset form a
*generation*, within which feed order is preserved even for late-arriving edits. A new generation starts
when another writer has modified the target, or when an edit would not be ordered after the older writes.
"""

from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cellferry.jobs.copy import transform_raw_cells
from cellferry.model import CELL_FIELDS, TYPED_COORDINATE
from cellferry.operators.visibility import get_current_cells, standing_cells
from cellferry.plans.options import CopyOptions
from cellferry.sources.files import Location
from cellferry.sources.tables import CellTable
from cellferry.streaming.job import StreamJob

_LEAST_SEQ, _GREATEST_SEQ = -(2**63), 2**63 - 1


class _Generation(NamedTuple):
    """A target ``seq`` range, ``first`` to ``last``, whose edits are stored at their feed ``seq`` plus ``shift``."""

    shift: int
    first: int
    last: int

    def reaches(self, feed_seq: int) -> bool:
        return feed_seq + self.shift <= self.last


class EditForwarder(StreamJob):
    """Forwards each edit exactly once, including delete markers, filtered, renamed and salted per ``options``.

    An edit overwrites the target's existing cell at the same coordinate, unless that cell is a later
    edit in feed order. If this job is the target's only writer, edits keep their original ``seq``.

    A batch is compared only with previous batches that may overlap its ``seq`` range, so for a mostly
    ordered feed the cost is proportional to the batch size.
    """

    def __init__(self, target: CellTable, options: CopyOptions):
        super().__init__(target.location)
        self.target, self.options = target, options
        target.create()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return transform_raw_cells(stream.select(*CELL_FIELDS), self.options)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.target.has_batch(batch_id):
            return
        min_seq, max_seq = batch.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None:
            return
        generations = self._generations_with(min_seq, max_seq)
        offset, _, last_seq = generations[-1]
        edits = self._unsuperseded(batch.distinct(), min_seq, generations).withColumn(
            "seq", col("seq") + offset
        )
        self.target.append(edits, batch_id, note=generations, highest_seq=last_seq)

    def result(self) -> DataFrame:
        return self.target.read()

    @property
    def since_start(self) -> Column:
        """Predicate matching target cells written at or after the first forwarded edit."""
        generations = self._generations()
        return col("seq") >= generations[0].first if generations else lit(False)

    def _batches(self) -> Iterator[tuple[Location, list[_Generation]]]:
        """Iterate over committed batches, newest first, each with the generations as of its commit."""
        return (
            (load, [_Generation(*fields) for fields in metadata])
            for load, metadata in self.target.batches()
        )

    def _generations(self) -> list[_Generation]:
        return next((generations for _, generations in self._batches()), [])

    def _generations_with(self, min_seq: int, max_seq: int) -> list[_Generation]:
        """Return the generations after adding a batch with the given feed ``seq`` range."""
        generations = self._generations()
        highest = self.target.highest_seq()
        if (
            generations
            and generations[-1].last == highest
            and min_seq + generations[-1].shift >= generations[-1].first
        ):
            current = generations.pop()
        elif highest is None:
            current = _Generation(shift=0, first=_LEAST_SEQ, last=max_seq)
        else:
            # Feed sequence numbers start at 0, so reserving that range lets any late edit join this generation.
            current = _Generation(
                shift=highest + 1 - min(min_seq, 0), first=highest + 1, last=highest + 1
            )
        if max_seq + current.shift > _GREATEST_SEQ:
            raise ValueError(f"{self.target} has no seq numbers left")
        return [
            *generations,
            current._replace(last=max(current.last, max_seq + current.shift)),
        ]

    def _unsuperseded(
        self, edits: DataFrame, min_seq: int, generations: list[_Generation]
    ) -> DataFrame:
        """Drop edits that are already stored or are superseded by an edit in a previous generation."""
        overlapping = takewhile(
            lambda batch: any(gen.reaches(min_seq) for gen in batch[1]), self._batches()
        )
        if not (loads := [load for load, _ in overlapping]):
            return edits

        def read_generation(generation: _Generation) -> DataFrame:
            in_range = col("seq").between(
                max(generation.first, min_seq + generation.shift), generation.last
            )
            return (
                self.target.read_loads(loads)
                .where(in_range)
                .withColumn("seq", col("seq") - generation.shift)
            )

        for previous in generations[:-1]:
            if previous.reaches(min_seq):
                latest_seqs = (
                    read_generation(previous)
                    .groupBy(*TYPED_COORDINATE)
                    .agg(F.max("seq").alias("last"))
                )
                joined = edits.join(latest_seqs, list(TYPED_COORDINATE), "left")
                edits = joined.where("last IS NULL OR seq > last").drop("last")
        return edits.join(
            read_generation(generations[-1]).select("seq"), "seq", "left_anti"
        )


class Replica(EditForwarder):
    """A table that is bootstrapped from a snapshot and then kept in sync by the edit feed."""

    def __init__(self, table: CellTable):
        super().__init__(table, CopyOptions())

    def load(self, snapshot: DataFrame) -> None:
        """Load the snapshot's deduplicated cells, including delete markers, unless already loaded."""
        if self.target.is_new():
            self.target.put(standing_cells(snapshot).drop("seq"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.target.is_new():
            raise RuntimeError(f"load {self.target} before following the feed")
        return super().prepare(stream)

    def result(self) -> DataFrame:
        """Return the current cells with an ``origin`` column of either ``snapshot`` or ``log``."""
        origin = when(self.since_start, "log").otherwise("snapshot")
        return get_current_cells(self.target.read()).withColumn("origin", origin)
