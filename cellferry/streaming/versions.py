"""Incrementally maintain the latest visible versions of each column as cells arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import StructType

from cellferry.functions.cells import has_cell_type
from cellferry.model import (
    CELL_SCHEMA,
    COLUMN_KEY_FIELDS,
    COORDINATE,
    DELETE,
    DELETE_FAMILY,
    MARKER_TYPES,
    PUT,
    FAMILY_KEY_FIELDS,
    TYPED_COORDINATE,
)
from cellferry.operators.visibility import rank_live_versions
from cellferry.sources.files import Location, materialize
from cellferry.sources.inputs import INT, schema_of
from cellferry.streaming.job import StreamJob
from cellferry.streaming.state import (
    BatchStateStore,
    KeyedState,
    batch_row_key_predicate,
)


class LatestVersions(StreamJob):
    """Maintains up to ``versions`` latest live versions per column, ranked by ``version_no`` (1 is newest).

    Each batch is merged with the currently visible versions and the existing delete markers of the
    columns it affects. Older versions are archived and read back only when a Delete removes a visible one.

    Both tables are sorted, so a batch with few row keys reads only the Parquet pages that could contain
    them. A larger batch reads the visible versions and delete markers within its row key range.
    """

    def __init__(self, folder: Location, versions: int):
        super().__init__(folder)
        self.versions = versions
        self._archive = BatchStateStore(
            folder / "archive", CELL_SCHEMA, order=("cell_type", "row_key")
        )
        schema = StructType([*CELL_SCHEMA, *schema_of(version_no=INT)])
        self._shown = KeyedState(
            folder / "shown", schema, [*COLUMN_KEY_FIELDS, "version_no"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self._shown.has(batch_id):
            cells, replaced = (
                self._in_context(batch) if self._archive.batch_ids() else (batch, None)
            )
            self._shown.update(
                batch_id, rank_live_versions(cells, self.versions), replaced
            )
        if not self._archive.has(batch_id):
            self._archive.write(batch_id, batch)

    def result(self) -> DataFrame:
        return self._shown.read()

    def _in_context(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the batch unioned with all relevant historical cells, and the visible cells it replaces."""
        keys = materialize(batch.select(*TYPED_COORDINATE).distinct())
        row_key_filter = batch_row_key_predicate(keys)
        visible = self._shown.read().where(row_key_filter)

        deleted_families = (
            keys.where(has_cell_type(DELETE_FAMILY))
            .select(*FAMILY_KEY_FIELDS, lit(True).alias("is_swept"))
            .distinct()
        )
        batch_columns = keys.select(
            *COLUMN_KEY_FIELDS, lit(True).alias("is_named")
        ).distinct()
        flagged = visible.join(deleted_families, list(FAMILY_KEY_FIELDS), "left").join(
            batch_columns, list(COLUMN_KEY_FIELDS), "left"
        )
        replaced = materialize(
            flagged.where("is_swept OR is_named").select(*visible.columns)
        )

        deleted_puts = replaced.join(
            keys.where(has_cell_type(DELETE)), list(COORDINATE), "left_semi"
        )
        affected_columns = keys.select(*COLUMN_KEY_FIELDS).unionByName(
            replaced.select(*COLUMN_KEY_FIELDS)
        )
        required_keys = deleted_puts.select(
            *COLUMN_KEY_FIELDS, "cell_type"
        ).unionByName(
            affected_columns.withColumn("cell_type", explode(lit(list(MARKER_TYPES))))
        )
        # A DeleteFamily marker applies to every column in the family, so ignore its qualifier in the join key.
        join_qualifier = (
            when(has_cell_type(DELETE_FAMILY), lit(b""))
            .otherwise(col("qualifier"))
            .alias("reach")
        )
        lookup = required_keys.select(
            *FAMILY_KEY_FIELDS, join_qualifier, "cell_type"
        ).distinct()
        archive = self._archive.read(self._archive.batch_ids()).where(
            has_cell_type(*MARKER_TYPES) & row_key_filter
            | has_cell_type(PUT) & batch_row_key_predicate(deleted_puts)
        )
        history = materialize(
            archive.select("*", join_qualifier)
            .join(lookup, lookup.columns, "left_semi")
            .drop("reach")
        )
        return (
            batch.unionByName(history).unionByName(replaced.drop("version_no")),
            replaced,
        )
