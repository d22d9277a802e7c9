"""Settings for a table's declared column families."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


@dataclass(frozen=True)
class FamilySettings:
    """One row per declared family, with ``family``, ``max_versions`` and ``ttl_seconds``."""

    declared: DataFrame

    @classmethod
    def of(cls, families: DataFrame) -> "FamilySettings":
        return cls(families.select("family", "max_versions", "ttl_seconds").distinct())

    def most_versions(self) -> int:
        """Return the highest version limit of any family."""
        return self.declared.agg(F.max("max_versions")).first()[0] or 0

    def attach(self, cells: DataFrame) -> DataFrame:
        """Add an ``is_declared`` flag and each cell's family settings, which are null if undeclared."""
        joined = cells.join(
            self.declared.withColumn("is_declared", lit(True)), "family", "left"
        )
        return joined.fillna(False, ["is_declared"])


def is_expired(now_ms: int) -> Column:
    """Return whether a cell joined with its family settings is past its TTL. False if no TTL is set."""
    return coalesce(
        col("ts") < now_ms - col("ttl_seconds").cast("long") * 1000, lit(False)
    )
