"""A store is the directory that contains a cluster's tables, each as ``NAME`` or ``NAME.parquet``."""

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cellferry.settings import CLUSTER_PREFIX
from cellferry.sources.files import Location
from cellferry.sources.inputs import FAMILY_SCHEMA, REGION_SCHEMA, read_parquet
from cellferry.sources.tables import CatalogTable, CellTable

REGIONS_TABLE = "table_regions"
FAMILIES_TABLE = "table_families"

_ABSOLUTE_PATH = re.compile(r"([a-z][a-z0-9+.-]*:)?/")
_CATALOG_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*){0,2}", re.ASCII)


class Store:
    """The tables under one root directory, on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.spark = spark
        self.root = Location(spark, root)

    @classmethod
    def of_cluster(cls, spark: SparkSession, address: str) -> "Store":
        """Resolve a coordinator address, ``host[,host...][:port[:/path]]``, to its cluster's store.

        The root is read from ``spark.cellferry.cluster.HOST`` for the first configured host. A URI
        or absolute path is used directly as the root.
        """
        if _ABSOLUTE_PATH.match(address):
            return cls(spark, address)
        hosts = [endpoint.partition(":")[0] for endpoint in address.split(",")]
        for host in hosts:
            if root := spark.conf.get(CLUSTER_PREFIX + host, None):
                return cls(spark, root)
        raise LookupError(
            f"unknown cluster {address!r}: set {CLUSTER_PREFIX}{hosts[0]} to its root"
        )

    def locate(self, name: str) -> Location:
        """Return a table's location, whether or not it exists. Validates the name to prevent path traversal."""
        if (
            not name
            or name.startswith((".", "_"))
            or any(char in name for char in "/\\:*?[]{}")
        ):
            raise ValueError(f"{name!r} is not a valid table name")
        parquet_location = self.root / f"{name}.parquet"
        return parquet_location if parquet_location.exists() else self.root / name

    def table(self, name: str) -> CellTable:
        return CellTable(self.spark, self.locate(name))

    def find(self, name: str) -> CellTable | CatalogTable:
        """Resolve a user-supplied table name.

        The resolution order is absolute path or URI, this store, then the session catalog.
        If nothing matches, the name refers to a new table in this store.
        """
        if _ABSOLUTE_PATH.match(name):
            return CellTable(self.spark, name)
        if (
            not self.locate(name).exists()
            and _CATALOG_NAME.fullmatch(name)
            and self.spark.catalog.tableExists(name)
        ):
            return CatalogTable(self.spark, name)
        return self.table(name)

    def cells(self, name: str) -> DataFrame:
        """Read all stored cells of a cell table."""
        return self.table(name).read()

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a non-cell table, validating it against ``schema``."""
        return read_parquet(self.locate(name), schema)

    def regions(self, table_name: str | None = None) -> DataFrame:
        """Return the region key ranges for one table, or for all tables by default."""
        regions_df = self.read(REGIONS_TABLE, REGION_SCHEMA)
        return (
            regions_df
            if table_name is None
            else filter_by_table_name(regions_df, table_name)
        )

    def families(self, table_name: str) -> DataFrame:
        """Return a table's declared column families, with their version limits and TTLs."""
        return filter_by_table_name(
            self.read(FAMILIES_TABLE, FAMILY_SCHEMA), table_name
        )


def filter_by_table_name(df: DataFrame, table_name: str) -> DataFrame:
    """Filter to rows that match ``table_name`` exactly, then drop that column."""
    return df.where(col("table_name") == table_name).drop("table_name")
