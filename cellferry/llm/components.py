"""Distributed connected components in a logarithmic number of iterations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The large-star and
small-star steps each consist of an aggregation and a join, so the edges of a high-degree node are
combined map-side before the shuffle and split again by the adaptive skew join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from cellferry.llm.frames import min_per_key
from cellferry.sources.files import materialize


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs_df`` is an edge list with two non-null node columns. Root nodes get no row of their own. Each
    iteration is materialized to shared storage to truncate the lineage and tolerate executor loss.
    """
    endpoints_df = pairs_df.toDF("a", "b")
    oriented_df = endpoints_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges_df = materialize(oriented_df.where("node != root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.sum("is_larger").alias("smaller"), count("*").alias("degree")
    )
    return degrees_df.where("smaller > 0 AND degree > 1").count() == 0


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return min_per_key(edges_df, "node", "root").toDF("node", "least")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    return edges_df.join(min_neighbours_df, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges_df.join(_min_neighbours(edges_df), "node")
    new_edges_df = joined_df.select(
        explode(array("node", "root")).alias("node"), col("least").alias("root")
    )
    return new_edges_df.where("node != root").distinct()
