"""Connected components of an edge DataFrame, using alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsieve.llm.staging import Stage
from newsieve.session import get_shuffle_partitions


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``root``.

    `edges` has the columns ``node`` and ``root`` of any orderable type, with the smaller endpoint
    as ``root``. The smallest node of each component is omitted from the result. The edge count
    never grows, and a path converges in a number of iterations logarithmic in its length.
    """
    edges = stage(edges.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def with_min_max(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Add the per-key min and max as ``lowest`` and ``highest``, salting keys to handle skew."""
    salt = F.pmod(
        F.xxhash64(value_column), F.lit(get_shuffle_partitions(df.sparkSession))
    )
    salted_df = df.withColumn("salt", salt)
    key_window = Window.partitionBy(key)
    min_max_df = salted_df.groupBy(key, "salt").agg(
        F.min(F.min(value_column)).over(key_window).alias("lowest"),
        F.max(F.max(value_column)).over(key_window).alias("highest"),
    )
    return salted_df.join(min_max_df, [key, "salt"]).drop("salt")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct(F.col("node"), F.col("root").alias("neighbour"))
    reverse = F.struct(F.col("root").alias("node"), F.col("node").alias("neighbour"))
    return edges.select(F.inline(F.array(forward, reverse)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_min_max(_symmetrize_edges(edges), "node", "neighbour")
    return neighbours_df.where(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("node"), F.least("node", "lowest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    neighbours_df = with_min_max(edges, "node", "root")
    return neighbours_df.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    has_smaller = F.bool_or(F.col("neighbour") < F.col("node"))
    nodes_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_smaller & (F.count("*") > 1)).alias("inner"))
    )
    return nodes_df.select(F.count_if("inner")).first()[0] == 0
