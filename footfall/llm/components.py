"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Each step is a grouped minimum and a join, so adjacency lists are never collected, and neither step
increases the edge count. A chain of ``n`` nodes converges in about ``log2(n)`` iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots have no output row. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")))
    while True:
        edges = materialize(
            _large_star(_small_star(edges)).distinct(), supersedes=edges
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.select(new_high.alias("high"), F.col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter("is_high = 1 AND links > 1").count() == 0
