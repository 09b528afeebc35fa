"""Connected components by alternating star contraction.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, and adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from roomtide.operators.partitioning import skew_safe_join
from roomtide.sources.workspace import materialize


def find_component_roots(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, root`` for every non-root node in ``links``; a root is the smallest node of its component."""
    edges = links.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    return skew_safe_join(edges, min_neighbours, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_safe_join(edges, _smallest_neighbours(edges), "node")
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("smallest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("root", lit(False))
    )
    not_converged = F.max("points") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
