"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

The number of iterations is logarithmic in the longest path, and the edge count never grows. Neighbours are
only aggregated to their minimum, so the cost of a high-degree node is linear in its edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup
from tiffin.workspace import Scratch, cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own.
    """
    src, dst = edges.columns
    directed_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(directed_edges.filter("node > root").distinct())
        while not _is_star_forest(edges):
            edges = scratch.keep(_small_star(_large_star(edges)))
        return cut_lineage(edges)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller."""
    joined = lookup(
        edges, _min_neighbours(edges).toDF("root", "lowest"), ["root"], "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges), ["node"])
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_node").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()
