"""Connected components by alternating star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from fundlens.operators.joins import join_aggregate
from fundlens.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in a two-column edge list to the minimum node of its component.

    The result has the columns ``node`` and ``root``; root nodes have no row of their own.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("lower")
    )
    current_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_shortcut_edges(current_edges)))
    return current_edges.withColumnRenamed("lower", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if any."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "lower")
    joined = join_aggregate(edges, min_neighbours, "lower", "left")
    return joined.select("node", coalesce("lowest", "lower").alias("lower")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to its minimum neighbour."""
    new_src = when(col("lower") == col("lowest"), col("node")).otherwise(col("lower"))
    joined = join_aggregate(edges, _find_min_neighbours(edges), "node")
    return joined.select(new_src.alias("node"), col("lowest").alias("lower")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "lower")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()
