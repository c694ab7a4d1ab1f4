"""Distributed connected components for large graphs.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never increases, and a chain of n nodes converges in
about log n iterations.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from tellerlake.operators.skew import HotKeys, with_group_totals
from tellerlake.session import run_concurrently
from tellerlake.sources.folders import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Label each connected ``node`` with the smallest node in its ``component``, which gets no row of its own.

    Each iteration is materialized to shared storage, so losing an executor recomputes only part of one iteration.
    """
    edges = input_edges.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("neighbour"),
    )
    edges = edges.filter(col("node") != col("neighbour"))
    while True:
        edges = materialize(edges.distinct())
        find_hot_keys = partial(
            HotKeys.find_in_stored, _symmetrize_edges(edges), ["node"]
        )
        converged, hot = run_concurrently(
            input_edges.sparkSession, [_unconverged_nodes(edges).isEmpty, find_hot_keys]
        )
        if converged:
            return edges.withColumnRenamed("neighbour", "component")
        edges = _small_star(_large_star(edges, hot), hot)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(col("neighbour").alias("node"), col("node").alias("neighbour"))
    )


def _unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are neither the root nor a leaf of a star rooted at its smallest node."""
    has_smaller_neighbour = bool_or(col("neighbour") < col("node"))
    is_unconverged = (has_smaller_neighbour & (count("*") > 1)).alias("unsettled")
    return (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged).filter("unsettled")
    )


def _large_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_totals(
        _symmetrize_edges(edges), ["node"], {"smallest": F.min("neighbour")}, hot
    )
    larger_neighbours = edges_with_min.filter(col("neighbour") > col("node"))
    return larger_neighbours.select(
        col("neighbour").alias("node"), least("node", "smallest").alias("neighbour")
    )


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_totals(
        edges, ["node"], {"smallest": F.min("neighbour")}, hot
    )
    src_node = when(col("neighbour") == col("smallest"), col("node")).otherwise(
        col("neighbour")
    )
    return edges_with_min.select(
        src_node.alias("node"), col("smallest").alias("neighbour")
    )
