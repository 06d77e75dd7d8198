"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.relations import Materializer, repartition_for_skew_join


def find_connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Given undirected ``node``-``root`` edges, return each connected ``node`` with its component's minimum as ``root``.

    The number of iterations is logarithmic in the component size, and the edges are materialized after each one.
    Neighbours are only ever aggregated with a minimum, so no adjacency list is collected in a single task.
    """
    oriented_edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.unionByName(
        edges.select(F.col("root").alias("node"), "root").distinct()
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return repartition_for_skew_join(
        edges.groupBy(F.col("node").alias(join_key)).agg(F.min("root").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges.join(_min_neighbours(edges, "node"), "node")
    return joined_df.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"), F.max("is_larger").alias("is_larger")
    )
    return (
        degrees.filter((F.col("degree") > 1) & (F.col("is_larger") == 1)).count() == 0
    )
