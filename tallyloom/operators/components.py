"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter. Each step is
a per-node minimum and a many-to-one join, so high-degree nodes do not become a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup
from tallyloom.sources.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    checkpointer = IterationCheckpointer()
    directed_edges = checkpointer.materialize(
        directed_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpointer.materialize(
            _small_star(_large_star(directed_edges)).distinct()
        )
    return directed_edges


def _smallest_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key)).agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _smallest_neighbours(edges, "root"), "root")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _smallest_neighbours(edges, "node"), "node")
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(source_node.alias("node"), F.col("smallest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "id").groupBy("id")
    node_status = endpoints.agg(
        (F.bool_or(F.col("end") == "node") & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
