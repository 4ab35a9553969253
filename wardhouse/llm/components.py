"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond", 2014. Edges point from a `node` to a smaller
`parent`. Both steps preserve connectivity without increasing the edge count, and they converge to one star per
component. Each node's minimum neighbour is aggregated and joined back with salting to avoid skew on high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.steps import store
from wardhouse.operators.joins import with_group_aggregates


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("node", "parent"), ("parent", "node")]
    edge_structs = [
        F.struct(F.col(src).alias("centre"), F.col(dst).alias("neighbour"))
        for src, dst in directions
    ]
    return edges.select(F.inline(F.array(*edge_structs)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node = F.min(F.least("centre", "neighbour")).alias("parent")
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["centre"], min_node, spread_by="neighbour"
    )
    return (
        edges_with_min.filter("neighbour > centre")
        .select(F.col("neighbour").alias("node"), "parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], F.min("parent").alias("smallest"), spread_by="parent"
    )
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges_with_min.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other neighbour."""
    has_parent = F.bool_or(F.col("neighbour") < F.col("centre"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg((has_parent & (F.count("*") > 1)).alias("inner"))
    )
    return nodes.filter("inner").isEmpty()


def find_star_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to its `component`, the minimum node reachable from it.

    The minimum node of each component has no output row. Self-loops and edges with a null endpoint are ignored.
    """
    oriented = pairs.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges = store(oriented.distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")
