"""Build edges between rows that share values and find connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columns import all_not_null
from wardhouse.operators.joins import Salt, with_group_aggregates, lookup
from wardhouse.sources.scratch import materialize


def link_by_shared_values(
    df: DataFrame, node_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return edges (`a`, `b`) connecting nodes with equal, non-null values in `columns`.

    Each node is linked to the smallest node in its group, which takes one edge per node rather than one per pair.
    """
    non_null_df = df.filter(all_not_null(*columns)).select(node_col, *columns)
    aggs = F.min(node_col).alias("a"), F.count("*").alias("_members")
    linked = with_group_aggregates(
        non_null_df, columns, *aggs, spread_by=node_col, having=F.col("_members") > 1
    )
    return linked.select("a", F.col(node_col).alias("b")).filter(
        F.col("a") != F.col("b")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a `leader`: the node with the lowest hash among itself and its neighbours."""

    def hash_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("holder")
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(hash_key("a"), hash_key("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["holder"].alias("leader"))


def _relabel_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, salt: Salt
) -> DataFrame:
    joined = lookup(df, leaders.toDF(column, "_next"), [column], salt=salt)
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` (smallest node ID) and its `size` for each `node` with an edge (`a`, `b`) to another.

    Uses randomized contraction: nodes merge into random neighbours until no edges remain (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Each iteration shrinks the graph by a constant factor regardless
    of its shape, so a long chain takes a logarithmic number of iterations. Fully contracted components drop out.
    """
    edges = materialize(_normalize_edges(edges))
    leader_maps = [materialize(_choose_leaders(edges, seed=0))]
    while True:
        relabelled_a = _relabel_with_leaders(edges, "a", leader_maps[-1], Salt("b"))
        edges = materialize(
            _normalize_edges(
                _relabel_with_leaders(
                    relabelled_a, "b", leader_maps[-1], Salt(keys_like=edges)
                )
            )
        )
        if edges.isEmpty():
            break
        leader_maps.append(materialize(_choose_leaders(edges, seed=len(leader_maps))))

    final_leaders = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        final_leaders = _relabel_with_leaders(
            leader_map, "leader", final_leaders, Salt("node")
        )
    aggs = F.min("node").alias("component"), F.count("*").alias("size")
    return with_group_aggregates(
        final_leaders, ["leader"], *aggs, spread_by="node"
    ).drop("leader")
