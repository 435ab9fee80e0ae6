"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each pass
merges every node into the neighbour with the lowest hash. This shrinks the graph by a constant factor
regardless of its shape, so even a long chain takes a logarithmic number of passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from spokewise.operators.layout import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every ``node`` of the undirected edges ``(a, b)`` to a ``component``, identified by one of its nodes."""
    leaders_by_pass: list[DataFrame] = []
    while not edges.isEmpty():
        leaders_by_pass.append(
            cut_lineage(_select_leaders(edges, seed=len(leaders_by_pass)))
        )
        edges = cut_lineage(_contract_edges(edges, leaders_by_pass[-1]))

    components = edges.toDF("node", "component").limit(0)
    for leaders in reversed(leaders_by_pass):
        joined = leaders.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return cut_lineage(components)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest hash among itself and its neighbours."""
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    min_endpoint = least(*hashed_endpoints)
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = edges.join(leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint)
    leader_cols = "a_leader", "b_leader"
    cross_edges = edges.filter(col("a_leader") != col("b_leader"))
    return cross_edges.select(
        least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b")
    ).distinct()
