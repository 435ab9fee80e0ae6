"""Connected components using per-partition union-find and graph contraction between passes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from spokewise.llm.batches import splitmix64
from spokewise.operators.joins import skew_safe_left_join
from spokewise.operators.layout import cut_lineage


def find_connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map every ``node`` of the undirected edges ``(a, b)`` to ``component``, the smallest node id it can reach.

    Each task runs union-find on a bounded partition of the edges. A node assigned different roots in different
    tasks creates edges between those roots, and only those edges enter the next pass. Roots are chosen by hash,
    so long chains and large stars shrink by a constant factor per pass.
    """
    edges, leaders_by_pass = cut_lineage(edges), []
    while edge_count := edges.count():
        partitioned = edges.repartition(-(-edge_count // links_per_task))
        forests = cut_lineage(
            partitioned.mapInArrow(
                _run_local_union_find, "node long, root long, rank long"
            )
        )
        leaders_by_pass.append(
            forests.groupBy("node").agg(min_by("root", "rank").alias("leader"))
        )
        conflicting_roots = forests.join(leaders_by_pass[-1], "node").filter(
            col("root") != col("leader")
        )
        edges = cut_lineage(
            conflicting_roots.select("root", "leader").toDF("a", "b").distinct()
        )
    if not leaders_by_pass:
        return edges.toDF("node", "component")

    leaders = leaders_by_pass.pop()
    for earlier_leaders in reversed(leaders_by_pass):
        later_leaders = cut_lineage(leaders).toDF("leader", "later")
        leaders = skew_safe_left_join(
            earlier_leaders, later_leaders, ["leader"], ["node"]
        ).select("node", coalesce("later", "leader").alias("leader"))
    component_ids = cut_lineage(
        leaders.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return cut_lineage(
        skew_safe_left_join(
            leaders, component_ids, ["leader"], spread_by=["node"]
        ).select("node", "component")
    )


def _run_local_union_find(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run vectorised union-find on a partition's edges: attach each root to a lower-ranked one, then compress paths."""
    if not (batches := list(batches)):
        return
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    ranks, first_idx, inverse_idx = np.unique(
        splitmix64(endpoints.view(np.uint64)).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    edges = inverse_idx.reshape(2, -1)
    parents = np.arange(len(ranks))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch(
        {
            "node": endpoints[first_idx],
            "root": endpoints[first_idx][parents],
            "rank": ranks[parents],
        }
    )
