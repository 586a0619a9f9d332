"""Connected components by iterative union-find within bounded-size partitions (based on Park et al., 2016).

Nodes are hash-partitioned, and each edge is sent to the partitions of both endpoints. Each partition replaces its edges
with a shallow tree per component: a node points to the minimum node in its own partition, and only that node points to
the overall minimum. This spreads even a giant component evenly. Iteration stops when no partition changes.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, explode, lit, pmod, xxhash64

from hearthline.execution import materialize

EDGES_PER_PARTITION = 250_000
_TREE_SCHEMA = (
    "node bigint, parent bigint, root bigint, is_own boolean, changed boolean"
)


def connected_components(
    edge_list: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to its ``root``, the minimum node in its component."""
    edges = edge_list.toDF("node", "parent")
    n_partitions = max(ceil(edges.count() / edges_per_partition), 1)
    partition_cols = {
        f"{endpoint}_part": pmod(xxhash64(endpoint), lit(n_partitions))
        for endpoint in edges.columns
    }

    def contract_edges(df: DataFrame, partition_key: Column) -> DataFrame:
        partitioned = (
            df.select(*edges.columns)
            .withColumns(partition_cols)
            .withColumn("part", partition_key)
        )
        return materialize(
            partitioned.groupBy("part").applyInArrow(_build_shallow_trees, _TREE_SCHEMA)
        )

    # Partition the first pass by the whole edge rather than by endpoint to avoid skew from high-degree nodes.
    trees = contract_edges(
        edges.distinct(), pmod(xxhash64(*edges.columns), lit(n_partitions))
    )
    converged = n_partitions == 1
    while not converged:
        trees = contract_edges(trees, explode(array_distinct(array(*partition_cols))))
        converged = trees.where("changed").isEmpty()
    return trees.where("is_own").select("node", "root")


def _build_shallow_trees(edges: pa.Table) -> pa.Table:
    def concat_endpoints(suffix: str) -> np.ndarray:
        return np.concatenate(
            [edges[endpoint + suffix].to_numpy() for endpoint in ("node", "parent")]
        )

    nodes, first_indices, endpoints = np.unique(
        concat_endpoints(""), return_index=True, return_inverse=True
    )
    partitions, (src, dst) = concat_endpoints("_part")[
        first_indices
    ], endpoints.reshape(2, -1)
    roots = local_connected_components(len(nodes), src, dst)
    _, local_roots, group_ids = np.unique(
        partitions * len(nodes) + roots, return_index=True, return_inverse=True
    )
    parents = np.where(
        local_roots[group_ids] == np.arange(len(nodes)), roots, local_roots[group_ids]
    )
    tree = {
        "node": nodes,
        "parent": nodes[parents],
        "root": nodes[roots],
        "is_own": partitions == edges["part"][0].as_py(),
    }
    return pa.table(
        tree | {"changed": np.full(len(nodes), (parents[src] != dst).any())}
    )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, for a graph that fits in memory."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
