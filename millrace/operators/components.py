"""Connected components by hooking and pointer jumping."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from millrace.execution import materialize
from millrace.operators.joins import salted_join

# Maximum number of edges that a task contracts at a time.
BLOCK_EDGES = 500_000

_EDGE_SCHEMA = "graph int, src bigint, dst bigint"


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Label each node with the smallest node id in its connected component.

    `edges` holds the undirected (`src`, `dst`) edges of one or more graphs, identified by the integer `graph`.
    The result has columns `graph`, `node` and `component`, and omits nodes that are their own label.

    In each iteration, tasks first contract their local edges one block at a time. Every node then hooks onto its
    smallest neighbour and jumps to that neighbour's parent, until only stars remain. Edges are partitioned by
    both endpoints, so neither a whole graph nor a high-degree node ends up in a single task.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_to_stars, _blocks(batches, block_edges))

    while True:
        endpoints = greatest("src", "dst").cast("bigint").alias("src"), least(
            "src", "dst"
        ).cast("bigint").alias("dst")
        unique_edges = (
            edges.filter(col("src") != col("dst"))
            .select("graph", *endpoints)
            .distinct()
        )
        edges = materialize(unique_edges.mapInArrow(contract_partition, _EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges.distinct().toDF("graph", "node", "component")
        edges = _hook_and_jump(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either the root of a star or a leaf with exactly one root."""
    node_roots = edges.select(
        "graph", explode(array("src", "dst")).alias("node"), "dst"
    )
    conflict_flags = node_roots.groupBy("graph", "node").agg(
        (F.min("dst") != F.max("dst")).alias("torn")
    )
    return conflict_flags.filter("torn").count() == 0


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their parents; an edge from a node to its parent keeps its `src`."""
    parents = edges.groupBy("graph", "src").agg(F.min("dst").alias("parent"))
    dst_parents = parents.toDF("graph", "dst", "target")
    joined = salted_join(edges, dst_parents, ["graph", "dst"], ["src"], "left").join(
        parents, ["graph", "src"]
    )
    new_src = when(col("dst") == col("parent"), col("src")).otherwise(col("parent"))
    return joined.select(
        "graph", new_src.alias("src"), coalesce("target", "dst").alias("dst")
    )


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= size:
            yield table[:size]
            table = table[size:]
        buffered = table.to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Contract a block of edges into one star per component, rooted at the component's smallest node."""
    graph_ids, graph_indices = np.unique(edges["graph"].to_numpy(), return_inverse=True)
    node_ids, endpoints = np.unique(
        [edges["src"].to_numpy(), edges["dst"].to_numpy()], return_inverse=True
    )
    node_keys, endpoints = np.unique(
        graph_indices * len(node_ids) + endpoints.reshape(2, -1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    labels = np.arange(len(node_keys))
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        np.minimum.at(
            labels, labels[endpoints].max(axis=0), labels[endpoints].min(axis=0)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    is_leaf = node_keys[labels] != node_keys
    leaf_graphs, leaves = np.divmod(node_keys[is_leaf], len(node_ids))
    return pa.record_batch(
        {
            "graph": graph_ids[leaf_graphs],
            "src": node_ids[leaves],
            "dst": node_ids[node_keys[labels][is_leaf] % len(node_ids)],
        }
    )
