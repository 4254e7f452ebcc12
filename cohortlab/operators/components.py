"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its partition and labels each with its smallest node.
Local components that share a node are linked by edges in the next, smaller graph. The result is independent of
the partitioning, so a high-degree node's edges can be split across tasks. Partitioning each edge by one endpoint,
chosen by hash, co-locates neighbors and shrinks the graph by a constant factor per iteration.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortlab.operators.joins import null_safe_join
from cohortlab.storage.scratch import materialize

EDGES_PER_BATCH = 2_000_000

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the smallest node in its component."""
    nodes = pc.unique(pa.chunked_array(edges["a"].chunks + edges["b"].chunks)).sort()
    a, b = (
        pc.index_in(edges[endpoint], value_set=nodes).to_numpy()
        for endpoint in ("a", "b")
    )
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})


def _find_local_roots(edges: DataFrame, seed: int, edges_per_batch: int) -> DataFrame:
    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= edges_per_batch:
                yield _find_component_roots(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield _find_component_roots(pa.Table.from_batches(buffer))

    node_type = edges.schema["a"].dataType.simpleString()
    keyed_edges = edges.withColumn(
        "owner", expr(f"least(xxhash64({seed}, a), xxhash64({seed}, b))")
    )
    partitioned_edges = keyed_edges.hint("rebalance", "owner").sortWithinPartitions(
        "owner"
    )
    return partitioned_edges.mapInArrow(
        find_partition_roots, f"node {node_type}, root {node_type}"
    )


def connected_components(
    edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with ``component``, the smallest node reachable from it."""
    contractions = []
    while True:
        roots = materialize(
            _find_local_roots(
                edges.select("a", "b"), len(contractions), edges_per_batch
            )
        )
        contraction = roots.groupBy("node").agg(F.min("root").alias("component"))
        contractions.append(contraction)
        roots_to_merge = roots.join(contraction, "node").filter("root <> component")
        edges = materialize(
            roots_to_merge.selectExpr("root AS a", "component AS b").distinct()
        )
        if edges.isEmpty():
            break

    components = contractions.pop()
    for contraction in reversed(contractions):
        merged = null_safe_join(
            contraction, components.toDF("component", "merged_into"), "left"
        )
        components = merged.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return components
