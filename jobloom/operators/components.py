"""Connected components for graphs of any size and diameter.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), so the number of iterations grows logarithmically with graph size. Between iterations each
task merges the edges in its own partition, which resolves most small components immediately. Converged
components are excluded from later iterations.
"""

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from jobloom.distribute import broadcast_if_measured_small, with_group_aggregates
from jobloom.storage import materialize

EDGES_PER_CHUNK = 1_000_000

# Most nodes have one or two edges, but star centres link to whole components. Their edges are spread to avoid skew.
HUB_DEGREE_THRESHOLD = 100

# Pickle the merge code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, the smallest node it is connected to.

    The smallest node of each component is omitted from the output, so isolated nodes are omitted too.
    """
    active_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("component")
    )
    active_edges = active_edges.filter(col("node") != col("component"))
    converged = []
    while True:
        # Sorting co-locates the edges of one node, and of nodes ingested together, in the same chunk.
        sorted_edges = active_edges.distinct().orderBy("node", "component")
        active_edges = materialize(
            sorted_edges.mapInArrow(
                lambda batches: _merge_chunks(batches, edges_per_chunk),
                active_edges.schema,
            )
        )
        unconverged_nodes = materialize(_find_unconverged_nodes(active_edges))
        if unconverged_nodes.isEmpty():
            return reduce(DataFrame.unionByName, converged, active_edges)
        adjacent_roots = active_edges.join(
            broadcast_if_measured_small(unconverged_nodes), "node", "left_semi"
        ).select("component")
        unconverged_roots = broadcast_if_measured_small(
            materialize(adjacent_roots.union(unconverged_nodes).distinct())
        )
        converged.append(active_edges.join(unconverged_roots, "component", "left_anti"))
        unconverged_edges = active_edges.join(
            unconverged_roots, "component", "left_semi"
        ).select(*active_edges.columns)
        active_edges = _small_star(materialize(_large_star(unconverged_edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    symmetric_edges = edges.union(edges.select("component", "node")).toDF(
        "centre", "node"
    )
    with_min = with_group_aggregates(
        symmetric_edges,
        "centre",
        "node",
        HUB_DEGREE_THRESHOLD,
        least=F.min(least("centre", "node")),
    )
    return (
        with_min.filter(col("node") > col("centre"))
        .select("node", col("least").alias("component"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregates(
        edges, "node", "component", HUB_DEGREE_THRESHOLD, least=F.min("component")
    )
    relinked_node = when(col("component") == col("least"), col("node")).otherwise(
        col("component")
    )
    return with_min.select(relinked_node.alias("node"), col("least").alias("component"))


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that point to a smaller node and also appear in another edge. A star with none has converged."""
    endpoints = edges.select(
        posexplode(array("node", "component")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter("side = 0 AND degree > 1").select("node")


def _merge_chunks(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += batch.num_rows
        if edge_count >= edges_per_chunk:
            yield _merge(pa.concat_batches(chunk))
            chunk, edge_count = [], 0
    if edge_count:
        yield _merge(pa.concat_batches(chunk))


def _merge(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run union-find on a bounded chunk of edges, linking each non-root node to its smallest connected node."""
    endpoints = pa.concat_arrays(edges.columns)
    nodes = endpoints.unique().sort()
    left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)

    node_indices = np.arange(len(nodes))
    root = node_indices.copy()
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    is_non_root = root != node_indices
    return pa.record_batch(
        [nodes.filter(is_non_root), nodes.take(root[is_non_root])], schema=edges.schema
    )
