"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of steps grows
with the logarithm of the graph's size rather than with its diameter, and no step increases the edge count.
Before each pair of steps, every task contracts its local components, so often no star steps are needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
)

from deskmart.arrow import rebatch_by_rows
from deskmart.operators.skew import skew_join
from deskmart.sources import scratch

# Number of edges a task holds in memory at once.
_EDGES_PER_BLOCK = 2_000_000


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its component's ``group_id`` (the smallest node in it) and ``group_size``.

    ``nodes`` has one column of distinct values and ``edges`` has two columns, in either order. An isolated
    node forms a component of size one.
    """
    [node_col] = nodes.columns
    roots = connected_components(edges)
    sizes = roots.groupBy(col("parent").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    labelled = nodes.join(
        roots.withColumnRenamed("node", node_col), node_col, "left"
    ).select(node_col, coalesce("parent", node_col).alias("group_id"))
    with_sizes = skew_join(labelled, sizes, "group_id", "left")
    return with_sizes.select(
        node_col, "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` for each non-root node, where ``parent`` is the smallest node in its component."""
    src, dst = input_edges.columns
    edges = input_edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    edges = edges.filter("node > parent")
    while True:
        # Rebalancing co-locates each node's edges, but splits high-degree nodes that would not fit in one task.
        edges = scratch.stage(
            edges.hint("rebalance", "node").mapInArrow(
                _contract_local_components, edges.schema
            )
        )
        if _has_converged(edges):
            return edges
        edges = _small_star_step(scratch.stage(_large_star_step(edges)))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left``/``right`` node pair in memory and return every node's new root (smallest connected node)."""
    roots = roots.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form disjoint stars, in which every child node has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees.filter("is_child = 1 AND degree > 1").isEmpty()


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    with_grandparents = skew_join(edges, min_neighbours, "parent", "left")
    return with_grandparents.select(
        "node", coalesce("grandparent", "parent").alias("parent")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    neighbour_edges = (
        skew_join(edges, min_neighbours, "node")
        .filter("parent > smallest")
        .select("parent", "smallest")
    )
    return min_neighbours.union(neighbour_edges).toDF("node", "parent")


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each block's edges with one edge from each non-root node to the smallest node in its local component."""
    for edges in rebatch_by_rows(batches, _EDGES_PER_BLOCK):
        node_ids = pc.unique(
            pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
        ).sort()
        left, right = (
            pc.index_in(edges[endpoint], node_ids).to_numpy()
            for endpoint in ("node", "parent")
        )
        roots = merge_roots(np.arange(len(node_ids)), left, right)
        children = np.flatnonzero(roots != np.arange(len(node_ids)))
        yield pa.record_batch(
            {"node": node_ids.take(children), "parent": node_ids.take(roots[children])}
        )
