"""Connected components for graphs of arbitrary diameter and degree.

This alternates the two steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), so the number of passes is logarithmic in the longest path length and the number of edges
never grows. Their small-star step is generalized into a combiner: each task converts its locally
connected components into stars. A high-degree node therefore has at most one edge per task left
when the edges are shuffled.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, count, posexplode

from changewatch.operators.combining import combine_within_partitions
from changewatch.operators.scaling import salted_join
from changewatch.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each pass roughly halves every path, so no graph needs this many. Reaching the limit is an error.
MAX_PASSES = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Self-loops are ignored, so a node with no other edge is omitted.
    """
    edges = edges.toDF("node", "parent")
    for _ in range(MAX_PASSES):
        edges = materialize(_merge_stars(edges), "components")
        if _is_settled(edges):
            roots = edges.select(col("parent").alias("node"), "parent").distinct()
            return edges.union(roots).withColumnRenamed("parent", "root")
        edges = _compress_paths(edges)
    raise RuntimeError(f"the components did not settle in {MAX_PASSES} passes")


def _merge_stars(edges: DataFrame) -> DataFrame:
    """Build stars within each partition, then merge stars that share a leaf."""
    # Sort to make chunking deterministic. A task retried after executor loss must produce the same
    # chunks, as part of its original output may already have been consumed.
    sorted_edges = edges.sortWithinPartitions("parent", "node")
    parent_lists = sorted_edges.select("node", array("parent").alias("parents"))
    stars = combine_within_partitions(parent_lists, _build_stars, edges.schema)
    parents_by_leaf = stars.groupBy("node").agg(collect_set("parent").alias("parents"))
    return combine_within_partitions(parents_by_leaf, _build_stars, edges.schema)


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = salted_join(edges, grandparents, "parent", "left")
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _is_settled(edges: DataFrame) -> bool:
    """Check for convergence: every child node has exactly one edge, so all parents are roots."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()


def _build_stars(edges: pa.Table) -> pa.Table:
    """Return one edge from each non-root node to the minimum node in its local component."""
    parents = edges["parents"]
    endpoints = edges["node"].take(pc.list_parent_indices(parents)), pc.list_flatten(
        parents
    )
    nodes = pc.unique(
        pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
    ).sort()
    left, right = (pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(children), "parent": nodes.take(root[children])}
    )
