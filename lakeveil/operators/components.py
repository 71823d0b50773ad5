"""Connected components for graphs of any size, depth and degree.

An edge points from a ``node`` to a smaller ``parent``. Each iteration runs union-find on chunks of
bounded size, prunes the leaves, which can no longer connect anything, and applies pointer jumping
to the other edges, which halves path lengths. This repeats until the remaining edges fit in one
chunk; the leaves are then reattached in reverse order of pruning.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeveil.operators.checkpoints import ScratchTable, materialize
from lakeveil.operators.skew import skew_join

_EDGE_SCHEMA = "node long, parent long"


def connected_components(
    edges_df: DataFrame, chunk_edges: int = 1_000_000
) -> DataFrame:
    """Return a (``node``, ``parent``) row mapping each non-root node to its component's root.

    The root is the smallest node in the component. ``edges_df`` has the same two bigint columns,
    in either direction. No task holds more than ``chunk_edges`` edges in memory, regardless of
    node degree.
    """
    if chunk_edges < 2:
        raise ValueError("A chunk must hold at least two edges.")
    merge_edges = partial(_merge_in_chunks, chunk_edges)
    is_leaf = (F.size("parents") == 1) & ~F.col("has_child")
    min_parent_cols = ["node", F.array_min("parents").alias("parent")]
    leaf_layers = []
    remaining = ScratchTable(edges_df.select("node", "parent"))
    while (edge_count := remaining.rows.count()) > chunk_edges:
        partitioned_df = remaining.rows.repartition(
            math.ceil(2 * edge_count / chunk_edges), "node"
        )
        # Sort on both columns so that a retried task produces the same chunks.
        merged_df = partitioned_df.sortWithinPartitions("node", "parent").mapInArrow(
            merge_edges, _EDGE_SCHEMA
        )
        nodes = ScratchTable(_summarize_nodes(merged_df))
        remaining.discard()
        leaf_layers.append(
            ScratchTable(nodes.rows.filter(is_leaf).select(*min_parent_cols))
        )
        inner_df = nodes.rows.filter(~is_leaf)
        inner_edges_df = inner_df.select("node", F.explode("parents").alias("parent"))
        remaining = ScratchTable(
            _shortcut_to_grandparents(inner_edges_df, inner_df.select(*min_parent_cols))
        )
        nodes.discard()

    members_df = materialize(
        remaining.rows.coalesce(1).mapInArrow(merge_edges, _EDGE_SCHEMA)
    )
    remaining.discard()
    for leaves in reversed(leaf_layers):
        members_df = members_df.unionByName(
            materialize(_shortcut_to_grandparents(leaves.rows, members_df))
        )
        leaves.discard()
    return members_df


def _summarize_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the ``parents`` and a ``has_child`` flag for each node with at least one parent.

    A chunk emits one edge per node, so a node never has more parents than there are chunks.
    """
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.collect_set("parent").alias("parents"),
        F.bool_or(F.col("parent").isNull()).alias("has_child"),
    )
    return nodes_df.filter(F.size("parents") > 0)


def _shortcut_to_grandparents(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Point each edge at its grandparent, if ``parents_df`` (one edge per node) provides one."""
    grandparents_df = parents_df.select(
        F.col("node").alias("parent"), F.col("parent").alias("grandparent")
    )
    joined_df = skew_join(edges_df, grandparents_df, "parent", "left")
    return joined_df.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _merge_in_chunks(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run union-find on chunks of at most ``limit`` edges, which must be sorted by node.

    A node's edges are split across chunks only if they fill a whole chunk.
    """
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["parent"].to_numpy()]]
        )
        while buffer.shape[1] > limit:
            split_index = np.searchsorted(buffer[0, :limit], buffer[0, limit]) or limit
            yield _union_find(buffer[:, :split_index])
            buffer = buffer[:, split_index:]
    if buffer.size:
        yield _union_find(buffer)


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, indices = np.unique(edges, return_inverse=True)
    left, right = indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while left.size:
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )
