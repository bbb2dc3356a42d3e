"""Connected components by iterative graph contraction.

Each iteration merges every batch of edges into local components and picks a representative
(leader) for each by random rank. A node that appears in several batches links their
representatives, and those links form the smaller graph for the next iteration. A high-degree node
therefore costs one row per batch instead of one per edge, and long paths shrink geometrically
regardless of node ID order.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, row_number

from eventlens.session import materialize

# Merging a batch of this many edges uses about 50 MB of memory.
EDGES_PER_BATCH = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with its connected component.

    ``edges`` must have two non-null bigint columns, the endpoints of each edge. Returns one row
    per ``node``, where ``component`` is the ID of a representative node in the same component.
    """
    levels = []
    for step in itertools.count():
        memberships = _select_representatives(edges.toDF("a", "b"), step)
        levels.append(
            memberships.where("is_first").select(
                "node", col("leader").alias("component")
            )
        )
        cross_batch_links = memberships.where(col("leader") != col("local_leader"))
        if cross_batch_links.isEmpty():
            break
        edges = cross_batch_links.select("leader", "local_leader").distinct()

    labels = levels.pop()
    for level in reversed(levels):
        merged = level.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = merged.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Return one row per node and batch, with its local and lowest-rank overall representative."""
    edges = materialize(edges)
    edges = edges.coalesce(edges.count() // EDGES_PER_BATCH + 1)
    # Sorting keeps a node's edges in one batch and makes batching deterministic on task retry.
    local_components = edges.sortWithinPartitions("a", "b").mapInArrow(
        partial(_merge_batches, step, EDGES_PER_BATCH),
        "node bigint, local_leader bigint, rank bigint",
    )
    rank_window = Window.partitionBy("node").orderBy("rank", "local_leader")
    return materialize(
        local_components.select(
            "node",
            "local_leader",
            first("local_leader").over(rank_window).alias("leader"),
            (row_number().over(rank_window) == 1).alias("is_first"),
        )
    )


def _rebatch(size: int, pieces: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in pieces:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= size:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_batches(
    step: int, size: int, pieces: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch(size, pieces):
        endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        ranks = pd.util.hash_array(pd.util.hash_array(nodes) ^ np.uint64(step)).view(
            np.int64
        )
        order = np.argsort(ranks)
        representatives = order[
            label_local_components(
                *np.argsort(order)[endpoints].reshape(2, -1), len(nodes)
            )
        ]
        yield pa.record_batch(
            {
                "node": nodes[order],
                "local_leader": nodes[representatives],
                "rank": ranks[representatives],
            }
        )


def label_local_components(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Map each index below ``size`` to the smallest one reachable via the ``src``-``dst`` edges."""
    parent = np.arange(size)
    while not np.array_equal(src := parent[src], dst := parent[dst]):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent
