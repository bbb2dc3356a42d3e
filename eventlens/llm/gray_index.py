"""Find 64-bit fingerprints within a small Hamming distance using a Gray-order hierarchical index.

Fingerprints adjacent in Gray order share most of their bits. Each index node covers a range of
that order and stores bitmasks of the ones and zeros common to all its fingerprints. A node pair
whose common bits already exceed the distance threshold cannot contain a match and is pruned
(Tang, Yu, Aref, Malluhi and Ouzzani, 2015).

The upper levels are DataFrames traversed with joins. Their leaves are pages of bounded size, whose
subtrees are built and traversed inside tasks. Fingerprints within distance d agree on at least one
of d + 1 bit blocks, so the index builds one tree per block, with that block as the prefix, and
never needs to compare fingerprints across root nodes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
)

from eventlens.functions.columns import named_struct, explode_structs
from eventlens.llm.joins import salted_join
from eventlens.operators.components import label_local_components
from eventlens.session import materialize

_FINGERPRINT_BITS = 64
_ROOT_SIZE = 256
_BITS_PER_LEVEL = 4
_PAIRS_PER_BATCH = 1 << 16


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = 32_768
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting fingerprints within ``max_distance`` bits.

    ``fingerprints`` must be a materialized DataFrame with a distinct, non-null ``fingerprint``
    column. The edges have the same connected components as the full set of matching pairs, but a
    dense cluster produces about one edge per member rather than one per pair.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS or page_size < 1:
        raise ValueError("max_distance must be from 0 to 63, and page_size at least 1")
    block_bits = _FINGERPRINT_BITS // (max_distance + 1)
    tree_keys = [
        named_struct(tree=lit(t), rank=_gray_rank(t * block_bits))
        for t in range(max_distance + 1)
    ]
    root_depth = min(
        block_bits, max(1, (fingerprints.count() // _ROOT_SIZE).bit_length())
    )
    entries = fingerprints.select("fingerprint", explode_structs(*tree_keys))
    entries, candidate_pairs = _split_into_pages(
        entries, root_depth, max_distance, page_size
    )
    sorted_entries = sort_array(collect_list(struct("rank", "fingerprint")))
    pages = entries.groupBy("node").agg(sorted_entries["fingerprint"].alias("page"))

    @arrow_udf("array<struct<a: bigint, b: bigint>>")
    def find_edges(left_pages: pa.Array, right_pages: pa.Array) -> pa.Array:
        edges = [
            _find_page_edges(
                np.asarray(left.values), np.asarray(right.values), max_distance
            )
            for left, right in zip(left_pages, right_pages, strict=True)
        ]
        return pa.array(edges, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()})))

    page_pairs = pages.select(
        col("page").alias("left_page"), col("page").alias("right_page")
    )
    if candidate_pairs is not None:
        for side in ("left", "right"):
            candidate_pairs = candidate_pairs.join(
                pages.toDF(side, f"{side}_page"), side
            )
        page_pairs = page_pairs.union(candidate_pairs.select("left_page", "right_page"))
    return page_pairs.select(inline(find_edges("left_page", "right_page")))


def _gray_rank(rotation: int) -> Column:
    """Return the Gray code rank of the fingerprint after rotating it left by ``rotation`` bits."""
    bits = col("fingerprint")
    rank = shiftleft(bits, rotation).bitwiseOR(
        shiftrightunsigned(bits, -rotation % _FINGERPRINT_BITS)
    )
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(shiftrightunsigned(rank, shift))
    return rank


def _node_at_depth(depth: int) -> Column:
    prefix = shiftrightunsigned("rank", _FINGERPRINT_BITS - depth)
    return named_struct(tree=col("tree"), depth=lit(depth), prefix=prefix)


def _summarize_nodes(entries: DataFrame, *keys: str) -> DataFrame:
    node_stats = entries.groupBy("node", *keys).agg(
        count("*").alias("size"),
        bit_and("fingerprint").alias("ones"),
        bit_and(bitwise_not("fingerprint")).alias("zeros"),
    )
    return node_stats.select(
        "node", *keys, "size", struct("node", "ones", "zeros").alias("summary")
    )


def _split_into_pages(
    entries: DataFrame, depth: int, max_distance: int, page_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split nodes until each has at most ``page_size`` entries.

    Returns the entries with their page in ``node``, and the candidate (``left``, ``right``) pairs
    of distinct pages that may contain a match. The latter is None if no root node was split.
    """
    entries = entries.withColumn("node", _node_at_depth(depth))
    oversized_nodes = materialize(
        _summarize_nodes(entries).filter(col("size") > page_size)
    )
    pairs = oversized_nodes.select(
        col("summary").alias("left"), col("summary").alias("right")
    )
    paged_levels = []
    while not oversized_nodes.isEmpty():
        node_sizes = oversized_nodes.select("node", "size")
        with_size = materialize(
            salted_join(entries, node_sizes, ["node"], "rank", "left")
        )
        paged_levels.append(with_size.filter(col("size").isNull()).drop("size"))
        depth = min(depth + _BITS_PER_LEVEL, _FINGERPRINT_BITS)
        entries = with_size.filter(col("size").isNotNull()).drop("size")
        entries = entries.withColumns(
            {"parent": col("node"), "node": _node_at_depth(depth)}
        )
        children = materialize(_summarize_nodes(entries, "parent"))
        pairs = materialize(_expand_node_pairs(pairs, children, max_distance))
        entries = entries.drop("parent")
        oversized_nodes = children.filter(col("size") > page_size)
    if not paged_levels:
        return entries, None
    candidate_pairs = pairs.select(
        col("left.node").alias("left"), col("right.node").alias("right")
    )
    paged_entries = reduce(
        lambda acc, level: acc.unionByName(level), paged_levels, entries
    )
    return paged_entries, candidate_pairs.filter(col("left") != col("right"))


def _expand_node_pairs(
    pairs: DataFrame, children: DataFrame, max_distance: int
) -> DataFrame:
    """Replace split nodes with their children and prune pairs that exceed ``max_distance``."""
    pairs = pairs.withColumn("within_one", col("left") == col("right"))
    child_summaries = children.select("parent", col("summary").alias("child"))
    for side in ("left", "right"):
        expanded = pairs.withColumn("parent", col(f"{side}.node")).join(
            child_summaries, "parent", "left"
        )
        pairs = expanded.withColumn(side, coalesce("child", side)).drop(
            "parent", "child"
        )
    min_distance = expr("bit_count(left.ones & right.zeros | left.zeros & right.ones)")
    is_canonical = ~col("within_one") | (col("left") <= col("right"))
    return pairs.filter(is_canonical & (min_distance <= max_distance)).select(
        "left", "right"
    )


def _build_tree_levels(page: np.ndarray, height: int) -> list[np.ndarray]:
    """Build a binary tree bottom-up and return each level's bitmasks of common ones and zeros."""
    levels = [np.stack([page, ~page]).view(np.uint64)]
    for _ in range(height):
        children = levels[-1]
        levels.append(
            np.bitwise_and.reduceat(
                children, np.arange(0, children.shape[1], 2), axis=1
            )
        )
    return levels


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse both pages' trees depth-first and yield the indices of matching fingerprints."""
    height = (max(len(left), len(right)) - 1).bit_length()
    is_same_page = left[0] == right[0]
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        (a_ones, a_zeros), (b_ones, b_zeros) = left_levels[level], right_levels[level]
        is_valid = (a < len(a_ones)) & (b < len(b_ones)) & (~is_same_page | (a <= b))
        a, b = a[is_valid], b[is_valid]
        within_distance = (
            np.bitwise_count(a_ones[a] & b_zeros[b] | a_zeros[a] & b_ones[b])
            <= max_distance
        )
        a, b = a[within_distance], b[within_distance]
        if level == 0:
            yield a, b
            continue
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        for start in range(0, len(a), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            stack.append((level - 1, a[batch], b[batch]))


def _find_page_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> list[tuple[int, int]]:
    """Return edges from each fingerprint in two pages to the minimum of its connected component."""
    values, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    labels = np.arange(len(values))
    for a, b in _find_close_pairs(left, right, max_distance):
        merged_labels = label_local_components(
            labels[inverse[a]], labels[inverse[len(left) + b]], len(values)
        )
        labels = merged_labels[labels]
    is_non_root = labels != np.arange(len(values))
    return list(
        zip(
            values[is_non_root].tolist(),
            values[labels[is_non_root]].tolist(),
            strict=True,
        )
    )
