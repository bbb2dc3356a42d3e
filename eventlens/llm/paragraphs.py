"""Cluster similar paragraphs with MinHash LSH banding (Broder, 1997).

Identical paragraphs are deduplicated first. Distinct paragraphs that match on a band of their
MinHash signatures share a bucket, and candidate pairs in a bucket are verified by exact Jaccard
similarity. Clusters are the connected components of the resulting edges.

Every line is treated as a paragraph, however short. A single changed word can put a short line
below the threshold, so short lines are also compared by their context window, against other lines
with the same preceding and following shingles.

Buckets are verified in blocks of bounded size, and only edges that merge clusters are emitted.
Multi-block buckets get a second, exact pass across blocks. That pass skips paragraphs that share
too few shingles with other clusters, and all pairs within the largest cluster.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    max_by,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from eventlens.functions.columns import explode_range
from eventlens.llm.joins import is_broadcastable, salted_join, with_group_aggregates
from eventlens.llm.text import hash_shingles, iter_utf8_texts, hash_words
from eventlens.operators.components import connected_components
from eventlens.session import materialize

_HASHES_PER_BATCH = 400_000
_SIGNATURES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "line_start": pa.int32(),
            "line_end": pa.int32(),
            "digest": pa.binary(),
            "buckets": pa.list_(pa.int64()),
        }
    )
)
_TEXTS_TYPE = pa.list_(pa.struct({"paragraph": pa.int64(), "text": pa.binary()}))
_EDGES_TYPE = pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()}))


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH settings.

    Two paragraphs match if the Jaccard similarity of their word shingles is at least
    ``threshold``. A pair exactly at the threshold shares a bucket with probability at least
    ``recall``, using at most ``max_hashes`` hash functions. Each verification block holds about
    ``block_words`` words.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.995
    max_hashes: int = 48
    block_words: int = 50_000
    seed: int = 0

    def shape(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) that meets the target recall."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def cluster_paragraphs(
    texts: DataFrame, min_words: int, lsh_config: LshConfig
) -> DataFrame:
    """Return the lines whose cluster spans multiple documents.

    ``texts`` is the output of ``select_keyed_texts``. Each row has the document ``key``, the
    line's ``start`` and ``end`` word offsets, and ``keep_id``, the smallest document id in its
    cluster. A line shorter than ``min_words`` words may produce a second row, for the cluster of
    its ``min_words``-word context window.
    """
    signatures = materialize(
        texts.select("key", inline(_compute_signatures("text", min_words, lsh_config)))
    )
    paragraphs = materialize(
        signatures.groupBy("digest")
        .agg(
            F.min(struct("key", "start", "end", "buckets")).alias("first"), F.count("*")
        )
        .toDF("digest", "first", "copies")
        .select(
            monotonically_increasing_id().alias("paragraph"),
            "digest",
            "copies",
            "first.*",
        )
    )
    clustered = _assign_clusters(
        paragraphs.drop("buckets"),
        _find_similarity_components(texts, paragraphs, lsh_config),
    )
    duplicates = clustered.where(col("is_linked") | (col("copies") > 1))
    lines = signatures.selectExpr(
        "key", "line_start AS start", "line_end AS end", "digest"
    )
    members = salted_join(
        lines, duplicates.select("digest", "cluster"), ["digest"], "key"
    ).drop("digest")
    return with_group_aggregates(
        materialize(members),
        ["cluster"],
        "key",
        F.min("key.doc_id").alias("keep_id"),
        F.max("key.doc_id").alias("last_id"),
        having=col("keep_id") < col("last_id"),
    ).select("key", "start", "end", "keep_id")


def _compute_signatures(text_col: str, min_words: int, lsh_config: LshConfig) -> Column:
    """Compute a digest and LSH buckets for each line and each short line's context window."""
    (bands, rows), shingle_words = lsh_config.shape(), lsh_config.shingle_words
    multipliers = np.random.default_rng(lsh_config.seed).integers(
        2**64, size=(2, bands * rows), dtype=np.uint64
    )
    permutations, band_multipliers = multipliers | np.uint64(1)

    def compute_buckets(
        words: list[bytes], spans: list[tuple[int, int]]
    ) -> list[list[int]]:
        # Pad the words so that every line boundary is a valid shingle index.
        shingles = hash_shingles(
            hash_words(words + [b""] * shingle_words), shingle_words
        )
        boundaries = np.maximum(np.array(spans) - (0, shingle_words - 1), 0).ravel()
        step = max(_HASHES_PER_BATCH // len(shingles), 1)
        minhashes = [
            np.minimum.reduceat(
                permutations[i : i + step, None] * shingles, boundaries, axis=1
            )
            for i in range(0, len(permutations), step)
        ]
        mixed_hashes = np.concatenate(minhashes)[:, ::2].T * band_multipliers
        return mixed_hashes.reshape(-1, bands, rows).sum(axis=2).view(np.int64).tolist()

    def count_required_bands(num_shingles: int) -> int:
        """Return the number of bands needed for a line with ``num_shingles`` shingles.

        A line without shingles can only match by digest. If only identical shingle sets can meet
        the threshold, one band is enough, since they always match on the first.
        """
        if num_shingles < 1:
            return 0
        return 1 if num_shingles / (num_shingles + 1) < lsh_config.threshold else bands

    def compute_context_signature(words: list[bytes], start: int, end: int) -> tuple:
        window_start = min(
            max((start + end - min_words) // 2, 0), len(words) - min_words
        )
        neighbors = [
            *words[max(start - shingle_words, 0) : start],
            b"\n",
            *words[end : end + shingle_words],
        ]
        bucket = xxhash.xxh3_64_intdigest(b" ".join(neighbors)) >> 1
        digest = xxhash.xxh3_128_digest(
            b" ".join(words[window_start : window_start + min_words]), bucket
        )
        return window_start, window_start + min_words, start, end, digest, [bucket]

    def iter_line_signatures(text: bytes) -> Iterator[tuple]:
        words, spans = [], []
        for line in filter(None, map(bytes.split, text.lower().splitlines())):
            spans.append((len(words), len(words) + len(line)))
            words += line
        if not words:
            return
        for (start, end), buckets in zip(
            spans, compute_buckets(words, spans), strict=True
        ):
            digest = xxhash.xxh3_128_digest(b" ".join(words[start:end]))
            yield start, end, start, end, digest, buckets[
                : count_required_bands(end - start - shingle_words + 1)
            ]
            if end - start < min_words <= len(words):
                yield compute_context_signature(words, start, end)

    @arrow_udf(from_arrow_type(_SIGNATURES_TYPE))
    def signatures_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_line_signatures(text)) for text in iter_utf8_texts(batch)],
            _SIGNATURES_TYPE,
        )

    return signatures_udf(text_col)


def _assign_clusters(paragraphs: DataFrame, components: DataFrame) -> DataFrame:
    """Add each paragraph's ``cluster``; paragraphs without edges form singleton clusters."""
    joined = paragraphs.join(
        components.toDF("paragraph", "cluster"), "paragraph", "left"
    )
    return joined.withColumns(
        {
            "is_linked": col("cluster").isNotNull(),
            "cluster": coalesce("cluster", "paragraph"),
        }
    )


def _find_similarity_components(
    texts: DataFrame, paragraphs: DataFrame, lsh_config: LshConfig
) -> DataFrame:
    """Return the connected components of verified matches between paragraphs sharing a bucket."""
    bucketed = paragraphs.select(
        "paragraph",
        (col("end") - col("start")).alias("words"),
        explode("buckets").alias("bucket"),
    )
    candidates = materialize(
        with_group_aggregates(
            bucketed,
            ["bucket"],
            "paragraph",
            F.count("*").alias("size"),
            ceil(F.sum("words") / lsh_config.block_words).alias("blocks"),
            having=col("size") > 1,
        )
    )
    paragraph_texts = _fetch_paragraph_texts(
        texts, materialize(paragraphs.join(candidates, "paragraph", "semi"))
    )
    blocks = candidates.withColumns(
        {"tile": _block_id(col("blocks")), "cluster": col("paragraph")}
    )
    components = materialize(
        connected_components(_verify_candidates(blocks, paragraph_texts, lsh_config))
    )
    multi_block = candidates.where(col("blocks") > 1).select(
        "bucket", "paragraph", "words"
    )
    if multi_block.isEmpty():
        return components
    unresolved = _filter_cross_cluster_candidates(
        materialize(_assign_clusters(multi_block, components)),
        paragraph_texts,
        lsh_config,
    )
    new_edges = materialize(
        _verify_candidates(
            _build_cross_cluster_tiles(unresolved, lsh_config),
            paragraph_texts,
            lsh_config,
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "paragraph"), num_blocks)


def _fetch_paragraph_texts(texts: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Return the ``text`` of each given paragraph, lowercased and with whitespace normalized."""

    def extract_paragraphs(text: bytes, spans: list[dict]) -> list[tuple[int, bytes]]:
        words = text.lower().split()
        return [
            (s["paragraph"], b" ".join(words[s["start"] : s["end"]])) for s in spans
        ]

    @arrow_udf(from_arrow_type(_TEXTS_TYPE))
    def paragraphs_udf(batch: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(extract_paragraphs, iter_utf8_texts(batch), spans.to_pylist())),
            _TEXTS_TYPE,
        )

    span = struct("paragraph", "start", "end")
    spans_by_doc = paragraphs.groupBy("key").agg(collect_list(span).alias("spans"))
    joined = texts.join(
        broadcast(spans_by_doc) if is_broadcastable(paragraphs) else spans_by_doc, "key"
    )
    extracted = joined.select(inline(paragraphs_udf("text", "spans")))
    return materialize(extracted.dropDuplicates(["paragraph"]))


def _verify_candidates(
    tiles: DataFrame, paragraph_texts: DataFrame, lsh_config: LshConfig
) -> DataFrame:
    """Return edges between the clusters of similar paragraphs, per ``bucket`` and ``tile``."""

    @arrow_udf(from_arrow_type(_EDGES_TYPE))
    def edges_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [list(_find_spanning_edges(tile.as_py(), lsh_config)) for tile in batch],
            _EDGES_TYPE,
        )

    members = collect_list(struct("cluster", "text")).alias("members")
    grouped = (
        tiles.join(paragraph_texts, "paragraph").groupBy("bucket", "tile").agg(members)
    )
    return grouped.select(inline(edges_udf("members"))).distinct()


def _find_spanning_edges(
    members: list[dict], lsh_config: LshConfig
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of similar clusters, comparing only against unvisited ones."""
    shingle_ids: dict[tuple, int] = {}
    shingle_sets = []
    for member in members:
        words = member["text"].split()
        shingles = zip(
            *(words[offset:] for offset in range(lsh_config.shingle_words)),
            strict=False,
        )
        shingle_sets.append(
            {shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles}
        )
    shingle_counts = Counter(
        shingle_id for shingles in shingle_sets for shingle_id in shingles
    )
    shared_shingles = {
        shingle_id for shingle_id, count in shingle_counts.items() if count > 1
    }
    unvisited = defaultdict(list)
    for member, shingles in zip(members, shingle_sets, strict=True):
        if len(shingles & shared_shingles) / len(shingles) >= lsh_config.threshold:
            unvisited[member["cluster"]].append(shingles)

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap / (len(a) + len(b) - overlap) >= lsh_config.threshold

    while unvisited:
        cluster, frontier = unvisited.popitem()
        while frontier and unvisited:
            shingles = frontier.pop()
            for other in list(unvisited):
                if any(
                    is_similar(shingles, other_shingles)
                    for other_shingles in unvisited[other]
                ):
                    frontier += unvisited.pop(other)
                    yield min(cluster, other), max(cluster, other)


def _filter_cross_cluster_candidates(
    members: DataFrame, paragraph_texts: DataFrame, lsh_config: LshConfig
) -> DataFrame:
    """Keep the members that share enough shingles with other clusters to possibly match one."""

    @arrow_udf("array<bigint>")
    def shingles_udf(batch: pa.Array) -> pa.Array:
        word_hashes = (hash_words(text.split()) for text in iter_utf8_texts(batch))
        unique_shingles = [
            np.unique(hash_shingles(hashes, lsh_config.shingle_words))
            for hashes in word_hashes
        ]
        return pa.array(
            [hashes.view(np.int64) for hashes in unique_shingles], pa.list_(pa.int64())
        )

    paragraphs = (
        members.select("paragraph", "cluster")
        .distinct()
        .join(paragraph_texts, "paragraph")
    )
    shingle_sets = materialize(
        paragraphs.select("paragraph", "cluster", shingles_udf("text").alias("all"))
    )
    exploded = (
        shingle_sets.withColumn("n", size("all"))
        .withColumn("shingle", explode("all"))
        .drop("all")
    )
    is_cross_cluster = (F.min("cluster") < F.max("cluster")).alias("bridge")
    shared_shingles = with_group_aggregates(
        exploded, ["shingle"], "paragraph", is_cross_cluster, having=col("bridge")
    )
    shared_counts = shared_shingles.groupBy("paragraph", "n").count()
    candidates = shared_counts.where(col("count") / col("n") >= lsh_config.threshold)
    return materialize(members.join(candidates, "paragraph", "semi"))


def _build_cross_cluster_tiles(members: DataFrame, lsh_config: LshConfig) -> DataFrame:
    """Pair each block outside a bucket's largest cluster with every block of that bucket."""
    cluster_sizes = members.groupBy("bucket", "cluster").agg(
        F.sum("words").alias("words")
    )
    layout = cluster_sizes.groupBy("bucket").agg(
        max_by("cluster", struct("words", "cluster")).alias("largest"),
        ceil(F.max("words") / lsh_config.block_words).alias("inner_blocks"),
        ceil((F.sum("words") - F.max("words")) / lsh_config.block_words).alias(
            "outer_blocks"
        ),
    )
    inner_blocks = col("inner_blocks")
    outer_blocks = col("outer_blocks")
    in_largest = col("cluster") == col("largest")
    block = when(in_largest, outer_blocks + _block_id(inner_blocks)).otherwise(
        _block_id(outer_blocks)
    )
    num_partners = when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks)
    with_layout = salted_join(
        members, layout.where(outer_blocks > 0), ["bucket"], "paragraph"
    )
    paired = with_layout.withColumn("partner", explode_range(0, num_partners - 1))
    tile = array(least(block, "partner"), greatest(block, "partner"))
    return paired.select("bucket", "paragraph", "cluster", tile.alias("tile"))
