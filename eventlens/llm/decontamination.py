"""Detect benchmark contamination with a prefix-filtered set join (Xiao, Wang, Lin and Yu, 2008).

Each sliding window of a benchmark item is a set of positional shingles. A document span that
shares k of a window's n shingles must share at least one of any n - k + 1, so only the n - k + 1
rarest (the window's prefix) are joined with the corpus. Length and position filters prune
candidate pairs where the document is too short, or the shingle too close to either end, for the
window to fit. The remaining candidates are verified word by word.

The corpus is scanned twice, to count shingles and to probe, and its texts are never shuffled.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    asc_nulls_first,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from eventlens.functions.columns import bit_mask
from eventlens.llm.documents import select_keyed_texts
from eventlens.llm.joins import salted_join
from eventlens.llm.text import hash_shingles, iter_utf8_texts, hash_words
from eventlens.session import materialize

# Words are runs of ASCII letters, digits and non-ASCII bytes; A-Z is lowercased.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

# The shingle filter is sized at 16 64-bit words per token, capped at 32 MB.
_FILTER_WORDS_PER_TOKEN = 16
_MAX_FILTER_WORDS = 1 << 22

_WORDS_TYPE = pa.list_(pa.binary())
_WINDOWS_TYPE = pa.list_(
    pa.struct({"words": _WORDS_TYPE, "tokens": pa.list_(pa.int64())})
)
_PROBE_TYPE = pa.struct(
    {"token": pa.int64(), "position": pa.int64(), "context": _WORDS_TYPE}
)
_PROBE_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "probes": pa.list_(_PROBE_TYPE)})


@dataclass(frozen=True)
class _ShingleFilter:
    """Bounded-size, single-hash Bloom filter that prunes shingles before the join.

    It has no false negatives and few false positives.
    """

    bitmap: np.ndarray
    shingle_lengths: list[int]

    def passing(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the token and position of each shingle that passes the filter."""
        hashes = hash_words(words)
        for length in self.shingle_lengths:
            tokens = hash_shingles(hashes, length).view(np.int64)
            slots = self.bitmap[(tokens >> 6) & (len(self.bitmap) - 1)]
            positions = np.flatnonzero((slots >> (tokens & 63)) & 1)
            yield from zip(tokens[positions].tolist(), positions.tolist(), strict=True)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find document spans that match ``window_words`` consecutive words of a benchmark item.

    A shorter item forms a single window, and an item without words has none. A window-sized span
    matches if at least ``min_containment`` of the window's shingles occur at the same positions;
    a value of 1 requires an exact match.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any match),
    ``item_ids`` (sorted, distinct), ``contaminated`` and the join ``key`` for ``drop_documents``.
    Null texts have no words. An item with a null id is matched but not listed, and duplicate items
    count once. Texts are not truncated, other columns are ignored, and either table may be empty.
    """
    if not (0 < min_containment <= 1 and 1 <= shingle_words <= window_words):
        raise ValueError(
            "min_containment must be in (0, 1], and a shingle must fit in a window"
        )
    texts = select_keyed_texts(documents)
    windows = materialize(
        _build_benchmark_windows(
            benchmark, window_words, shingle_words, min_containment
        )
    )
    lengths = [
        length for (length,) in windows.select("shingle_words").distinct().collect()
    ]
    shingles = windows.select("*", posexplode("tokens").alias("offset", "token")).drop(
        "tokens"
    )
    frequencies = _count_corpus_shingles(
        texts, _build_shingle_filter(shingles, lengths)
    )
    prefixes = materialize(_select_prefix_shingles(shingles, frequencies))
    doc_probes = materialize(
        _extract_probes(texts, _build_shingle_filter(prefixes, lengths), window_words)
    )

    matched_positions = sequence("start", col("start") + F.size("words") - 1)
    hits = (
        _find_verified_matches(doc_probes, prefixes, window_words)
        .groupBy("row")
        .agg(
            F.size(_collect_distinct_elements(matched_positions))
            .cast("long")
            .alias("n_hit"),
            sort_array(_collect_distinct_elements(col("item_ids"))).alias("item_ids"),
        )
    )
    return doc_probes.join(hits, "row", "left").select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
        "key",
    )


def _tokenize_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    return (
        text.translate(_NORMALIZATION_TABLE).split() for text in iter_utf8_texts(texts)
    )


def _collect_distinct_elements(arrays: Column) -> Column:
    """Aggregate: collect the distinct elements of a group's arrays."""
    return array_distinct(flatten(collect_set(arrays)))


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return the distinct benchmark windows with their shingle tokens and source item ids."""

    def iter_windows(words: list[bytes]) -> Iterator[tuple[list[bytes], np.ndarray]]:
        window_len = min(window_words, len(words))
        shingle_len = min(shingle_words, len(words))
        tokens = hash_shingles(hash_words(words), shingle_len).view(np.int64)
        for start in range(len(words) - window_len + 1 if words else 0):
            yield words[start : start + window_len], tokens[
                start : start + window_len - shingle_len + 1
            ]

    @arrow_udf(from_arrow_type(_WINDOWS_TYPE))
    def extract_windows(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_windows(words)) for words in _tokenize_texts(texts)],
            _WINDOWS_TYPE,
        )

    n_shingles = F.size("tokens")
    return (
        benchmark.select("item_id", inline(extract_windows("text")))
        .groupBy("words", "tokens")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("n_shingles", n_shingles)
        .withColumn("shingle_words", F.size("words") - n_shingles + 1)
        .withColumn("needed", ceil(F.round(n_shingles * min_containment, 9)))
    )


def _build_shingle_filter(
    shingles: DataFrame, shingle_lengths: list[int]
) -> _ShingleFilter:
    size = min(
        1 << (shingles.count() * _FILTER_WORDS_PER_TOKEN).bit_length(),
        _MAX_FILTER_WORDS,
    )
    slot = shiftright("token", 6).bitwiseAND(size - 1)
    slots, bits = (
        shingles.groupBy(slot).agg(bit_or(bit_mask(col("token")))).toArrow().columns
    )
    bitmap = np.zeros(size, np.int64)
    bitmap[slots.to_numpy()] = bits.to_numpy()
    return _ShingleFilter(bitmap, shingle_lengths)


def _count_corpus_shingles(
    texts: DataFrame, shingle_filter: _ShingleFilter
) -> DataFrame:
    @arrow_udf("array<bigint>")
    def extract_tokens(batch: pa.Array) -> pa.Array:
        candidates = [
            [token for token, _ in shingle_filter.passing(words)]
            for words in _tokenize_texts(batch)
        ]
        return pa.array(candidates, pa.list_(pa.int64()))

    occurrences = texts.select(explode(extract_tokens("text")).alias("token"))
    return occurrences.groupBy("token").agg(count("*").alias("frequency"))


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's rarest shingles as its prefix.

    Shingles absent from the corpus have a null frequency and sort first.
    """
    by_frequency = Window.partitionBy("words").orderBy(
        asc_nulls_first("frequency"), "token"
    )
    with_frequency = salted_join(shingles, frequencies, ["token"], "words", "left")
    ranked = with_frequency.withColumn("rank", row_number().over(by_frequency))
    return ranked.where("rank <= n_shingles - needed + 1").drop("rank", "frequency")


def _extract_probes(
    texts: DataFrame, shingle_filter: _ShingleFilter, context_words: int
) -> DataFrame:
    """Return each document's word count and candidate prefix shingles.

    Each candidate includes up to ``context_words`` words on either side of its start position.
    """

    def build_probes(words: list[bytes]) -> list[tuple]:
        return [
            (
                token,
                position,
                words[max(position - context_words, 0) : position + context_words],
            )
            for token, position in shingle_filter.passing(words)
        ]

    @arrow_udf(from_arrow_type(_PROBE_RESULT_TYPE))
    def scan_texts(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([(len(words), build_probes(words))], _PROBE_RESULT_TYPE)
                for words in _tokenize_texts(batch)
            ]
        )

    scanned = texts.select("key", scan_texts("text").alias("scan"))
    return scanned.select(monotonically_increasing_id().alias("row"), "key", "scan.*")


def _find_verified_matches(
    doc_probes: DataFrame, prefixes: DataFrame, context_words: int
) -> DataFrame:
    """Join probes to prefixes, prune by length and position, and verify each match at ``start``."""
    probes = doc_probes.select("row", "n_words", inline("probes"))
    window_len = F.size("words")
    start = col("position") - col("offset")
    context_start = greatest(col("position") - context_words, lit(0))

    def shingle_matches(index: Column) -> Column:
        doc_shingle = F.slice(
            "context", (start - context_start + index).cast("int"), "shingle_words"
        )
        return doc_shingle == F.slice("words", index, "shingle_words")

    overlap = F.size(F.filter(sequence(lit(1), "n_shingles"), shingle_matches))
    in_bounds = (col("n_words") >= window_len) & start.between(
        0, col("n_words") - window_len
    )
    candidates = salted_join(probes, prefixes, ["token"], "row")
    return candidates.where(when(in_bounds, overlap >= col("needed"))).withColumn(
        "start", start
    )
