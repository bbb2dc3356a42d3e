"""Near-duplicate detection with SimHash (Charikar, 2002)."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lower, lpad

from eventlens.llm.documents import select_keyed_texts, keep_priority
from eventlens.llm.gray_index import find_hamming_edges
from eventlens.llm.joins import salted_join, with_group_aggregates
from eventlens.llm.text import iter_utf8_texts
from eventlens.operators.components import connected_components
from eventlens.session import materialize

_SHINGLES_PER_BATCH = 65_535


def simhash_fingerprint(
    text: Column | str, shingle_words: int = 3, seed: int = 42
) -> Column:
    """Compute a text's 64-bit SimHash by bitwise majority vote over its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count once
    per occurrence. A text shorter than a shingle is treated as a single shingle, and a text with
    no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash_bytes(text, shingle_words, seed)
            for text in iter_utf8_texts(texts)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash(text)


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2, seed: int = 42
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``
    (the group's smallest id), ``group_size``, ``kept`` and the ``key`` used by
    ``deduplicate_documents``. Null and empty texts have fingerprint 0, which is matched like any
    other. A null id is kept only if its group has no non-null id. Duplicate rows each count toward
    ``group_size`` and get the same ``kept`` value. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    fingerprint = simhash_fingerprint("text", shingle_words, seed).alias("fingerprint")
    fingerprinted = materialize(
        select_keyed_texts(documents).select("key", fingerprint)
    )
    distinct_fingerprints = materialize(fingerprinted.select("fingerprint").distinct())
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    )
    with_components = salted_join(
        fingerprinted,
        components.toDF("fingerprint", "component"),
        ["fingerprint"],
        "key",
        "left",
    )
    members = with_group_aggregates(
        materialize(
            with_components.withColumn(
                "component", coalesce("component", "fingerprint")
            )
        ),
        ["component"],
        "key",
        F.min(keep_priority())["key"].alias("keeper"),
        count("*").alias("group_size"),
    )
    return members.select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
        "group_size",
        (col("keeper") == col("key")).alias("kept"),
        "key",
    )


def _compute_simhash_bytes(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    shingle_length = min(shingle_words, len(words))
    shingles = zip(
        *(itertools.islice(words, offset, None) for offset in range(shingle_length)),
        strict=False,
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(seed)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
