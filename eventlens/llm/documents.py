"""Build document keys and use them to filter and deduplicate the corpus.

The join key combines ``doc_id`` with a checksum of the text, so per-document results join back
to the correct row even when ids are null or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from eventlens.llm.joins import broadcast_if_small
from eventlens.session import materialize


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def valid_utf8_text() -> Column:
    """Return the full ``text`` with invalid UTF-8 replaced by U+FFFD, so it is safe to decode."""
    return make_valid_utf8(text_or_empty()).alias("text")


def document_key() -> Column:
    """Return the composite key of ``doc_id`` and text checksum. Duplicate rows share a key."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("checksum"))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only ``key`` and a null-safe ``text`` to avoid column name collisions."""
    return documents.select(document_key().alias("key"), text_or_empty().alias("text"))


def keep_priority(prefer_largest_id: bool = False) -> Column:
    """Return a struct whose minimum per group contains the ``key`` to keep. Null ids sort last."""
    doc_id = col("key.doc_id")
    sort_key = bitwise_not(doc_id) if prefer_largest_id else doc_id
    return struct(doc_id.isNull().alias("unnamed"), sort_key.alias("order"), "key")


def drop_documents(documents: DataFrame, to_drop: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` appears in ``to_drop``, preserving all columns."""
    keys = broadcast_if_small(materialize(to_drop.select("key")))
    return _pack_rows(documents).join(keys, "key", "anti").select("row.*")


def deduplicate_documents(documents: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return one row for each document marked ``kept`` in ``dedup_results``.

    ``dedup_results`` must have one row, with its ``key``, per input row.
    """
    key_counts = dedup_results.groupBy("key", "kept").count()
    affected_keys = materialize(key_counts.filter(~col("kept") | (col("count") > 1)))
    unaffected = drop_documents(documents, affected_keys)
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unaffected
    duplicate_rows = _pack_rows(documents).join(
        broadcast_if_small(duplicate_keys), "key", "semi"
    )
    deduplicated = duplicate_rows.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unaffected.union(deduplicated.select("row.*"))


def _pack_rows(documents: DataFrame) -> DataFrame:
    return documents.select(document_key().alias("key"), struct("*").alias("row"))
