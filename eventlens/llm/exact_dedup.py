"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition is a run of signatures. In every round, runs whose ids differ only in their
last digit (base ``fan_in``) are sorted, shuffled and merged into one run with a single entry per
text. Runs are partitioned by signature, so the last round is as parallel as the first, and even a
text with a billion duplicates takes only one entry per merged run.

Entries merge only if their SHA-256 digest, byte length and an independent checksum all match.
The texts in each group are also compared byte for byte before results are returned.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    lower,
    octet_length,
    sha2,
    spark_partition_id,
    unhex,
)

from eventlens.functions.columns import named_struct
from eventlens.llm.documents import select_keyed_texts, keep_priority
from eventlens.llm.joins import broadcast_if_small, salted_join
from eventlens.session import materialize


class SignatureCollisionError(RuntimeError):
    """Raised when two different texts have the same digest, length and checksum."""


def find_exact_duplicates(
    documents: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 8,
) -> DataFrame:
    """Group identical texts and mark the smallest or largest id (per ``keep``) in each as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and the join ``key`` for ``deduplicate_documents``. Null text is treated as
    empty. A null id is kept only if its group has no non-null id. Duplicate rows each count toward
    ``group_size`` and share the same ``kept`` value. Texts are not truncated, other columns are
    ignored, and empty input returns no rows.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    texts = select_keyed_texts(documents)
    signatures = materialize(
        texts.select(
            "key", _signature().alias("signature"), spark_partition_id().alias("run")
        )
    )
    initial_runs = signatures.select(
        "run",
        "signature",
        keep_priority(keep == "largest").alias("keeper"),
        lit(1).alias("copies"),
    )
    duplicate_groups = merge_runs(initial_runs, fan_in).filter(col("copies") > 1)
    with_groups = materialize(
        salted_join(
            signatures.drop("run"), duplicate_groups, ["signature"], "key", "left"
        )
    )
    _check_signature_collisions(texts, with_groups.filter(col("copies").isNotNull()))

    canonical_key = coalesce("keeper.key", "key")
    return with_groups.select(
        "key.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (canonical_key == col("key")).alias("kept"),
        lower(F.hex("signature.digest")).alias("text_sha256"),
        "key",
    )


def merge_runs(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge numbered runs, ``fan_in`` at a time, into one row per ``signature``."""
    max_run_id = runs.agg(F.max("run")).first()[0] or 1
    while max_run_id:
        renumbered = runs.withColumn("run", floor(col("run") / fan_in))
        # min() over a struct uses sort-based aggregation, which streams through the sorted rows.
        runs = (
            renumbered.sortWithinPartitions("run", "signature")
            .groupBy("run", "signature")
            .agg(F.min("keeper").alias("keeper"), F.sum("copies").alias("copies"))
        )
        max_run_id //= fan_in
    return runs.drop("run")


def _signature() -> Column:
    return named_struct(
        digest=unhex(sha2("text", 256)),
        length=octet_length("text"),
        checksum=col("key.checksum"),
    )


def _check_signature_collisions(texts: DataFrame, copies: DataFrame) -> None:
    duplicate_texts = texts.join(
        broadcast_if_small(copies.select("key").distinct()), "key", "semi"
    )
    distinct_texts = duplicate_texts.select(
        _signature().alias("signature"), "text"
    ).distinct()
    if (
        collision := distinct_texts.groupBy("signature")
        .count()
        .filter(col("count") > 1)
        .first()
    ):
        raise SignatureCollisionError(f"different texts share {collision.signature}")
