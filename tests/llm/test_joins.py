"""Tests that salted joins match unsalted results and spread skewed keys across partitions."""

from pyspark.sql.functions import col, count, expr, greatest, lit, spark_partition_id

from eventlens.llm import joins
from eventlens.llm.documents import document_key, drop_documents, deduplicate_documents
from eventlens.session import session_settings
from tests.llm.corpus import make_documents_df, get_executed_plan
from tests.support import assert_same_rows, rows

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_skewed_key_is_spread_across_partitions(spark):
    skewed = spark.range(4000).withColumn("k", greatest(col("id") - 3600, lit(0)))
    expected = [(i, 1 if i > 3600 else 3601) for i in range(4000)]
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        counts = skewed.groupBy("k").agg(count("*").alias("n"))
        for joined in (
            joins.salted_join(skewed, counts, ["k"], "id"),
            joins.with_group_aggregates(skewed, ["k"], "id", count("*").alias("n")),
        ):
            actual = rows(joined.select("id", "n", spark_partition_id()))
            assert sorted(row[:2] for row in actual) == expected
            partition_ids = [partition_id for *_, partition_id in actual]
            assert max(map(partition_ids.count, set(partition_ids))) < 2000


def test_broadcasts_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        for num_rows in (5, 6):
            joined = spark.range(9).join(
                joins.broadcast_if_small(spark.range(num_rows)), "id"
            )
            assert ("Broadcast" in get_executed_plan(joined)) == (num_rows == 5)


def test_drop_and_deduplicate_handle_null_and_duplicate_ids(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, None), (2, "c")]
    )
    keep_flags = docs.select(
        document_key().alias("key"), expr("NOT text <=> 'b' AS kept")
    )
    remaining = drop_documents(docs, keep_flags.filter("NOT kept"))
    deduplicated = deduplicate_documents(docs, keep_flags)
    assert remaining.columns == deduplicated.columns == docs.columns
    expected = [(1, "a"), (None, None), (2, "c")]
    assert_same_rows(rows(remaining.select("doc_id", "text")), [(1, "a"), *expected])
    assert_same_rows(rows(deduplicated.select("doc_id", "text")), expected)
