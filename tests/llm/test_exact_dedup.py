"""Tests for exact deduplication."""

import hashlib

import duckdb
import pytest
from pyspark.sql.functions import length, struct

from eventlens.llm import exact_dedup, queries
from tests.llm.corpus import make_documents_df, get_executed_plan
from tests.support import assert_same_rows, rows

LONG_TEXT = "word " * 400_000


def test_query_matches_reference_sql(spark, datasets):
    connection = duckdb.connect()
    connection.read_parquet(f"{datasets['sf0.01']}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.execute(queries.EXACT_DEDUP_SQL).fetchall()
    assert_same_rows(rows(queries.exact_dedup(spark, datasets["sf0.01"])), expected)


def test_edge_cases_across_multiple_merge_rounds(spark):
    # Each row is (doc_id, text, keep_id, group_size).
    cases = [
        *((n, "hot", 100, 60) for n in range(100, 160)),
        (1, None, 1, 2),
        (2, "", 1, 2),
        (3, "Case", 3, 1),
        (4, "case", 4, 1),
        (5, LONG_TEXT, 5, 2),
        (6, LONG_TEXT, 5, 2),
        (7, LONG_TEXT + ".", 7, 1),
        *[(8, "twice", 8, 3)] * 2,
        (None, "twice", 8, 3),
        (None, "alone", None, 1),
        (-(2**63), "ends", -(2**63), 2),
        (2**63 - 1, "ends", -(2**63), 2),
    ]
    docs = make_documents_df(spark, [case[:2] for case in cases], partitions=11)
    expected = [
        (
            doc_id,
            keep_id,
            group_size,
            doc_id == keep_id,
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text, keep_id, group_size in cases
    ]
    assert_same_rows(
        rows(exact_dedup.find_exact_duplicates(docs, fan_in=2).drop("key")), expected
    )


@pytest.mark.parametrize(
    "runs, fan_in, rounds", [(1, 2, 1), (8, 2, 3), (9, 2, 4), (64, 8, 2)]
)
def test_each_merge_round_uses_one_shuffle_and_no_hash_aggregate(
    spark, runs, fan_in, rounds
):
    initial_runs = spark.range(runs, numPartitions=4).selectExpr(
        "id AS run", "id * 0 AS signature", "struct(id) AS keeper", "1 AS copies"
    )
    merged = exact_dedup.merge_runs(initial_runs, fan_in)
    plan = get_executed_plan(merged)
    assert plan.count("Exchange") == rounds and "HashAggregate" not in plan
    assert rows(merged) == [(0, (0,), runs)]


def test_raises_on_signature_collision(spark, monkeypatch):
    weak_signature = struct(
        length("text").cast("string").cast("binary").alias("digest")
    )
    monkeypatch.setattr(exact_dedup, "_signature", lambda: weak_signature)
    with pytest.raises(exact_dedup.SignatureCollisionError):
        exact_dedup.find_exact_duplicates(
            make_documents_df(spark, [(1, "one"), (2, "two")])
        )


def test_empty_input(spark):
    assert rows(exact_dedup.find_exact_duplicates(make_documents_df(spark, []))) == []
