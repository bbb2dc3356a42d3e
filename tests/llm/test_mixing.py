"""Tests for resampling sources to match target mixture weights."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from eventlens.llm import mixing, queries
from eventlens.sources.tables import create_literal_df
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, rows

SCHEMA = "doc_id bigint, text string, source string"


def test_sampling_rates_meet_targets_with_capped_exponential_tilt(spark):
    rng = random.Random(0)
    doc_counts = {
        "hot": 3000,
        "even": 400,
        "scarce": 150,
        "tiny": 20,
        None: 300,
        "unlisted": 50,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    corpus = [
        (i, "", source, int(rng.lognormvariate(5, 1.3)) + 1)
        for i, source in enumerate(sources)
    ]
    corpus += [(10_000 + i, "", "hot", 77) for i in range(2000)]
    source_weights = {"hot": 1.0, "even": 1.0, "scarce": 0.5, "tiny": 2.0, None: 0.7}
    weights_df = create_literal_df(
        spark, source_weights.items(), "source string, weight double"
    )

    def collect_mix(num_partitions):
        docs_df = make_documents_df(
            spark, corpus, f"{SCHEMA}, tokens bigint", num_partitions
        )
        return mixing.mix_sources(
            mixing.compute_document_sizes(docs_df, col("tokens")), weights_df, 0.6
        ).collect()

    actual = collect_mix(3)
    assert_same_rows(actual, collect_mix(7))
    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row.source].append(row)
    targets = {
        source: source_rows[0].target for source, source_rows in rows_by_source.items()
    }
    assert sum(targets.values()) == pytest.approx(0.6 * sum(row[3] for row in corpus))
    assert (
        targets["tiny"] == 3 * rows_by_source["tiny"][0].source_size
        and targets["unlisted"] == 0
    )
    assert targets[None] == pytest.approx(0.7 * targets["hot"])
    for source, source_rows in rows_by_source.items():
        expected_size = sum(row.rate * row.size for row in source_rows)
        assert expected_size == pytest.approx(targets[source], rel=1e-5)
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-200 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate)
            for row in source_rows
        )
        abs_error = abs(sum(row.taken for row in source_rows) - targets[source])
        assert abs_error <= 0.01 * targets[source]


def test_default_mix_handles_edge_case_rows(spark):
    corpus = [
        (1, "x " * 300_000, "B"),
        (2, "one\ttwo\u00a0three\nfour", "a"),
        *[(3, "same row", "é")] * 2,
        (4, None, "é"),
        (None, "no id", None),
        (5, " ", None),
    ]
    docs_df = make_documents_df(spark, corpus, SCHEMA)
    mix_df = queries.build_default_mix(docs_df).cache()
    # The three small sources are capped at 3x their size, so B gets the remaining budget.
    assert_same_rows(
        rows(mix_df.select("doc_id", "size", "source_size", "target", "taken")),
        [
            (1, 300_000, 300_000, 299_982.0, 300_000),
            (2, 3, 3, 9.0, 9),
            *[(3, 2, 4, 12.0, 6)] * 2,
            (4, 0, 4, 12.0, 0),
            (None, 2, 2, 6.0, 6),
            (5, 0, 2, 6.0, 0),
        ],
    )
    repeated_df = mixing.repeat_documents(docs_df, mix_df)
    assert repeated_df.columns == [*docs_df.columns, "copy_no"]
    copy_counts = Counter({1: 1, 2: 3, 3: 6, None: 3})
    expected = [
        (doc_id, i + 1) for doc_id in copy_counts for i in range(copy_counts[doc_id])
    ]
    assert_same_rows(rows(repeated_df.select("doc_id", "copy_no")), expected)


def test_default_weights_follow_source_name_order(spark):
    sources = ["A", "B", "a", "b", "é", None]
    corpus = [
        (10 * i + j, "w " * 6, source)
        for i, source in enumerate(sources)
        for j in range(10)
    ]
    mix_df = queries.build_default_mix(make_documents_df(spark, corpus, SCHEMA))
    sampled_sizes = dict(rows(mix_df.groupBy("source").sum("taken")))
    assert [sampled_sizes[source] for source in sources] == [30, 60, 90, 30, 60, 90]
