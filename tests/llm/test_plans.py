"""Tests for the physical plans of the corpus queries."""

import pytest

from eventlens.llm import queries
from tests.llm.corpus import get_executed_plan


@pytest.fixture
def plans_of(spark, datasets, monkeypatch):
    """Capture the plans of a query's result and of each DataFrame it checkpoints or collects."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: plans.append(get_executed_plan(df)) or action(df)

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    return lambda query: "\n".join(
        [get_executed_plan(query(spark, datasets["sf0.001"])), *plans]
    )


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.secret_scan])
def test_exact_dedup_and_secret_scan_use_no_python_udfs(plans_of, query):
    plans = plans_of(query)
    assert not any(keyword in plans for keyword in ("Python", "Arrow", "Pandas"))


@pytest.mark.parametrize(
    "query", [queries.simhash_dedup, queries.substring_dedup, queries.benchmark_overlap]
)
def test_similarity_queries_avoid_cross_joins_and_single_partitions(plans_of, query):
    plans = plans_of(query)
    assert not any(
        keyword in plans for keyword in ("Cartesian", "NestedLoop", "SinglePartition")
    )
