"""Test state store efficiency and checkpoint format compatibility of stateful streaming jobs."""

from datetime import date
from pathlib import Path

import pytest

from eventlens.catalogue import QUERIES, plain_sql
from eventlens.operators.events import PURCHASE, VIEW
from eventlens.session import session_settings
from eventlens.streaming.job import StreamJob
from eventlens.streaming.metrics import DailyKpis
from eventlens.streaming.refunds import RefundMatching
from tests.support import (
    assert_matches_sql,
    parse_time,
    run_micro_batch,
    events,
    rows,
    table,
)

HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.fixture
def backfilled(spark, datasets, tmp_path, monkeypatch):
    """Backfill the edge-case dataset and return one stateful operator's progress per batch."""
    original_start, queries = StreamJob.start, []
    monkeypatch.setattr(
        StreamJob,
        "start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )

    def run(query_name: str, operator_name: str) -> list:
        result = QUERIES[query_name](spark, datasets["odd"], str(tmp_path))
        assert_matches_sql(result, datasets["odd"], plain_sql(query_name))
        states = (
            state for query in queries for state in query.lastProgress.stateOperators
        )
        return [state for state in states if state.operatorName == operator_name]

    return run


def file_counts_per_folder(path: Path) -> set[int]:
    parent_dirs = [file.parent for file in path.rglob("*.parquet")]
    return {parent_dirs.count(parent_dir) for parent_dir in parent_dirs}


def test_daily_kpis_replay_no_changelogs_and_do_one_state_lookup_per_row(
    backfilled, tmp_path
):
    batches = backfilled("stream_daily_kpis", "dedupe")
    assert [
        state.customMetrics["rocksdbNumReplayChangelogFiles"] for state in batches
    ] == [0] * 3
    for state in batches:
        n_input_rows = (
            state.numRowsUpdated + state.customMetrics["numDroppedDuplicateRows"]
        )
        assert state.customMetrics["rocksdbGetCount"] == n_input_rows
    assert file_counts_per_folder(tmp_path / "daily_kpis") == {1}


def test_daily_kpis_resume_across_changelog_and_snapshot_checkpoints(spark, tmp_path):
    purchase = (1, PURCHASE, "01-01", None, 300)
    null_name = (2, None, "01-01")
    invalid_rows = [
        (None, PURCHASE, "01-01", None, 900),
        (3, VIEW, None, None, 0, "01-01"),
    ]
    null_revenue = (2, PURCHASE, "01-01", None, None)
    late = (4, PURCHASE, "01-01", None, 50, "01-05")
    batches = [
        [purchase, purchase, null_name, *invalid_rows],
        [],
        [null_name],
        [purchase, null_revenue, late],
    ]
    changelog_key = (
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    )
    job = DailyKpis(spark, str(tmp_path))
    for batch_id, batch in enumerate(batches):
        with session_settings(spark, {} if batch_id % 2 else {changelog_key: "true"}):
            run_micro_batch(job, events(spark, *batch))
    assert rows(job.result()) == [(date(2025, 1, 1), 2, 2, 9.0, 2.25, 1)]


def test_refunds_use_one_state_store_per_partition_and_one_file_per_week(
    backfilled, tmp_path
):
    batches = backfilled("stream_refund_matching", "symmetricHashJoin")
    stores_per_partition = [
        state.numStateStoreInstances / state.numShufflePartitions for state in batches
    ]
    assert stores_per_partition == [1] * 3 and file_counts_per_folder(
        tmp_path / "ledger"
    ) == {1}


@pytest.mark.parametrize(
    "begun_with",
    [
        {},
        {"spark.sql.streaming.join.stateFormatVersion": "2"},
        {"spark.sql.streaming.stateStore.providerClass": HDFS_STATE_STORE_PROVIDER},
    ],
)
def test_refunds_resume_with_original_state_format(spark, tmp_path, begun_with):
    statuses = [
        (1, "settled"),
        (2, "settled"),
        (2, "settled"),
        (None, "settled"),
        (3, None),
    ]
    payments = table(
        spark,
        "payments",
        [(n, None, 90, status, parse_time("01-01")) for n, status in statuses],
    )
    first_refund = (1, 1, 10, parse_time("01-02"), None)
    null_amount = (2, 1, None, parse_time("01-02"), None)
    later_refunds = [
        (3 + i, n, 20, parse_time("01-15"), None) for i, n in enumerate([2, 3, None])
    ]
    job = RefundMatching(spark, str(tmp_path))
    with session_settings(spark, begun_with):
        run_micro_batch(
            job, payments, table(spark, "refunds", [first_refund, first_refund])
        )
    run_micro_batch(
        job,
        payments.limit(0),
        table(spark, "refunds", [first_refund, null_amount, *later_refunds]),
    )
    assert rows(job.result()) == [(date(2025, 1, 1), 4, 2, 50, 50.0, True)]
