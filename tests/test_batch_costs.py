"""Check that micro-batch I/O does not grow with history and that a hot key does not skew tasks."""

from datetime import date, timedelta

import pytest

from eventlens.catalogue import QUERIES
from eventlens.operators.events import CART, PURCHASE, VIEW
from eventlens.session import session_settings
from eventlens.sources.dated import DatedTable
from eventlens.sources.files import HadoopFolder
from eventlens.streaming.funnel import FunnelStages
from eventlens.streaming.ingest import EventIngest
from eventlens.streaming.metrics import RetentionWeekly, WpauDaily
from eventlens.streaming.refunds import RefundMatching
from tests.support import (
    SKEWED_ROW_COUNT,
    FULL_SHUFFLE_SETTINGS,
    parse_time,
    run_micro_batch,
    events,
    table,
    users,
)

HEAVY_JOBS = [name for name in QUERIES if name.startswith("stream_")] + [
    "snapshot_rebuild",
    "event_log_incremental_load",
    "wpau_restatement",
    "churn_prediction",
    "churn_target_audience",
    "gaussian_mixture_segments",
]


def nth_date(offset_days):
    return f"{date(2025, 1, 6) + timedelta(offset_days):%m-%d}"


def test_listing_and_read_costs_stay_constant_across_batches(
    spark, tmp_path, monkeypatch
):
    fs_calls = []

    def with_call_tracking(method):
        return lambda folder: fs_calls.append(folder.path) or method(folder)

    for name in ("exists", "names"):
        monkeypatch.setattr(
            HadoopFolder, name, with_call_tracking(getattr(HadoopFolder, name))
        )
    log_table = DatedTable(spark, str(tmp_path), "user_id bigint, day int", "day")
    costs = []
    for batch_id in range(30):
        fs_calls.clear()
        batch_df = spark.range(4).selectExpr("id user_id", f"{batch_id} - id % 2 day")
        log_table.append(batch_df, f"batch{batch_id}")
        costs.append(
            (log_table.read([str(batch_id - 1), str(batch_id)]).count(), len(fs_calls))
        )
    assert len(set(costs[1:])) == 1 and log_table.read().count() == 120


@pytest.mark.parametrize(
    "job_class", [EventIngest, WpauDaily, RetentionWeekly, FunnelStages, RefundMatching]
)
def test_batch_reads_only_affected_date_partitions(
    spark, tmp_path, monkeypatch, job_class
):
    original_read = DatedTable.read
    partitions_read = []

    def read_and_count_partitions(partitioned_table, *args):
        df = original_read(partitioned_table, *args)
        partitions_read[-1] += len(
            {file.rpartition("/")[0] for file in df.inputFiles()}
        )
        return df

    monkeypatch.setattr(DatedTable, "read", read_and_count_partitions)
    days = [nth_date(28 * batch_id) for batch_id in range(5)]
    extra_args = (
        [users(spark, *enumerate(days))] if job_class is RetentionWeekly else []
    )
    job = job_class(spark, str(tmp_path), *extra_args)
    for batch_id, day in enumerate(days):
        steps = [(CART, f"{day} 09:00"), (VIEW, day), (PURCHASE, f"{day} 13:00")]
        input_dfs = [
            events(
                spark,
                *(
                    (user_id, *step)
                    for user_id in range(batch_id + 1)
                    for step in steps
                ),
            )
        ]
        if job_class is RefundMatching:
            payments_df = table(
                spark, "payments", [(batch_id, 1, 5, "settled", parse_time(day))]
            )
            input_dfs = [
                payments_df,
                table(
                    spark, "refunds", [(batch_id, batch_id, 5, parse_time(day), None)]
                ),
            ]
        partitions_read.append(0)
        run_micro_batch(job, *input_dfs)
    assert max(partitions_read) <= partitions_read[1] <= 1


def max_task_shuffle_rows(spark, first_stage_id):
    """Return the maximum shuffle records read by a task since ``first_stage_id``, and the next stage ID."""
    scala_context = spark.sparkContext._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    status_store = scala_context.statusStore()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    max_records = 0
    next_stage_id = scala_context.dagScheduler().nextStageId()
    for stage_id in range(
        next_stage_id if first_stage_id is None else first_stage_id, next_stage_id
    ):
        if (summary := status_store.taskSummary(stage_id, 0, quantiles)).isDefined():
            max_records = max(
                max_records, summary.get().shuffleReadMetrics().readRecords().apply(0)
            )
    return max_records, next_stage_id


@pytest.mark.parametrize("name", HEAVY_JOBS)
def test_heavy_jobs_avoid_shuffle_skew_on_hot_key(spark, busy_account, name):
    _, first_stage_id = max_task_shuffle_rows(spark, None)
    with session_settings(spark, FULL_SHUFFLE_SETTINGS):
        QUERIES[name](spark, busy_account).collect()
    max_records, _ = max_task_shuffle_rows(spark, first_stage_id)
    assert 0 < max_records < SKEWED_ROW_COUNT / 6
