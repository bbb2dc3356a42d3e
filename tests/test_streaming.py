"""Streaming jobs give the batch answer for any cuts, and after a crash at the worst moment."""

import itertools
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from eventlens.catalogue import plain_sql
from eventlens.models.kmeans import KMeansModel
from eventlens.models.segments import kmeans_segments
from eventlens.operators.engagement import engagement_features
from eventlens.operators.events import CART, PURCHASE, VIEW
from eventlens.queries.inputs import read_raw_events, read_users
from eventlens.queries.streams import stream_segment_scoring
from eventlens.sources import stored
from eventlens.sources.batches import split_into_equal_batches, split_off_latest
from eventlens.sources.dated import DatedTable
from eventlens.sources.stored import StoredTable
from eventlens.sources.tables import scan_table
from eventlens.streaming.backfill import InputChanged, backfill
from eventlens.streaming.carts import AbandonedCarts
from eventlens.streaming.funnel import FunnelStages
from eventlens.streaming.ingest import EventIngest
from eventlens.streaming.job import OutOfOrderDelivery, read_inbox_stream
from eventlens.streaming.metrics import (
    DailyKpis,
    PurchaserTotals,
    RetentionWeekly,
    WpauDaily,
)
from eventlens.streaming.refunds import RefundMatching
from eventlens.streaming.segments import SegmentScoring
from tests.support import (
    assert_matches_sql,
    parse_time,
    run_micro_batch,
    events,
    rows,
    table,
)

JOBS = {
    "stream_event_ingest": EventIngest,
    "stream_wpau_daily": WpauDaily,
    "stream_daily_kpis": DailyKpis,
    "stream_retention_weekly": RetentionWeekly,
    "stream_rfm_upsert": PurchaserTotals,
    "stream_funnel_stages": FunnelStages,
    "stream_abandoned_carts": AbandonedCarts,
    "stream_refund_matching": RefundMatching,
}


@pytest.fixture
def despite_crashes(monkeypatch):
    """Rerun an action until it ends, crashing it after each table's second and third write.

    The write is then durable but its micro-batch is not. Tables also compact much sooner.
    """
    writes = []

    def crashing(write):
        def write_then_crash(target, *arguments):
            write(target, *arguments)
            writes.append(target.path)
            if writes.count(target.path) in (2, 3):
                raise RuntimeError("made-up crash")

        return write_then_crash

    def run(action):
        for crashes in itertools.count():
            try:
                result = action()
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
            else:
                assert crashes >= 2
                return result

    monkeypatch.setattr(StoredTable, "_write", crashing(StoredTable._write))
    monkeypatch.setattr(DatedTable, "append", crashing(DatedTable.append))
    monkeypatch.setattr(stored, "COMPACT_AFTER", 3)
    return run


@pytest.mark.parametrize("name", JOBS)
def test_crashes_neither_lose_nor_recount_rows(
    spark, datasets, name, tmp_path, despite_crashes
):
    data_dir = datasets["odd"]
    sources = {"shop_events": "received_at"}
    if name == "stream_refund_matching":
        sources = {"payments": "paid_at", "refunds": "refunded_at"}
    histories = [
        (scan_table(spark, data_dir, table), sources[table]) for table in sources
    ]
    extra = [read_users(spark, data_dir)] if name == "stream_retention_weekly" else []
    result = despite_crashes(
        lambda: backfill(
            JOBS[name](spark, str(tmp_path), *extra), *histories, deliveries=5
        )
    )
    assert_matches_sql(result, data_dir, plain_sql(name))


@pytest.mark.parametrize("leader", [0, 1])
def test_either_of_payments_and_refunds_may_run_ahead(
    spark, datasets, leader, tmp_path
):
    data_dir = datasets["odd"]
    batches = [
        split_into_equal_batches(scan_table(spark, data_dir, name), time, 2)
        for name, time in [("payments", "paid_at"), ("refunds", "refunded_at")]
    ]
    job = RefundMatching(spark, str(tmp_path))
    for side in (leader, 1 - leader):
        for batch in batches[side]:
            run_micro_batch(
                job, *(batch if n == side else batches[n][0].limit(0) for n in (0, 1))
            )
    assert_matches_sql(job.result(), data_dir, plain_sql("stream_refund_matching"))


def test_refund_matching_forgets_what_both_streams_have_passed(
    spark, datasets, tmp_path
):
    payments, refunds = (
        split_into_equal_batches(scan_table(spark, datasets["sf0.01"], name), time, 5)
        for name, time in [("payments", "paid_at"), ("refunds", "refunded_at")]
    )
    job = RefundMatching(spark, str(tmp_path))
    kept = [run_micro_batch(job, *batch) for batch in zip(payments, refunds)]
    assert kept[-1] < 3 * kept[0]


def make_clock_skewed_batches(spark):
    crowd = [(user, VIEW, "01-01") for user in range(100)]
    return [
        events(spark, *crowd, (1, VIEW, "12-24", None, 0, "01-01")),
        events(spark, (1, VIEW, "01-02")),
        events(spark, (1, VIEW, "01-01", None, 0, "01-03"), (1, VIEW, "01-20")),
        events(spark, (1, VIEW, "12-24", None, 0, "01-21")),
    ]


def test_state_is_evicted_by_arrival_time_and_not_by_a_fast_clock(spark, tmp_path):
    job = DailyKpis(spark, str(tmp_path))
    kept = [
        run_micro_batch(job, delivery) for delivery in make_clock_skewed_batches(spark)
    ]
    assert min(kept[:2]) >= 100 and kept[-1] < 10
    assert [row.dau for row in job.result().collect()] == [100, 1, 1, 1]


def test_ingest_finds_repeats_across_batches_without_state(spark, tmp_path):
    job = EventIngest(spark, str(tmp_path))
    assert [
        run_micro_batch(job, delivery) for delivery in make_clock_skewed_batches(spark)
    ] == [0] * 4
    assert dict(rows(job.result().groupBy("outcome").sum("n_rows"))) == {
        "stored": 103,
        "repeat": 2,
    }


def test_a_running_job_picks_up_each_new_delivery(spark, tmp_path):
    first = events(spark, (1, PURCHASE, "01-05", None, 300))
    late = events(
        spark, (1, PURCHASE, "01-02", None, -100, "01-09"), (2, VIEW, "01-09")
    )
    inbox = f"{tmp_path}/inbox"
    first.write.parquet(inbox)
    job = PurchaserTotals(spark, str(tmp_path))
    query = job.start(read_inbox_stream(spark, inbox, first.schema), every="1 second")
    try:
        query.processAllAvailable()
        assert rows(job.result()) == [(1, parse_time("01-05"), 0, 1, 300)]
        late.write.parquet(inbox, mode="append")
        # The first wait may be ended by a trigger that listed the inbox just before that write.
        query.processAllAvailable()
        query.processAllAvailable()
        assert rows(job.result()) == [(1, parse_time("01-05"), 4, 2, 200)]
    finally:
        query.stop()


def test_a_late_view_moves_the_funnel_window(spark, tmp_path):
    job = FunnelStages(spark, str(tmp_path))
    run_micro_batch(
        job, events(spark, (1, CART, "01-02 10:00"), (1, CART, "01-01 08:00"))
    )
    assert rows(job.result()) == []
    run_micro_batch(
        job, events(spark, (1, VIEW, "01-09 09:00"), (1, PURCHASE, "01-09 10:00"))
    )
    assert rows(job.result()) == [
        (1, parse_time("01-09 09:00"), None, None, parse_time("01-09 10:00"))
    ]
    run_micro_batch(job, events(spark, (1, VIEW, "01-02 09:00", None, 0, "01-30")))
    assert rows(job.result()) == [
        (1, parse_time("01-02 09:00"), parse_time("01-02 10:00"), None, None)
    ]


def test_a_cart_is_decided_when_the_last_timely_purchase_could_have_come(
    spark, tmp_path
):
    job = AbandonedCarts(spark, str(tmp_path))
    run_micro_batch(job, events(spark, (1, CART, "01-01", 7), (2, CART, "01-01", 7)))
    last_chance = (2, PURCHASE, "01-02 11:59:59.999999", 7, 0, "01-05 11:59:59.999999")
    run_micro_batch(job, events(spark, last_chance))
    assert rows(job.result()) == []
    run_micro_batch(job, events(spark, (None, None, None, None, None, "01-05")))
    assert rows(job.result()) == [(1, 7, parse_time("01-01"))]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_scoring_assigns_current_features_to_the_saved_centres(
    spark, datasets, dataset, tmp_path
):
    data_dir = datasets[dataset]
    known, _ = split_off_latest(
        read_raw_events(spark, data_dir), "received_at", timedelta(days=7)
    )
    _, model = kmeans_segments(engagement_features(known))
    for _ in range(2):
        result = stream_segment_scoring(spark, data_dir, str(tmp_path))
        features = result.drop("cluster", "centre")
        assert_matches_sql(features, data_dir, plain_sql("engagement_features"))
    for row in result.collect():
        gaps = (model.centres - row[1:5]) / model.scaling.deviations
        assert row.cluster == np.linalg.norm(gaps, axis=1).argmin()
        assert row.centre == model.centres[row.cluster].tolist()


def test_scoring_survives_crashes(spark, datasets, tmp_path, despite_crashes):
    data_dir = datasets["odd"]
    result = despite_crashes(
        lambda: stream_segment_scoring(spark, data_dir, str(tmp_path))
    )
    assert_matches_sql(
        result.drop("cluster", "centre"), data_dir, plain_sql("engagement_features")
    )


def test_scoring_removes_users_whose_last_view_has_left_the_window(spark, tmp_path):
    history = events(
        spark, (1, VIEW, "01-01 11:59"), (2, VIEW, "01-01"), (2, VIEW, "01-01 09:00")
    )
    kmeans_segments(engagement_features(history))[1].save(spark, f"{tmp_path}/model")
    job = SegmentScoring(spark, str(tmp_path), f"{tmp_path}/model")
    job.start_from(history)
    assert sorted(row[:2] for row in rows(job.result())) == [(1, 1), (2, 2)]
    run_micro_batch(job, events(spark, (1, PURCHASE, "01-29")))
    assert [row[:2] for row in rows(job.result())] == [(2, 1)]
    assert np.array_equal(
        KMeansModel.load(spark, f"{tmp_path}/model").centres, job.model.centres
    )


def test_scoring_writes_only_changed_and_removed_users(spark, tmp_path):
    history = events(
        spark, (1, VIEW, "01-01"), *((n, VIEW, "01-20") for n in range(2, 50))
    )
    kmeans_segments(engagement_features(history))[1].save(spark, f"{tmp_path}/model")
    job = SegmentScoring(spark, str(tmp_path), f"{tmp_path}/model")
    job.start_from(history)
    run_micro_batch(job, events(spark, (2, VIEW, "01-30")))
    newest = spark.read.parquet(
        f"{job.assignments.path}/{job.assignments.versions()[0].folder}"
    )
    assert dict(rows(newest.select("user_id", "views_28d"))) == {1: None, 2: 2}
    assert job.result().count() == 48


def test_a_delivery_out_of_order_is_refused_before_it_is_counted(spark, tmp_path):
    job = DailyKpis(spark, str(tmp_path))
    run_micro_batch(job, events(spark, (1, VIEW, "01-01"), (1, VIEW, "02-01")))
    run_micro_batch(job, events(spark, (2, VIEW, "01-31 13:00")))
    counted = rows(job.result())
    with pytest.raises(StreamingQueryException, match=OutOfOrderDelivery.__name__):
        run_micro_batch(job, events(spark, (3, PURCHASE, "01-01", None, 500)))
    assert rows(job.result()) == counted and len(counted) == 3


def test_refunds_out_of_order_are_refused(spark, tmp_path):
    def notice(number, on):
        return table(spark, "refunds", [(number, 1, 5, parse_time(on), None)])

    job = RefundMatching(spark, str(tmp_path))
    payments = table(spark, "payments", [(1, 1, 5, "settled", parse_time("01-01"))])
    run_micro_batch(job, payments, notice(1, "03-01"))
    with pytest.raises(StreamingQueryException, match=OutOfOrderDelivery.__name__):
        run_micro_batch(job, payments.limit(0), notice(2, "01-02"))


def test_a_backfill_refuses_changed_input(spark, tmp_path):
    job = PurchaserTotals(spark, str(tmp_path))
    history = events(spark, (1, PURCHASE, "01-01"))
    backfill(job, (history, "received_at"), deliveries=1)
    with pytest.raises(InputChanged):
        backfill(job, (history.union(history), "received_at"), deliveries=1)
