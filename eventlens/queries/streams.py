"""Backfill each streaming job from the stored tables, restarting the job between batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from eventlens.models.segments import kmeans_segments
from eventlens.operators.engagement import engagement_features
from eventlens.queries.funnel import FUNNEL_USER_STAGES_SQL
from eventlens.queries.guardrails import SETTLED_CTE
from eventlens.queries.inputs import read_raw_events, read_users
from eventlens.queries.north_star import WPAU_DAILY_SQL
from eventlens.queries.retention import RETENTION_WEEKLY_SQL
from eventlens.queries.shared_sql import LOG_CTE, percent_sql
from eventlens.session import create_scratch_dir
from eventlens.sources.batches import split_off_latest
from eventlens.sources.stored import StoredTable
from eventlens.sources.tables import scan_table
from eventlens.streaming.backfill import backfill
from eventlens.streaming.carts import AbandonedCarts
from eventlens.streaming.funnel import FunnelStages
from eventlens.streaming.ingest import EventIngest
from eventlens.streaming.job import disable_state_row_tracking
from eventlens.streaming.metrics import (
    DailyKpis,
    PurchaserTotals,
    RetentionWeekly,
    WpauDaily,
)
from eventlens.streaming.refunds import RefundMatching
from eventlens.streaming.segments import SegmentScoring


def _read_event_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return read_raw_events(spark, data_dir), "received_at"


def stream_event_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream deduplicated events into the event log, and count invalid, late and duplicate rows."""
    job = EventIngest(spark, output_dir or create_scratch_dir(spark))
    return backfill(job, _read_event_history(spark, data_dir))


STREAM_EVENT_INGEST_SQL = """
SELECT event_time::DATE AS event_date,
       CASE WHEN user_id IS NULL OR event_time IS NULL THEN 'invalid'
            WHEN received_at > event_time + INTERVAL 3 DAYS THEN 'too_late'
            WHEN arrival = 1 THEN 'stored' ELSE 'repeat' END AS outcome,
       count(*) AS n_rows,
       coalesce(sum(revenue_cents) FILTER (event_name = 'purchase'), 0)::BIGINT AS revenue_cents
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, event_name, event_time, product_id, revenue_cents
        ORDER BY received_at) AS arrival
    FROM shop_events
)
GROUP BY 1, 2"""


def stream_wpau_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily WPAU incrementally, correcting past dates for late-arriving purchases."""
    job = WpauDaily(spark, output_dir or create_scratch_dir(spark))
    return backfill(job, _read_event_history(spark, data_dir))


STREAM_WPAU_DAILY_SQL = WPAU_DAILY_SQL


def stream_daily_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update DAU, buyers and revenue incrementally; a date is final three days after it ends."""
    job = DailyKpis(spark, output_dir or create_scratch_dir(spark))
    with disable_state_row_tracking(spark):
        return backfill(job, _read_event_history(spark, data_dir))


STREAM_DAILY_KPIS_SQL = f"""
WITH {LOG_CTE}
SELECT day AS report_date, count(DISTINCT user_id) FILTER (timely) AS dau,
       count(DISTINCT user_id) FILTER (timely AND bought) AS active_buyers,
       coalesce(sum(cents) FILTER (timely), 0) / 100 AS revenue_dollars,
       revenue_dollars / nullif(count(*) FILTER (timely AND bought), 0) AS aov_dollars,
       count(*) FILTER (NOT timely) AS late_events
FROM (SELECT *, received_at::DATE <= day + 3 AS timely FROM log)
GROUP BY day"""


def stream_retention_weekly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the cohort retention matrix incrementally by joining events to the user table."""
    job = RetentionWeekly(
        spark, output_dir or create_scratch_dir(spark), read_users(spark, data_dir)
    )
    return backfill(job, _read_event_history(spark, data_dir))


STREAM_RETENTION_WEEKLY_SQL = RETENTION_WEEKLY_SQL


def stream_rfm_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each purchaser's recency, frequency and monetary value for RFM scoring."""
    job = PurchaserTotals(spark, output_dir or create_scratch_dir(spark))
    return backfill(job, _read_event_history(spark, data_dir))


STREAM_RFM_UPSERT_SQL = f"""
WITH {LOG_CTE}
SELECT user_id, max(event_time) AS last_purchase_at,
       (SELECT today FROM latest) - max(day) AS recency_days,
       count(*) AS frequency, sum(cents)::BIGINT AS monetary_cents
FROM log WHERE bought GROUP BY user_id"""


def stream_funnel_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each viewer's first-session funnel timestamps, handling out-of-order events."""
    job = FunnelStages(spark, output_dir or create_scratch_dir(spark))
    return backfill(job, _read_event_history(spark, data_dir))


STREAM_FUNNEL_STAGES_SQL = FUNNEL_USER_STAGES_SQL


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one reminder trigger for each cart item that is not purchased within 24 hours."""
    job = AbandonedCarts(spark, output_dir or create_scratch_dir(spark))
    return backfill(job, _read_event_history(spark, data_dir))


STREAM_ABANDONED_CARTS_SQL = f"""
WITH {LOG_CTE},
timely AS (
    SELECT * FROM log WHERE product_id IS NOT NULL AND received_at <= event_time + INTERVAL 3 DAYS
)
SELECT DISTINCT user_id, product_id, event_time AS carted_at
FROM timely c
WHERE event_name = 'add_to_cart'
  AND event_time + INTERVAL 4 DAYS <= (SELECT max(received_at) FROM shop_events)
  AND NOT EXISTS (
      SELECT 1 FROM timely p
      WHERE p.bought AND p.user_id = c.user_id AND p.product_id = c.product_id
        AND p.event_time > c.event_time AND p.event_time < c.event_time + INTERVAL 1 DAY
  )"""


def stream_refund_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the refund and payment streams, and alert on payment dates with a high refund rate."""
    payments, refunds = (
        scan_table(spark, data_dir, name) for name in ("payments", "refunds")
    )
    job = RefundMatching(spark, output_dir or create_scratch_dir(spark))
    with disable_state_row_tracking(spark):
        return backfill(job, (payments, "paid_at"), (refunds, "refunded_at"))


STREAM_REFUND_MATCHING_SQL = f"""
WITH {SETTLED_CTE}
SELECT paid_at::DATE AS paid_date, count(DISTINCT s.payment_id) AS n_payments,
       count(DISTINCT n.payment_id) AS n_refunded,
       coalesce(sum(n.amount_cents), 0)::BIGINT AS refunded_cents,
       {percent_sql("n_refunded", "n_payments")} AS refund_pct, refund_pct >= 3 AS alert
FROM settled s LEFT JOIN notices n
  ON n.payment_id = s.payment_id AND refunded_at BETWEEN paid_at AND paid_at + INTERVAL 14 DAYS
GROUP BY 1"""


def stream_segment_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign users to k-means segments as the last 7 days of events stream in.

    If no saved model exists, one is first fitted on the earlier events and saved.
    """
    base_dir = output_dir or create_scratch_dir(spark)
    raw_events = read_raw_events(spark, data_dir)
    initial_events, recent_events = split_off_latest(
        raw_events, "received_at", timedelta(days=7)
    )
    model_path = f"{base_dir}/kmeans_model"
    if not StoredTable(spark, model_path).versions():
        _, model = kmeans_segments(engagement_features(initial_events))
        model.save(spark, model_path)
    job = SegmentScoring(spark, base_dir, model_path)
    job.start_from(initial_events)
    return backfill(job, (recent_events, "received_at"))
