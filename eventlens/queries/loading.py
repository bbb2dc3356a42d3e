"""Queries that ingest raw tables and keep stored tables up to date."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventlens.operators import quality
from eventlens.operators.events import PURCHASE
from eventlens.operators.guardrails import filter_settled_payments
from eventlens.plans.event_log import EventLog, summarize_event_log
from eventlens.plans.feed import FeedStore
from eventlens.plans.snapshot import summarize_snapshot, rebuild_snapshot
from eventlens.plans.user_table import UserTable
from eventlens.plans.wpau_series import WpauSeries, diff_series
from eventlens.queries.inputs import read_raw_events
from eventlens.queries.shared_sql import LOG_CTE, WINDOWS_CTE
from eventlens.session import create_scratch_dir
from eventlens.sources import tables
from eventlens.sources.batches import (
    split_into_equal_batches,
    stage_monthly_batches,
    split_off_latest,
)
from eventlens.sources.schemas import EVENTS_SCHEMA


def scan_table(
    spark: SparkSession, data_dir: str, name: str = "shop_events"
) -> DataFrame:
    """Read an input table (the event log by default) and validate it against its schema."""
    return tables.scan_table(spark, data_dir, name)


SCAN_TABLE_SQL = """
SELECT user_id, event_name, event_time, product_id, revenue_cents, received_at FROM shop_events"""


def ingest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map settled payments to the events schema and register them as the ``ledger_events`` view.

    This lets any event analysis run on the payment ledger.
    """
    column_mapping = {
        "event_name": lit(PURCHASE),
        "event_time": "paid_at",
        "product_id": lit(None),
        "revenue_cents": "amount_cents",
    }
    payments = filter_settled_payments(tables.scan_table(spark, data_dir, "payments"))
    return tables.ingest_table(
        payments, EVENTS_SCHEMA, column_mapping, view="ledger_events"
    )


INGEST_TABLE_SQL = """
SELECT user_id, 'purchase' AS event_name, paid_at AS event_time, NULL::BIGINT AS product_id,
       amount_cents AS revenue_cents
FROM payments WHERE status = 'settled'"""


def replace_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "shop_users",
) -> DataFrame:
    """Overwrite the stored copy of an input table (users by default) and read it back."""
    base_dir = output_dir or create_scratch_dir(spark)
    return tables.replace_table(
        tables.scan_table(spark, data_dir, name), f"{base_dir}/{name}"
    )


REPLACE_TABLE_SQL = (
    "SELECT user_id, signup_date, country, device, channel FROM shop_users"
)


def event_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues by received date, to catch client bugs before they skew metrics."""
    return quality.event_log_quality(read_raw_events(spark, data_dir))


_STEP_NAMES = "('view_product', 'add_to_cart', 'checkout', 'purchase')"
EVENT_LOG_QUALITY_SQL = f"""
SELECT received_at::DATE AS received_date, count(*) AS n_rows,
       count(*) - count(user_id) AS no_user, count(*) - count(event_time) AS no_time,
       count(*) FILTER (lower(trim(event_name, ' ')) IN {_STEP_NAMES})
           - count(*) FILTER (event_name IN {_STEP_NAMES}) AS misspelt_step,
       count(*) FILTER (event_name = 'purchase' AND coalesce(revenue_cents, 0) <= 0)
           AS unpriced_purchase,
       count(*) FILTER (received_at < event_time) AS clock_ahead,
       count(*) FILTER (received_at - INTERVAL 3 DAYS > event_time) AS overdue
FROM shop_events GROUP BY 1"""


def snapshot_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the users and events snapshot and summarize all input rows by date and outcome."""
    return summarize_snapshot(
        rebuild_snapshot(spark, data_dir, output_dir or create_scratch_dir(spark))
    )


SNAPSHOT_REBUILD_SQL = """
SELECT 'users' AS table_name, 'stored' AS outcome, signup_date::DATE AS row_date,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users, 0::BIGINT AS revenue_cents
FROM shop_users GROUP BY row_date
UNION ALL
SELECT 'events',
       CASE WHEN user_id IS NULL THEN 'no_user' WHEN event_time IS NULL THEN 'no_time'
            ELSE 'stored' END,
       event_time::DATE, count(*), count(DISTINCT user_id), coalesce(sum(revenue_cents), 0)::BIGINT
FROM shop_events GROUP BY 2, 3"""


def event_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid raw feed lines as typed events and quarantine invalid lines with a reason."""
    store = FeedStore(spark, output_dir or create_scratch_dir(spark))
    store.ingest(tables.scan_table(spark, data_dir, "event_feed"))
    return store.lines()


def event_log_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the event log in monthly batches, merging late-arriving events and dropping duplicates.

    The latest batch is replayed to simulate a restart; the merge is idempotent, so it adds no rows.
    """
    raw_events = read_raw_events(spark, data_dir)
    batches = stage_monthly_batches(
        raw_events, "received_at", create_scratch_dir(spark)
    )
    event_log = EventLog(spark, output_dir or create_scratch_dir(spark))
    for batch in batches + batches[-1:]:
        event_log.merge(batch)
    return summarize_event_log(event_log.read())


EVENT_LOG_INCREMENTAL_LOAD_SQL = f"""
WITH {LOG_CTE},
firsts AS (
    SELECT DISTINCT ON (user_id, event_name, event_time, product_id, revenue_cents) *
    FROM log ORDER BY received_at
)
SELECT day AS event_date, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (received_at::DATE > day) AS n_late, sum(cents)::BIGINT AS revenue_cents
FROM firsts GROUP BY day"""


def users_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the pending inserts, updates and deletes into the users table in three batches.

    The oldest batch is then replayed to simulate a restart; it does not overwrite newer changes.
    """
    users = tables.scan_table(spark, data_dir, "shop_users")
    batches = split_into_equal_batches(
        tables.scan_table(spark, data_dir, "user_updates"), "update_id", 3
    )
    table = UserTable(spark, output_dir or create_scratch_dir(spark))
    table.start_from(users)
    for batch in batches + batches[:1]:
        table.merge(batch)
    return table.read()


USERS_UPSERT_SQL = """
WITH winners AS (
    SELECT DISTINCT ON (user_id) * FROM user_updates
    WHERE user_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    ORDER BY changed_at DESC, update_id DESC
)
SELECT user_id, signup_date, country, device, channel, update_id AS last_update_id
FROM winners WHERE change_type = 'upsert'
UNION ALL
SELECT user_id, signup_date, country, device, channel, NULL
FROM shop_users ANTI JOIN winners USING (user_id)"""


def wpau_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the WPAU series as of a week ago, apply newer events and return the diff by date.

    The update is replayed to simulate a restart; it is idempotent, so the replay writes nothing.
    """
    raw_events = read_raw_events(spark, data_dir)
    initial_events, new_events = split_off_latest(
        raw_events, "received_at", timedelta(days=7)
    )
    wpau_store = WpauSeries(spark, output_dir or create_scratch_dir(spark))
    wpau_store.start_from(initial_events)
    previous_series = wpau_store.series.read()
    wpau_store.update(new_events)
    wpau_store.update(new_events)
    return diff_series(previous_series, wpau_store.series.read())


WPAU_RESTATEMENT_SQL = f"""
WITH {WINDOWS_CTE},
published AS (
    SELECT report_date, count(DISTINCT user_id) FILTER (bought) AS wpau_before
    FROM windows
    WHERE received_at <= (SELECT max(received_at) - INTERVAL 7 DAYS FROM shop_events)
    GROUP BY report_date HAVING max(day) = report_date
)
SELECT report_date, wpau_before, wpau,
       CASE WHEN wpau_before = wpau THEN 'unchanged' WHEN wpau_before <> wpau THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM weekly LEFT JOIN published USING (report_date)"""
