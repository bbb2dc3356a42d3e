"""Guardrail metric queries that detect regressions hidden by growth in the north star metric."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import guardrails
from eventlens.queries.inputs import read_events
from eventlens.queries.shared_sql import COHORT_GRID_CTE, LOG_CTE, percent_sql
from eventlens.sources.tables import scan_table

SETTLED_CTE = """
settled AS (SELECT * FROM payments WHERE status = 'settled'),
notices AS (SELECT DISTINCT ON (refund_id) * FROM refunds)"""


def purchase_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile purchase events with settled payments to detect fake or duplicate purchases."""
    payments = scan_table(spark, data_dir, "payments")
    return guardrails.purchase_reconciliation(read_events(spark, data_dir), payments)


PURCHASE_RECONCILIATION_SQL = f"""
WITH {LOG_CTE}, {SETTLED_CTE},
sold AS (
    SELECT user_id, day AS report_date, count(*) AS n, sum(cents)::BIGINT AS cents
    FROM log WHERE bought GROUP BY ALL
),
booked AS (
    SELECT user_id, paid_at::DATE AS report_date, count(*) AS n, sum(amount_cents)::BIGINT AS cents
    FROM settled WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, report_date, coalesce(s.n, 0) AS n_purchases,
       coalesce(s.cents, 0) AS purchase_cents, coalesce(b.n, 0) AS n_payments,
       coalesce(b.cents, 0) AS paid_cents,
       CASE WHEN b.n IS NULL THEN 'no_payment' WHEN s.n IS NULL THEN 'no_purchase'
            WHEN s.n <> b.n THEN 'count_differs' ELSE 'amount_differs' END AS issue
FROM sold s FULL JOIN booked b USING (user_id, report_date)
WHERE s.n IS DISTINCT FROM b.n OR s.cents <> b.cents"""


def refund_rate_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check weekly refund rates against the 3% threshold and report net revenue and net buyers."""
    payments, refunds = (
        scan_table(spark, data_dir, name) for name in ("payments", "refunds")
    )
    return guardrails.refund_rate_guardrail(payments, refunds)


REFUND_RATE_GUARDRAIL_SQL = f"""
WITH {SETTLED_CTE},
charges AS (
    SELECT *, date_trunc('week', paid_at)::DATE AS paid_week,
           (SELECT sum(n.amount_cents) FROM notices n WHERE n.payment_id = s.payment_id) AS back
    FROM settled s
),
netted AS (
    SELECT *, amount_cents - coalesce(back, 0) AS net,
           sum(amount_cents - coalesce(back, 0)) OVER (PARTITION BY paid_week, user_id) AS own_net
    FROM charges
)
SELECT paid_week, count(*) AS n_payments, count(back) AS n_refunded,
       {percent_sql("n_refunded", "n_payments")} AS refund_pct, refund_pct >= 3 AS breach,
       sum(amount_cents)::BIGINT AS gross_cents, sum(net)::BIGINT AS net_cents,
       count(DISTINCT user_id) AS buyers, count(DISTINCT user_id) FILTER (own_net > 0) AS net_buyers
FROM netted GROUP BY paid_week"""


def guardrail_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pass/fail result for refund rate, week-4 retention and net promoter score."""
    table_names = ("shop_events", "shop_users", "payments", "refunds", "survey_answers")
    return guardrails.guardrail_scorecard(
        *(scan_table(spark, data_dir, name) for name in table_names)
    )


GUARDRAIL_SCORECARD_SQL = f"""
WITH {COHORT_GRID_CTE}, {SETTLED_CTE},
fourth_weeks AS (
    SELECT active::INTEGER AS kept, cohort_week = max(cohort_week) OVER () AS newest
    FROM grid WHERE week_offset = 4 AND ended
),
opinions AS (
    SELECT age < 28 AS is_recent, (score > 8)::INTEGER - (score < 7)::INTEGER AS vote
    FROM (SELECT *, (SELECT today FROM latest) - answered_at::DATE AS age FROM survey_answers)
    WHERE user_id IS NOT NULL AND score BETWEEN 0 AND 10 AND age BETWEEN 0 AND 55
    QUALIFY row_number() OVER (PARTITION BY user_id, age < 28
                               ORDER BY answered_at DESC, answer_id DESC) = 1
)
SELECT 'refund_rate' AS guardrail,
       {percent_sql("count(*) FILTER (payment_id IN (SELECT payment_id FROM notices))", "count(*)")}
           AS observed,
       3::DOUBLE AS baseline, observed < baseline AS passed
FROM settled WHERE (SELECT today FROM latest) - paid_at::DATE BETWEEN 0 AND 27
UNION ALL
SELECT 'w4_retention',
       {percent_sql("sum(kept) FILTER (newest)", "count(*) FILTER (newest)")} AS observed,
       {percent_sql("sum(kept) FILTER (NOT newest)", "count(*) FILTER (NOT newest)")} AS baseline,
       observed >= baseline
FROM fourth_weeks
UNION ALL
SELECT 'nps',
       {percent_sql("sum(vote) FILTER (is_recent)", "count(*) FILTER (is_recent)")} AS observed,
       {percent_sql("sum(vote) FILTER (NOT is_recent)", "count(*) FILTER (NOT is_recent)")}
           AS baseline,
       abs(observed - baseline) < 2 + 5e-11
FROM opinions"""
