"""Guardrails for the north star metric: payment reconciliation, refunds, retention and NPS."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from eventlens.functions.columns import total
from eventlens.functions.dates import start_of_day, moment, start_of_week
from eventlens.functions.ratios import percent, round_for_comparison
from eventlens.operators.events import (
    PURCHASE,
    has_event_name,
    get_latest_event_time,
    get_valid_events,
)
from eventlens.operators.retention import build_cohort_grid

REFUND_LIMIT_PCT = 3.0
NPS_DRIFT_LIMIT = 2.0


def filter_settled_payments(payments: DataFrame) -> DataFrame:
    """Return the payments whose status is ``settled``."""
    return payments.filter(col("status") == "settled")


def with_refunds(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add each payment's ``refunded_cents`` (null if not refunded), deduplicating refunds first."""
    refund_totals = (
        refunds.select("refund_id", "payment_id", "amount_cents")
        .distinct()
        .groupBy("payment_id")
        .agg(total("amount_cents").alias("refunded_cents"))
    )
    return payments.join(refund_totals, "payment_id", "left")


def purchase_reconciliation(
    events: DataFrame, payments: DataFrame, purchase: str = PURCHASE
) -> DataFrame:
    """Return mismatches between purchase events and settled payments, per user and date."""
    purchases = (
        get_valid_events(events)
        .filter(has_event_name(purchase))
        .select(
            "user_id",
            col("event_date").alias("report_date"),
            lit(1).alias("n_purchases"),
            col("revenue_cents").alias("purchase_cents"),
        )
    )
    settled_payments = (
        filter_settled_payments(payments)
        .filter(col("user_id").isNotNull())
        .select(
            "user_id",
            to_date("paid_at").alias("report_date"),
            lit(1).alias("n_payments"),
            col("amount_cents").alias("paid_cents"),
        )
    )
    metric_cols = ("n_purchases", "purchase_cents", "n_payments", "paid_cents")
    issue = (
        when(col("n_payments") == 0, "no_payment")
        .when(col("n_purchases") == 0, "no_purchase")
        .when(col("n_purchases") != col("n_payments"), "count_differs")
        .when(col("purchase_cents") != col("paid_cents"), "amount_differs")
    )
    return (
        purchases.unionByName(settled_payments, allowMissingColumns=True)
        .groupBy("user_id", "report_date")
        .agg(*(total(name).alias(name) for name in metric_cols))
        .withColumn("issue", issue)
        .filter(col("issue").isNotNull())
    )


def refund_rate_guardrail(
    payments: DataFrame, refunds: DataFrame, limit_pct: float = REFUND_LIMIT_PCT
) -> DataFrame:
    """Compute refund rate, net revenue and net buyers per payment week, whatever the refund date."""
    buyer_totals = (
        with_refunds(filter_settled_payments(payments), refunds)
        .groupBy(start_of_week("paid_at").alias("paid_week"), "user_id")
        .agg(
            count("*").alias("payments"),
            count("refunded_cents").alias("refunded"),
            F.sum("amount_cents").alias("gross"),
            (F.sum("amount_cents") - total("refunded_cents")).alias("net"),
        )
    )
    refund_pct = percent(F.sum("refunded"), F.sum("payments"))
    return buyer_totals.groupBy("paid_week").agg(
        F.sum("payments").alias("n_payments"),
        F.sum("refunded").alias("n_refunded"),
        refund_pct.alias("refund_pct"),
        (refund_pct >= limit_pct).alias("breach"),
        F.sum("gross").alias("gross_cents"),
        F.sum("net").alias("net_cents"),
        count("user_id").alias("buyers"),
        count(when(col("net") > 0, col("user_id"))).alias("net_buyers"),
    )


def guardrail_scorecard(
    events: DataFrame,
    users: DataFrame,
    payments: DataFrame,
    refunds: DataFrame,
    answers: DataFrame,
    days: int = 28,
) -> DataFrame:
    """Check refund rate, week-4 retention and net promoter score (NPS) against their baselines.

    A metric with no data is null, as is its ``passed`` flag.
    """
    as_of = moment(get_latest_event_time(events))
    observed = col("observed")
    baseline = col("baseline")

    def evaluate_guardrail(name: str, metrics: DataFrame, passed: Column) -> DataFrame:
        return metrics.select(lit(name).alias("guardrail"), "*", passed.alias("passed"))

    refund_rate = _recent_refund_rate(payments, refunds, as_of, days)
    nps = _net_promoter_scores(answers, as_of, days)
    drift = round_for_comparison(F.abs(observed - baseline))
    return (
        evaluate_guardrail("refund_rate", refund_rate, observed < baseline)
        .union(
            evaluate_guardrail(
                "w4_retention", _week_4_retention(events, users), observed >= baseline
            )
        )
        .union(evaluate_guardrail("nps", nps, drift <= NPS_DRIFT_LIMIT))
    )


def _is_in_last_days(time_col: str, as_of: Column, days: int) -> Column:
    return (col(time_col) >= start_of_day(as_of, 1 - days)) & (
        col(time_col) < start_of_day(as_of, 1)
    )


def _recent_refund_rate(
    payments: DataFrame, refunds: DataFrame, as_of: Column, days: int
) -> DataFrame:
    """Return the refund rate of payments in the last ``days`` dates, with the limit as baseline."""
    recent_payments = filter_settled_payments(payments).filter(
        _is_in_last_days("paid_at", as_of, days)
    )
    return with_refunds(recent_payments, refunds).agg(
        percent(count("refunded_cents"), count("*")).alias("observed"),
        lit(REFUND_LIMIT_PCT).alias("baseline"),
    )


def _week_4_retention(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compare the latest cohort to complete week 4 with all earlier cohorts pooled."""
    count_cols = ("active_users", "cohort_size")
    latest_counts = [max_by(name, "cohort_week") for name in count_cols]
    earlier_counts = [F.sum(name) - max_by(name, "cohort_week") for name in count_cols]
    cohorts = build_cohort_grid(events, users, range(4, 5), whole_weeks=True)
    return cohorts.agg(
        percent(*latest_counts).alias("observed"),
        percent(*earlier_counts).alias("baseline"),
    )


def _net_promoter_scores(answers: DataFrame, as_of: Column, days: int) -> DataFrame:
    """Compute NPS for the current and previous periods, from each user's latest answer in each."""
    score = col("score")
    latest_answers = (
        answers.filter(col("user_id").isNotNull() & score.between(0, 10))
        .filter(_is_in_last_days("answered_at", as_of, 2 * days))
        .withColumn(
            "periods_ago", (~_is_in_last_days("answered_at", as_of, days)).cast("int")
        )
        .groupBy("periods_ago", "user_id")
        .agg(max_by(score, struct("answered_at", "answer_id")).alias("score"))
    )

    def compute_nps(periods_ago: int) -> Column:
        period_score = when(col("periods_ago") == periods_ago, score)
        return percent(
            count_if(period_score >= 9) - count_if(period_score <= 6),
            count(period_score),
        )

    return latest_answers.agg(
        compute_nps(0).alias("observed"), compute_nps(1).alias("baseline")
    )
