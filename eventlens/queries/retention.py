"""Cohort retention and growth accounting queries."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import retention, sketches
from eventlens.queries.inputs import read_events, read_users
from eventlens.queries.shared_sql import (
    COHORT_GRID_CTE,
    LOG_CTE,
    percent_sql,
    rounded_percent_sql,
)
from eventlens.session import create_scratch_dir
from eventlens.sources.tables import replace_table


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signups per week, used as the denominator of every retention rate."""
    return retention.cohort_sizes(read_users(spark, data_dir))


COHORT_SIZES_SQL = """
SELECT signup_date::DATE - (isodow(signup_date) - 1)::INTEGER AS cohort_week, count(*) AS size
FROM shop_users WHERE signup_date IS NOT NULL GROUP BY ALL"""


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and active week, as a compact base table for retention analysis."""
    return retention.weekly_activity(read_events(spark, data_dir))


WEEKLY_ACTIVITY_SQL = (
    f"WITH {LOG_CTE} SELECT user_id, week AS active_week FROM log GROUP BY ALL"
)


def retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each signup cohort that is active in each of its first 12 weeks."""
    return retention.retention_weekly(
        read_events(spark, data_dir), read_users(spark, data_dir)
    )


def retention_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention over complete weeks only, to avoid understating it for recent cohorts."""
    return retention.retention_observed(
        read_events(spark, data_dir), read_users(spark, data_dir)
    )


_MATRIX = f"""
WITH {COHORT_GRID_CTE}
SELECT cohort_week, week_offset,
       {rounded_percent_sql("count(*) FILTER (active)", "count(*)")} AS retention_pct,
       count(*) FILTER (active) AS active_users, count(*) AS cohort_size
FROM grid WHERE week_offset < 12
GROUP BY cohort_week, week_offset"""
RETENTION_WEEKLY_SQL = f"{_MATRIX} HAVING bool_or(active)"
RETENTION_OBSERVED_SQL = f"{_MATRIX} HAVING bool_or(ended)"


def retention_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a retention curve for each acquisition channel."""
    return retention_by_dimension(spark, data_dir, by="channel")


def retention_by_dimension(
    spark: SparkSession, data_dir: str, by: str = "device"
) -> DataFrame:
    """Compute a retention curve for each value of the user attribute ``by`` (default: device)."""
    events = read_events(spark, data_dir)
    users = read_users(spark, data_dir)
    return retention.retention_by_dimension(events, users, by)


_CURVES_BY = f"""
WITH {COHORT_GRID_CTE}
SELECT {{by}}, week_offset, count(*) FILTER (active) AS active_users, count(*) AS eligible_users,
       {percent_sql("active_users", "eligible_users")} AS retention_pct
FROM grid WHERE begun
GROUP BY 1, 2"""
RETENTION_BY_CHANNEL_SQL = _CURVES_BY.format(by="channel")
RETENTION_BY_DIMENSION_SQL = _CURVES_BY.format(by="device")


def retention_power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit power-law and exponential decay models to each channel's retention curve."""
    events = read_events(spark, data_dir)
    users = read_users(spark, data_dir)
    return retention.retention_power_law_fit(events, users)


RETENTION_POWER_LAW_FIT_SQL = f"""
WITH {COHORT_GRID_CTE},
points AS (
    SELECT channel, week_offset AS k, count(*) FILTER (active) / count(*) AS kept
    FROM grid WHERE ended AND week_offset > 0
    GROUP BY 1, 2 HAVING kept > 0
)
SELECT channel, count(*) AS n_points,
       exp(regr_intercept(ln(kept), ln(k))) AS power_scale,
       regr_slope(ln(kept), ln(k)) AS power_exponent,
       CASE WHEN min(kept) < max(kept) THEN corr(ln(kept), ln(k)) ** 2 END AS power_r2,
       exp(regr_intercept(ln(kept), k)) AS exp_scale,
       regr_slope(ln(kept), k) AS exp_rate,
       CASE WHEN min(kept) < max(kept) THEN corr(ln(kept), k) ** 2 END AS exp_r2
FROM points GROUP BY channel HAVING n_points >= 3"""


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's cumulative revenue per signup by week, for payback analysis."""
    return retention.cohort_revenue_curve(
        read_events(spark, data_dir), read_users(spark, data_dir)
    )


COHORT_REVENUE_CURVE_SQL = f"""
WITH {COHORT_GRID_CTE}
SELECT cohort_week, week_offset, count(*) AS cohort_size, count(*) FILTER (bought) AS buyers,
       sum(cents)::BIGINT AS revenue_cents,
       sum(sum(cents)) OVER (PARTITION BY cohort_week ORDER BY week_offset) / 100 / count(*)
           AS cumulative_dollars_per_user
FROM grid WHERE begun AND week_offset < 12
GROUP BY 1, 2"""


def retention_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly churn hazard and Kaplan-Meier survival per channel.

    Users who are still active are right-censored rather than counted as churned.
    """
    return retention.retention_survival(
        read_events(spark, data_dir), read_users(spark, data_dir)
    )


RETENTION_SURVIVAL_SQL = f"""
WITH {LOG_CTE},
lives AS (
    SELECT user_id, channel, (max(day - signup_date::DATE) // 7)::INTEGER AS lived,
           max(day) <= (SELECT today - 28 FROM latest) AS gone
    FROM log JOIN shop_users USING (user_id)
    WHERE day >= signup_date::DATE
    GROUP BY user_id, channel
),
steps AS (
    SELECT s.channel, s.weeks, count(*) AS at_risk,
           count(*) FILTER (lived = s.weeks AND gone) AS churned,
           count(*) FILTER (lived = s.weeks AND NOT gone) AS censored,
           churned / at_risk AS hazard
    FROM (SELECT DISTINCT channel, lived AS weeks FROM lives) s
    JOIN lives l ON l.channel IS NOT DISTINCT FROM s.channel AND lived >= s.weeks
    GROUP BY 1, 2
)
SELECT *, product(1 - hazard) OVER (PARTITION BY channel ORDER BY weeks) AS survival FROM steps"""


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, resurrected and lost users per week, and compute the quick ratio."""
    return retention.growth_accounting(read_events(spark, data_dir))


GROWTH_ACCOUNTING_SQL = f"""
WITH {LOG_CTE},
seen AS (SELECT DISTINCT user_id, week, min(week) OVER (PARTITION BY user_id) AS debut FROM log),
present AS (
    SELECT s.week AS active_week, count(*) AS active_users,
           count(*) FILTER (s.week = s.debut) AS new_users, count(p.week) AS retained_users,
           active_users - new_users - retained_users AS resurrected_users
    FROM seen s LEFT JOIN seen p ON p.user_id = s.user_id AND p.week = s.week - 7
    GROUP BY 1
),
absent AS (
    SELECT p.week + 7 AS active_week, count(*) AS lost
    FROM seen p ANTI JOIN seen s ON s.user_id = p.user_id AND s.week = p.week + 7
    GROUP BY 1
)
SELECT present.*, coalesce(lost, 0) AS lost_users,
       (new_users + resurrected_users) / lost AS quick_ratio
FROM present LEFT JOIN absent USING (active_week)"""


def weekly_return_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weekly Theta sketches and estimate how many users return 1 to 11 weeks later."""
    base_dir = output_dir or create_scratch_dir(spark)
    weekly_sketches = sketches.build_weekly_theta_sketches(read_events(spark, data_dir))
    return sketches.weekly_return_approx(
        replace_table(weekly_sketches, f"{base_dir}/weekly_sketches")
    )
