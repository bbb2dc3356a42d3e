"""Queries for the north-star metric, weekly purchasing active users (WPAU), and related KPIs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import candidates, identity, north_star, sketches
from eventlens.queries.inputs import read_events, read_users
from eventlens.queries.shared_sql import (
    LOG_CTE,
    WINDOWS_CTE,
    percent_sql,
    rounded_percent_sql,
)
from eventlens.session import create_scratch_dir
from eventlens.sources.tables import replace_table, scan_table


def wpau_daily(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count distinct buyers over the trailing 7-day window ending on each date."""
    return north_star.wpau_daily(read_events(spark, data_dir, as_of))


WPAU_DAILY_SQL = f"WITH {WINDOWS_CTE} SELECT report_date, wpau FROM weekly"


def wpau_recent(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return WPAU for the latest 14 report dates, for the weekly meeting."""
    return north_star.wpau_recent(read_events(spark, data_dir, as_of))


WPAU_RECENT_SQL = f"{WPAU_DAILY_SQL} ORDER BY report_date DESC LIMIT 14"


def wpau_revenue_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return WPAU with trailing 7-day revenue, since WPAU alone weights all buyers equally."""
    return north_star.wpau_revenue_weighted(read_events(spark, data_dir))


WPAU_REVENUE_WEIGHTED_SQL = f"""
WITH {WINDOWS_CTE} SELECT report_date, wpau, revenue_dollars FROM weekly"""


def wpau_driver_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each date's week-over-week WPAU change to WAU and conversion effects."""
    return north_star.wpau_driver_attribution(read_events(spark, data_dir))


WPAU_DRIVER_ATTRIBUTION_SQL = f"""
WITH {WINDOWS_CTE},
rates AS (SELECT report_date, wau, wpau, wpau / wau AS conversion FROM weekly)
SELECT r.*, r.wpau - p.wpau AS wpau_change,
       (r.wau - p.wau) * (r.conversion + p.conversion) / 2 AS wau_effect,
       (r.conversion - p.conversion) * (r.wau + p.wau) / 2 AS conversion_effect
FROM rates r LEFT JOIN rates p ON p.report_date = r.report_date - 7"""

PERIODS_CTE = f"""{LOG_CTE},
bounds AS (
    SELECT unnest(['this_week', 'prev_week']) AS period, unnest([today, today - 7]) AS report_date
    FROM latest
),
period_users AS (
    SELECT period, user_id, bool_or(bought) AS bought, count(DISTINCT day) AS dates,
           bool_or(event_name = 'add_to_cart') AS carted,
           bool_or(signup_date::DATE BETWEEN report_date - 6 AND report_date) AS is_new
    FROM bounds JOIN log ON day BETWEEN report_date - 6 AND report_date
    LEFT JOIN shop_users USING (user_id)
    GROUP BY period, user_id
),
periods AS (
    SELECT period, report_date, count(user_id) AS wau, count(*) FILTER (bought) AS wpau,
           count(*) FILTER (is_new) AS new_users, count(*) FILTER (carted) AS cart_users,
           count(*) FILTER (carted AND bought) AS paid_carts, sum(dates) / wau AS active_days,
           wpau / nullif(wau, 0) AS conversion,
           {rounded_percent_sql("wpau", "wau")} AS purchase_conversion_pct
    FROM bounds LEFT JOIN period_users USING (period)
    GROUP BY period, report_date
)"""


def wpau_decomposition(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Decompose WPAU into WAU times conversion rate for the current and previous week."""
    return north_star.wpau_decomposition(read_events(spark, data_dir, as_of))


WPAU_DECOMPOSITION_SQL = f"""
WITH {PERIODS_CTE} SELECT period, wau, wpau, purchase_conversion_pct FROM periods"""


def north_star_tree(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the four team metrics that drive WPAU for the current and previous week."""
    events = read_events(spark, data_dir, as_of)
    return north_star.north_star_tree(events, read_users(spark, data_dir))


NORTH_STAR_TREE_SQL = f"""
WITH {PERIODS_CTE}
SELECT period, wau, new_users, wau - new_users AS returning_users, cart_users, wpau,
       {percent_sql("cart_users", "wau")} AS pct_cart_start,
       {percent_sql("paid_carts", "cart_users")} AS pct_cart_to_pay
FROM periods"""


def gaming_signals(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Flag possible metric gaming, where a team metric moves week over week but WPAU does not."""
    return north_star.gaming_signals(read_events(spark, data_dir, as_of))


_WEEKLY_CHANGES = ", ".join(
    f"{percent_sql(f't.{metric} - p.{metric}', f'p.{metric}')} AS {metric}_change_pct"
    for metric in ("wau", "wpau", "conversion", "active_days")
)
GAMING_SIGNALS_SQL = f"""
WITH {PERIODS_CTE},
changes AS (
    SELECT {_WEEKLY_CHANGES}, 2 + 5e-11 AS flat
    FROM periods t JOIN periods p ON t.period = 'this_week' AND p.period = 'prev_week'
)
SELECT * EXCLUDE (flat),
       (wau_change_pct > flat AND conversion_change_pct < -flat AND abs(wpau_change_pct) < flat)
           IS TRUE AS low_intent_traffic,
       (wau_change_pct < -flat AND abs(wpau_change_pct) < flat) IS TRUE AS forced_conversion,
       (active_days_change_pct > flat AND wpau_change_pct < flat) IS TRUE AS notification_spam
FROM changes"""


def weekly_paying_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly buyers and paying subscribers, since subscriptions emit no purchase events."""
    subscriptions = scan_table(spark, data_dir, "subscriptions")
    return north_star.weekly_paying_users(read_events(spark, data_dir), subscriptions)


WEEKLY_PAYING_USERS_SQL = f"""
WITH {WINDOWS_CTE},
payers AS (
    SELECT report_date, CASE WHEN bought THEN user_id END AS buyer, NULL AS subscriber FROM windows
    UNION ALL
    SELECT report_date, NULL, user_id
    FROM report_dates JOIN subscriptions
      ON started_at < report_date + 1 AND coalesce(ended_at, 'infinity') > report_date - 6
    WHERE monthly_cents > 0 AND coalesce(ended_at, 'infinity') > started_at
)
SELECT report_date, count(DISTINCT buyer) AS wpau, count(DISTINCT subscriber) AS subscribers,
       count(DISTINCT coalesce(buyer, subscriber)) AS paying_users
FROM payers GROUP BY ALL"""

_PERSONS_CTE = """
ties AS (
    SELECT user_id AS a, other_user_id AS b FROM account_links
    UNION SELECT other_user_id, user_id FROM account_links
),
reach AS (
    SELECT user_id, user_id AS other
    FROM (SELECT user_id FROM shop_users UNION SELECT a FROM ties WHERE a IS NOT NULL)
    UNION SELECT user_id, b FROM reach JOIN ties ON a = other WHERE b IS NOT NULL
),
persons AS (SELECT user_id, min(other) AS person_id, count(*) AS n_ids FROM reach GROUP BY ALL)"""


def identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user ID to a person ID using the connected components of the account links."""
    links = scan_table(spark, data_dir, "account_links")
    return identity.identity_resolution(links, read_users(spark, data_dir))


IDENTITY_RESOLUTION_SQL = f"WITH RECURSIVE {_PERSONS_CTE} SELECT * FROM persons"


def wpau_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WPAU deduplicated by person, to measure the overcount from multi-device use."""
    persons = identity.resolve_linked_ids(scan_table(spark, data_dir, "account_links"))
    return north_star.wpau_by_person(read_events(spark, data_dir), persons)


WPAU_BY_PERSON_SQL = f"""
WITH RECURSIVE {_PERSONS_CTE}, {WINDOWS_CTE}
SELECT report_date, count(DISTINCT user_id) AS wau,
       count(DISTINCT coalesce(person_id, user_id)) AS wau_persons,
       count(DISTINCT user_id) FILTER (bought) AS wpau,
       count(DISTINCT coalesce(person_id, user_id)) FILTER (bought) AS wpau_persons,
       {percent_sql("wpau - wpau_persons", "wpau_persons")} AS overcount_pct
FROM windows LEFT JOIN persons USING (user_id)
GROUP BY report_date"""


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four daily alternatives to WPAU: DAU, revenue, average order value and buyers."""
    return candidates.daily_kpis(read_events(spark, data_dir))


_DAILY = """
    SELECT day AS report_date, count(DISTINCT user_id) AS dau, sum(cents) / 100 AS revenue_dollars,
           revenue_dollars / nullif(count(*) FILTER (bought), 0) AS aov_dollars,
           count(DISTINCT user_id) FILTER (bought) AS active_buyers
    FROM log GROUP BY day"""
DAILY_KPIS_SQL = f"WITH {LOG_CTE} {_DAILY}"

_METRIC_NAMES = "['dau', 'active_buyers', 'revenue', 'aov', 'wpau']"
_CANDIDATES_CTE = f"""{WINDOWS_CTE},
daily AS ({_DAILY}),
candidates AS (
    SELECT report_date, unnest({_METRIC_NAMES}) AS metric,
           unnest([dau, active_buyers, daily.revenue_dollars, aov_dollars, wpau]) AS x
    FROM daily JOIN weekly USING (report_date)
)"""


def north_star_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each candidate metric with revenue 0 to 14 days later."""
    return candidates.north_star_revenue_correlation(read_events(spark, data_dir))


NORTH_STAR_REVENUE_CORRELATION_SQL = f"""
WITH {_CANDIDATES_CTE},
pairs AS (
    SELECT metric, d.report_date - c.report_date AS lag_days, x, revenue_dollars AS y
    FROM candidates c JOIN daily d ON d.report_date BETWEEN c.report_date AND c.report_date + 14
    WHERE x IS NOT NULL
),
wanted AS (SELECT unnest({_METRIC_NAMES}) AS metric, range::INTEGER AS lag_days FROM range(15))
SELECT w.metric, w.lag_days, count(x) AS n_pairs,
       CASE WHEN max(x) - min(x) > 1e-9 AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM wanted w LEFT JOIN pairs USING (metric, lag_days)
GROUP BY 1, 2"""


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each candidate metric's day-of-week seasonality; a north star should have none."""
    return candidates.weekday_seasonality(read_events(spark, data_dir))


WEEKDAY_SEASONALITY_SQL = f"""
WITH {_CANDIDATES_CTE}
SELECT metric, isodow(report_date)::INTEGER AS weekday, count(*) AS n_dates, avg(x) AS mean_value,
       avg(x) / nullif(any_value(overall), 0) AS seasonal_index
FROM (SELECT *, avg(x) OVER (PARTITION BY metric) AS overall FROM candidates WHERE x IS NOT NULL)
GROUP BY 1, 2"""


def active_users_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and use them to estimate active users for each window."""
    base_dir = output_dir or create_scratch_dir(spark)
    daily_sketches = sketches.build_daily_hll_sketches(read_events(spark, data_dir))
    return sketches.active_users_approx(
        replace_table(daily_sketches, f"{base_dir}/daily_sketches")
    )
