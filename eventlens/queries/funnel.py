"""Funnel conversion and drop-off queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import bootstrap, funnel, sessions
from eventlens.queries.inputs import read_events, read_users
from eventlens.queries.shared_sql import (
    LOG_CTE,
    STAGES_CTE,
    percent_sql,
    rounded_percent_sql,
)
from eventlens.sources.tables import scan_table

_ADJACENT_COUNTS = """count(*) AS viewed, count(*) FILTER (cart) AS carted,
    count(*) FILTER (till) AS checkout, count(*) FILTER (sale) AS purchased"""
_STRICT_COUNTS = """count(*) AS viewed, count(*) FILTER (cart) AS carted,
    count(*) FILTER (cart AND till) AS checkout,
    count(*) FILTER (cart AND till AND sale) AS purchased"""
_STEP_TIMES = """min(event_time) FILTER (event_name = 'add_to_cart') AS t1,
    min(event_time) FILTER (event_name = 'checkout') AS t2,
    min(event_time) FILTER (event_name = 'purchase') AS t3"""
_STEP_RATES = f"""{rounded_percent_sql("carted", "viewed")} AS pct_view_to_cart,
    {rounded_percent_sql("checkout", "carted")} AS pct_cart_to_checkout,
    {rounded_percent_sql("purchased", "checkout")} AS pct_checkout_to_purchase"""
_STEP_LOSSES = f"""
    SELECT *,
           {percent_sql("users", "first(users) OVER steps")} AS pct_of_first,
           {percent_sql("lag(users) OVER steps - users", "lag(users) OVER steps")} AS pct_drop
    FROM counted
    WINDOW steps AS (ORDER BY step_index)"""


def funnel_user_stages(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each user's first view and first add-to-cart, checkout and purchase within 24 hours."""
    return funnel.funnel_user_stages(read_events(spark, data_dir, as_of))


FUNNEL_USER_STAGES_SQL = f"WITH {STAGES_CTE} SELECT * FROM stages"


def funnel_overall(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute user counts and step conversion rates within 24 hours of the first view."""
    return funnel.funnel_overall(read_events(spark, data_dir, as_of))


FUNNEL_OVERALL_SQL = f"""
WITH {STAGES_CTE}
SELECT *, {_STEP_RATES} FROM (SELECT {_ADJACENT_COUNTS} FROM passed)"""


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-session conversion by device, to compare drop-off across platforms."""
    return funnel_by_dimension(spark, data_dir, by="device")


def funnel_by_dimension(
    spark: SparkSession, data_dir: str, by: str = "country"
) -> DataFrame:
    """Compute first-session conversion grouped by a user attribute (country by default)."""
    return funnel.funnel_by_dimension(
        read_events(spark, data_dir), read_users(spark, data_dir), by
    )


_FUNNEL_BY = f"""
WITH {STAGES_CTE}
SELECT {{by}}, viewed, {_STEP_RATES},
       {rounded_percent_sql("purchased", "viewed")} AS pct_view_to_purchase
FROM (SELECT {{by}}, {_ADJACENT_COUNTS} FROM passed JOIN shop_users USING (user_id) GROUP BY ALL)"""
FUNNEL_BY_DEVICE_SQL = _FUNNEL_BY.format(by="device")
FUNNEL_BY_DIMENSION_SQL = _FUNNEL_BY.format(by="country")


def funnel_breakdown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of funnel counts over device, country and channel for drill-down."""
    return funnel.funnel_breakdown_totals(
        read_events(spark, data_dir), read_users(spark, data_dir)
    )


FUNNEL_BREAKDOWN_TOTALS_SQL = f"""
WITH {STAGES_CTE}
SELECT ['device,country,channel', 'device,country', 'device,channel', 'device', 'country,channel',
        'country', 'channel', 'total'][grouping(device, country, channel) + 1] AS grouped_by,
       device, country, channel, {_ADJACENT_COUNTS}
FROM passed JOIN shop_users USING (user_id)
GROUP BY CUBE (device, country, channel)
HAVING viewed > 0"""


def funnel_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a same-product funnel per product, to find items with many views but few sales."""
    products = scan_table(spark, data_dir, "products")
    return funnel.funnel_by_product(read_events(spark, data_dir), products)


FUNNEL_BY_PRODUCT_SQL = f"""
WITH {LOG_CTE},
anchored AS (
    SELECT *, min(event_time) FILTER (event_name = 'view_product')
                  OVER (PARTITION BY user_id, product_id) AS t0
    FROM log
    WHERE product_id IS NOT NULL
),
timed AS (
    SELECT user_id, product_id, t0,
           {_STEP_TIMES}
    FROM anchored
    WHERE event_time >= t0 AND event_time < t0 + INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT product_id, category, {_STRICT_COUNTS},
       {percent_sql("purchased", "viewed")} AS pct_view_to_purchase
FROM (SELECT product_id, t1 > t0 AS cart, t2 > t1 AS till, t3 > t2 AS sale FROM timed)
LEFT JOIN products USING (product_id)
GROUP BY product_id, category"""


def funnel_stage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly first-session conversion and its three component stage rates."""
    return funnel.funnel_stage_trend(read_events(spark, data_dir))


FUNNEL_STAGE_TREND_SQL = f"""
WITH {STAGES_CTE},
weeks AS (
    SELECT date_trunc('week', viewed_at)::DATE AS view_week, {_STRICT_COUNTS},
           carted / viewed AS cart_rate,
           checkout / nullif(carted, 0) AS checkout_rate,
           purchased / nullif(checkout, 0) AS purchase_rate,
           purchased / viewed AS conversion
    FROM passed
    GROUP BY 1
)
SELECT w.*, w.conversion - p.conversion AS conversion_change
FROM weeks w LEFT JOIN weeks p ON p.view_week = w.view_week - 7"""


def funnel_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strict funnel for conversion windows from one hour to one week.

    Shows how many conversions the default 24-hour window misses.
    """
    return funnel.funnel_window_sensitivity(read_events(spark, data_dir))


FUNNEL_WINDOW_SENSITIVITY_SQL = f"""
WITH {STAGES_CTE},
timed AS (
    SELECT window_hours, user_id, t0, {_STEP_TIMES}
    FROM (SELECT *, unnest([1, 6, 24, 72, 168]) AS window_hours FROM anchored)
    WHERE event_time >= t0 AND event_time < t0 + to_hours(window_hours)
    GROUP BY ALL
)
SELECT window_hours, {_STRICT_COUNTS}, {percent_sql("purchased", "viewed")} AS pct_view_to_purchase
FROM (SELECT window_hours, t1 > t0 AS cart, t2 > t1 AS till, t3 > t2 AS sale FROM timed)
GROUP BY window_hours"""


def funnel_dropoff(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return one row per strict funnel step, flagging the step with the highest drop-off rate."""
    return funnel.funnel_dropoff(read_events(spark, data_dir, as_of))


FUNNEL_DROPOFF_SQL = f"""
WITH {STAGES_CTE},
counted AS (
    SELECT unnest([1, 2, 3, 4]) AS step_index,
           unnest(['view_product', 'add_to_cart', 'checkout', 'purchase']) AS step,
           unnest([viewed, carted, checkout, purchased]) AS users
    FROM (SELECT {_STRICT_COUNTS} FROM passed)
),
losses AS ({_STEP_LOSSES})
SELECT *, step_index IS NOT DISTINCT FROM (
    SELECT min(step_index) FROM losses WHERE pct_drop = (SELECT max(pct_drop) FROM losses)
) AS is_biggest_drop
FROM losses"""


def acquisition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors who sign up, make a purchase and become habitual users."""
    return funnel.acquisition_funnel(
        read_events(spark, data_dir), read_users(spark, data_dir)
    )


ACQUISITION_FUNNEL_SQL = f"""
WITH {LOG_CTE},
visitors AS (
    SELECT user_id,
           count(signup_date) > 0 AS signed_up,
           bool_or(bought AND event_time >= signup_date) AS activated,
           count(DISTINCT day) FILTER (event_time >= (SELECT now - INTERVAL 28 DAYS FROM latest))
               >= 20 AS regular
    FROM log LEFT JOIN shop_users USING (user_id)
    GROUP BY user_id
),
counted AS (
    SELECT unnest([1, 2, 3, 4]) AS step_index,
           unnest(['visit', 'signup', 'activate', 'habitual']) AS step,
           unnest([count(*), count(*) FILTER (signed_up), count(*) FILTER (activated),
                   count(*) FILTER (activated AND regular)]) AS users
    FROM visitors
) {_STEP_LOSSES}"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events and return each session's funnel depth and revenue."""
    return sessions.session_funnel(read_events(spark, data_dir))


SESSION_FUNNEL_SQL = f"""
WITH {LOG_CTE},
paused AS (
    SELECT *, event_time - INTERVAL 30 MINUTES
                  > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS after_pause
    FROM log
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (after_pause)
                  OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM paused
),
sessions AS (
    SELECT user_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
           count(*) AS n_events, sum(cents)::BIGINT AS revenue_cents,
           min(event_time) FILTER (event_name = 'view_product') AS t0,
           {_STEP_TIMES}
    FROM numbered
    GROUP BY ALL
)
SELECT user_id, session_no, session_start, session_end, n_events,
       CASE WHEN t0 < t1 AND t1 < t2 AND t2 < t3 THEN 4 WHEN t0 < t1 AND t1 < t2 THEN 3
            WHEN t0 < t1 THEN 2 WHEN t0 IS NOT NULL THEN 1 ELSE 0 END AS depth,
       revenue_cents
FROM sessions"""


def repeat_session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and revenue by session number, to compare first and repeat visits."""
    return sessions.repeat_session_conversion(read_events(spark, data_dir))


REPEAT_SESSION_CONVERSION_SQL = f"""
SELECT least(session_no, 10) AS session_no, count(*) AS sessions,
       count(*) FILTER (depth > 0) AS viewed, count(*) FILTER (depth > 1) AS carted,
       count(*) FILTER (depth > 2) AS checkout, count(*) FILTER (depth > 3) AS purchased,
       {percent_sql("purchased", "viewed")} AS pct_view_to_purchase,
       avg(revenue_cents) / 100 AS dollars_per_session
FROM ({SESSION_FUNNEL_SQL})
GROUP BY 1"""


def funnel_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail percentiles of the time between funnel steps, by device."""
    return funnel.funnel_time_percentiles(
        read_events(spark, data_dir), read_users(spark, data_dir)
    )


def funnel_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each device's step conversion rates."""
    events = read_events(spark, data_dir)
    users = read_users(spark, data_dir)
    return bootstrap.funnel_bootstrap_intervals(events, users)
