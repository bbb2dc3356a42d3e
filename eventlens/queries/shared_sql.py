"""SQL expressions and CTEs shared across queries."""


def percent_sql(numerator: str, denominator: str) -> str:
    return f"(100 * ({numerator})::DOUBLE / nullif({denominator}, 0))"


def rounded_percent_sql(numerator: str, denominator: str) -> str:
    return f"round({percent_sql(numerator, denominator)} * 100) / 100"


LOG_CTE = """
log AS (
    SELECT *,
           event_time::DATE AS day,
           date_trunc('week', event_time)::DATE AS week,
           event_name IS NOT DISTINCT FROM 'purchase' AS bought,
           CASE WHEN event_name = 'purchase' THEN coalesce(revenue_cents, 0) ELSE 0 END AS cents
    FROM shop_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
latest AS (SELECT max(event_time) AS now, max(day) AS today FROM log)"""

STAGES_CTE = f"""{LOG_CTE},
anchored AS (
    SELECT *, min(event_time) FILTER (event_name = 'view_product') OVER (PARTITION BY user_id) AS t0
    FROM log
),
stages AS (
    SELECT user_id,
           t0 AS viewed_at,
           min(event_time) FILTER (event_name = 'add_to_cart') AS carted_at,
           min(event_time) FILTER (event_name = 'checkout') AS checkout_at,
           min(event_time) FILTER (event_name = 'purchase') AS purchased_at
    FROM anchored
    WHERE event_time >= t0 AND event_time < t0 + INTERVAL 1 DAY
    GROUP BY ALL
),
passed AS (
    SELECT *,
           (carted_at > viewed_at) IS TRUE AS cart,
           (checkout_at > carted_at) IS TRUE AS till,
           (purchased_at > checkout_at) IS TRUE AS sale
    FROM stages
)"""

FEATURES_CTE = f"""{LOG_CTE},
recent AS (SELECT * FROM log WHERE event_time >= (SELECT now - INTERVAL 28 DAYS FROM latest)),
features AS (
    SELECT user_id,
           count(*) FILTER (event_name = 'view_product') AS views_28d,
           count(DISTINCT day) AS active_days_28d,
           count(*) FILTER (bought) AS purchase_count,
           sum(cents)::BIGINT AS revenue_cents
    FROM recent
    GROUP BY user_id
    HAVING views_28d > 0
)"""

WINDOWS_CTE = f"""{LOG_CTE},
report_dates AS (SELECT DISTINCT day AS report_date FROM log),
windows AS (
    SELECT * FROM report_dates JOIN log ON day <= report_date AND day > report_date - 7
),
weekly AS (
    SELECT report_date,
           count(DISTINCT user_id) AS wau,
           count(DISTINCT user_id) FILTER (bought) AS wpau,
           sum(cents) / 100 AS revenue_dollars
    FROM windows
    GROUP BY report_date
)"""

COHORT_GRID_CTE = f"""{LOG_CTE},
member_weeks AS (
    SELECT *, date_trunc('week', signup_date)::DATE AS cohort_week,
           unnest(range(13))::INTEGER AS week_offset
    FROM shop_users
    WHERE signup_date IS NOT NULL
),
user_weeks AS (
    SELECT user_id, week, bool_or(bought) AS bought, sum(cents) AS cents FROM log GROUP BY ALL
),
grid AS (
    SELECT m.*, w.week IS NOT NULL AS active, w.bought, coalesce(w.cents, 0) AS cents,
           cohort_week + 7 * week_offset <= (SELECT today FROM latest) AS begun,
           cohort_week + 7 * week_offset + 6 <= (SELECT today FROM latest) AS ended
    FROM member_weeks m
    LEFT JOIN user_weeks w ON w.user_id = m.user_id AND w.week = cohort_week + 7 * week_offset
)"""
