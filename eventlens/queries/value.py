"""Customer value queries: RFM segmentation, revenue concentration and lifetime value."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventlens.models import lifetime_value
from eventlens.operators import bootstrap, revenue, rfm
from eventlens.queries.inputs import read_events, read_users
from eventlens.queries.shared_sql import LOG_CTE, rounded_percent_sql
from eventlens.session import create_scratch_dir
from eventlens.sources.tables import replace_table

_SCORES_OF = """
    SELECT user_id,
           (SELECT max(day) FROM {log}) - max(day) AS recency_days,
           count(*) AS frequency,
           sum(cents)::BIGINT AS monetary_cents,
           6 - ntile(5) OVER (ORDER BY max(day) DESC, user_id) AS r_score,
           ntile(5) OVER (ORDER BY count(*), user_id) AS f_score,
           ntile(5) OVER (ORDER BY sum(cents), user_id) AS m_score,
           (100 * r_score + 10 * f_score + m_score)::VARCHAR AS rfm_segment
    FROM {log} WHERE bought GROUP BY user_id"""
_SCORES_CTE = f"{LOG_CTE}, scores AS ({_SCORES_OF.format(log='log')})"


def rfm_base(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute each purchaser's unscored recency, frequency and monetary value."""
    return rfm.rfm_base(read_events(spark, data_dir, as_of))


RFM_BASE_SQL = f"""
WITH {_SCORES_CTE} SELECT user_id, recency_days, frequency, monetary_cents FROM scores"""


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute exact recency, frequency and monetary quintiles for every purchaser."""
    return rfm.rfm_scores(read_events(spark, data_dir, as_of))


RFM_SCORES_SQL = f"WITH {_SCORES_CTE} SELECT * FROM scores"


def rfm_top(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the top 100 purchasers, ranked by recency, then frequency, then monetary score."""
    return rfm.rfm_top(read_events(spark, data_dir, as_of))


RFM_TOP_SQL = f"{RFM_SCORES_SQL} ORDER BY rfm_segment DESC, user_id LIMIT 100"


def rfm_named_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write each purchaser's segment label (champions, lost or other) for lifecycle marketing."""
    base_dir = output_dir or create_scratch_dir(spark)
    named_segments = rfm.rfm_named_segments(read_events(spark, data_dir, as_of))
    return replace_table(named_segments, f"{base_dir}/rfm_named_segments")


RFM_NAMED_SEGMENTS_SQL = f"""
WITH {_SCORES_CTE}
SELECT user_id, rfm_segment,
       CASE WHEN regexp_full_match(rfm_segment, '[45]+') THEN 'champions'
            WHEN rfm_segment = '111' THEN 'lost' ELSE 'other' END AS rfm_name
FROM scores"""


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quantile thresholds, so ties get the same score."""
    return rfm.rfm_scores_approx(read_events(spark, data_dir))


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count purchaser transitions between RFM segments over the last 28 days."""
    return rfm.rfm_segment_migration(read_events(spark, data_dir, as_of))


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH {_SCORES_CTE},
old_log AS (SELECT * FROM log WHERE event_time <= (SELECT now - INTERVAL 28 DAYS FROM latest)),
old_scores AS ({_SCORES_OF.format(log="old_log")})
SELECT o.rfm_segment AS from_segment, s.rfm_segment AS to_segment, count(*) AS n_users
FROM scores s LEFT JOIN old_scores o USING (user_id)
GROUP BY ALL"""


def rfm_tenure_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchaser's tenure quintile and recency trend compared with 28 days earlier."""
    return rfm.rfm_tenure_trajectory(
        read_events(spark, data_dir), read_users(spark, data_dir)
    )


RFM_TENURE_TRAJECTORY_SQL = f"""
WITH {LOG_CTE},
purchasers AS (
    SELECT user_id,
           today - coalesce(min(signup_date)::DATE, min(day)) AS tenure_days,
           today - max(day) FILTER (bought) AS recency_days,
           today - 28 - max(day) FILTER (bought AND day <= today - 28) AS earlier_recency_days
    FROM (SELECT *, (SELECT today FROM latest) AS today FROM log)
    LEFT JOIN shop_users USING (user_id)
    GROUP BY user_id, today HAVING bool_or(bought)
)
SELECT user_id, tenure_days, ntile(5) OVER (ORDER BY tenure_days, user_id) AS t_score,
       recency_days, earlier_recency_days,
       CASE sign(recency_days - earlier_recency_days) WHEN -1 THEN 'improving' WHEN 0 THEN 'steady'
            WHEN 1 THEN 'worsening' ELSE 'new' END AS trend
FROM purchasers"""


def reengagement_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write lapsed high spenders to win back, each with their last viewed, unpurchased product."""
    base_dir = output_dir or create_scratch_dir(spark)
    audience = rfm.reengagement_audience(
        read_events(spark, data_dir), read_users(spark, data_dir)
    )
    return replace_table(audience, f"{base_dir}/reengagement_audience")


REENGAGEMENT_AUDIENCE_SQL = f"""
WITH {_SCORES_CTE},
reminders AS (
    SELECT user_id, first(product_id ORDER BY event_time DESC, product_id) AS product_id
    FROM log ANTI JOIN (SELECT * FROM log WHERE bought) USING (user_id, product_id)
    WHERE event_name = 'view_product' AND product_id IS NOT NULL
    GROUP BY user_id
),
silences AS (
    SELECT user_id, (SELECT today FROM latest) - max(day) AS days_inactive FROM log GROUP BY user_id
)
SELECT user_id, country, device, recency_days, monetary_cents, days_inactive, product_id
FROM scores JOIN shop_users USING (user_id) JOIN silences USING (user_id)
LEFT JOIN reminders USING (user_id)
WHERE m_score >= 4 AND r_score <= 2"""


def revenue_deciles(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Assign each purchaser to an exact decile of lifetime spend."""
    return revenue.revenue_deciles(read_events(spark, data_dir, as_of))


REVENUE_DECILES_SQL = f"""
WITH {LOG_CTE}
SELECT user_id, sum(cents)::BIGINT AS revenue_cents,
       ntile(10) OVER (ORDER BY -sum(cents), user_id) AS revenue_decile
FROM log WHERE bought GROUP BY user_id"""


def revenue_concentration(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute each spend decile's share of total revenue, to weigh loyalty against acquisition."""
    return revenue.revenue_concentration(read_events(spark, data_dir, as_of))


REVENUE_CONCENTRATION_SQL = f"""
WITH deciles AS (
    SELECT revenue_decile, count(*) AS n_users, sum(revenue_cents) AS cents
    FROM ({REVENUE_DECILES_SQL}) GROUP BY ALL
)
SELECT revenue_decile, n_users, cents / 100 AS decile_revenue_dollars,
       {rounded_percent_sql("cents", "everything")} AS pct_of_total_revenue,
       {rounded_percent_sql("so_far", "everything")} AS cumulative_pct
FROM (
    SELECT *, (SELECT sum(cents) FROM deciles) AS everything,
           (SELECT sum(cents) FROM deciles WHERE revenue_decile <= d.revenue_decile) AS so_far
    FROM deciles d
)"""


def revenue_share_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the top 10/30/50% of purchasers' revenue share."""
    return bootstrap.revenue_share_bootstrap(read_events(spark, data_dir))


def lifetime_value_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Forecast each purchaser's purchases and value over 90 days, controlling for tenure."""
    return lifetime_value.lifetime_value_forecast(read_events(spark, data_dir, as_of))


def lifetime_value_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure accuracy by comparing the lifetime value forecast as of 28 days ago with actuals."""
    return lifetime_value.lifetime_value_backtest(read_events(spark, data_dir))
