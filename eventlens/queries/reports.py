"""Entry points for the three report suites and the full refresh that runs them all."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans import checks, studies
from eventlens.plans.history import ReportHistory, get_past_month_ends
from eventlens.plans.refresh import full_refresh
from eventlens.plans.studies import publish_reports
from eventlens.queries import engagement, funnel, north_star, retention, value
from eventlens.queries.inputs import read_events, read_users
from eventlens.queries.shared_sql import FEATURES_CTE, LOG_CTE
from eventlens.session import create_scratch_dir


def funnel_retention_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the funnel, retention and device reports, and return them in long format."""
    reports = studies.build_funnel_suite(
        read_events(spark, data_dir), read_users(spark, data_dir)
    )
    return studies.unpivot_funnel_reports(
        publish_reports(spark, reports, output_dir or create_scratch_dir(spark))
    )


def _long_form_sql(name: str, query: str, row_key_expr: str, keys: str) -> str:
    return f"""
    SELECT '{name}' AS report, row_key, metric, metric_value
    FROM (
        SELECT {row_key_expr}::VARCHAR AS row_key, COLUMNS(* EXCLUDE ({keys}))::DOUBLE
        FROM ({query})
    ) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (row_key))))"""


FUNNEL_RETENTION_REPORT_SQL = " UNION ALL ".join(
    [
        _long_form_sql(
            "funnel_overall",
            f"SELECT 'all' AS k, * FROM ({funnel.FUNNEL_OVERALL_SQL})",
            "k",
            "k",
        ),
        _long_form_sql(
            "retention_weekly",
            retention.RETENTION_WEEKLY_SQL,
            "concat(cohort_week, '/', week_offset)",
            "cohort_week, week_offset",
        ),
        _long_form_sql(
            "funnel_by_device", funnel.FUNNEL_BY_DEVICE_SQL, "device", "device"
        ),
    ]
)


def segmentation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the RFM, power-user, revenue and cluster reports, and return them in long format.

    The cluster report is summarized as its cluster count and user count.
    """
    reports = studies.build_segmentation_suite(read_events(spark, data_dir))
    return studies.unpivot_segmentation_reports(
        publish_reports(spark, reports, output_dir or create_scratch_dir(spark))
    )


_CLUSTER_TOTALS = f"""
WITH {FEATURES_CTE}
SELECT 'all' AS k,
       least(4, count(DISTINCT (views_28d, active_days_28d, purchase_count, revenue_cents)))
           AS clusters,
       count(*) AS n_users
FROM features"""
SEGMENTATION_REPORT_SQL = " UNION ALL ".join(
    _long_form_sql(name, query, key, key)
    for name, query, key in [
        ("rfm_top", value.RFM_TOP_SQL, "user_id"),
        ("power_user_curve", engagement.POWER_USER_CURVE_SQL, "l_value"),
        ("revenue_concentration", value.REVENUE_CONCENTRATION_SQL, "revenue_decile"),
        ("engagement_segmentation", _CLUSTER_TOTALS, "k"),
    ]
)


def north_star_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full WPAU series and its decomposition; return the last 14 dates and both weeks."""
    reports = studies.build_north_star_suite(read_events(spark, data_dir))
    return studies.summarize_north_star_reports(
        publish_reports(spark, reports, output_dir or create_scratch_dir(spark))
    )


NORTH_STAR_REPORT_SQL = f"""
WITH {north_star.PERIODS_CTE}
SELECT period, report_date, wau, wpau, purchase_conversion_pct FROM periods
UNION ALL
SELECT 'daily', report_date, NULL, wpau, NULL FROM ({north_star.WPAU_RECENT_SQL})"""


def write_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    suite: str = "all",
) -> DataFrame:
    """Write one suite's reports, or all nine by default, directly from the raw tables."""
    events = read_events(spark, data_dir)
    users = read_users(spark, data_dir)
    return studies.write_reports(
        events, users, suite, output_dir or create_scratch_dir(spark)
    )


WRITE_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS n_rows FROM ({query})"
    for name, query in {
        "funnel_overall": funnel.FUNNEL_OVERALL_SQL,
        "retention_weekly": retention.RETENTION_WEEKLY_SQL,
        "funnel_by_device": funnel.FUNNEL_BY_DEVICE_SQL,
        "rfm_top": value.RFM_TOP_SQL,
        "power_user_curve": engagement.POWER_USER_CURVE_SQL,
        "revenue_concentration": value.REVENUE_CONCENTRATION_SQL,
        "engagement_segmentation": f"SELECT unnest(range(clusters)) FROM ({_CLUSTER_TOTALS})",
        "wpau_daily": north_star.WPAU_DAILY_SQL,
        "wpau_decomposition": north_star.WPAU_DECOMPOSITION_SQL,
    }.items()
)


def report_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write six reports and run eight data quality checks on them before downstream use."""
    all_reports = studies.all_reports(
        read_events(spark, data_dir), read_users(spark, data_dir)
    )
    reports_to_check = {name: all_reports[name] for name in checks.CHECKED_REPORTS}
    return checks.report_checks(
        publish_reports(
            spark, reports_to_check, output_dir or create_scratch_dir(spark)
        )
    )


REPORT_CHECKS_SQL = f"""
WITH overall AS ({funnel.FUNNEL_OVERALL_SQL}),
shares AS (
    SELECT list(pct_of_total_revenue ORDER BY revenue_decile) AS pct
    FROM ({value.REVENUE_CONCENTRATION_SQL})
),
checks (check_name, observed, passed) AS (
    SELECT 'funnel_falls', least(viewed - carted, carted - checkout, checkout - purchased) AS x,
           x >= 0 FROM overall
    UNION ALL SELECT 'cart_rate', carted / nullif(viewed, 0) AS x, x > 0.2 AND x < 0.5 FROM overall
    UNION ALL SELECT 'retention_rows', count(*) AS x, x > 0 FROM ({retention.RETENTION_WEEKLY_SQL})
    UNION ALL SELECT 'device_rows', count(*) AS x, x = 3 FROM ({funnel.FUNNEL_BY_DEVICE_SQL})
    UNION ALL SELECT 'shares_sum', list_sum(pct) AS x, abs(x - 100) < 1 FROM shares
    UNION ALL SELECT 'top_decile_lead', pct[1] - pct[-1] AS x, x > 0 FROM shares
    UNION ALL SELECT 'buyer_dates', avg(sign(wpau)) AS x, x > 0.5 FROM ({north_star.WPAU_DAILY_SQL})
    UNION ALL SELECT 'buyers_within_actives', min(wau - wpau) AS x, x >= 0
              FROM ({north_star.WPAU_DECOMPOSITION_SQL})
)
SELECT check_name, observed::DOUBLE AS observed, passed IS TRUE AS passed FROM checks"""


def full_refresh_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full refresh, stop after the funnel suite, then resume and return the manifest."""
    base_dir = output_dir or create_scratch_dir(spark)
    refresh_id = uuid.uuid4().hex
    full_refresh(spark, data_dir, base_dir, refresh_id, stop_after="funnel")
    return full_refresh(spark, data_dir, base_dir, refresh_id)


FULL_REFRESH_RESTART_SQL = f"""
WITH {LOG_CTE}
SELECT 'users' AS output_name, count(*) AS n_rows, 1 AS written_in_run FROM shop_users
UNION ALL SELECT 'events', count(*), 1 FROM log
UNION ALL SELECT 'rejected_events', count(*) - (SELECT count(*) FROM log), 1 FROM shop_events
UNION ALL
SELECT *, CASE WHEN report IN ('funnel_overall', 'retention_weekly', 'funnel_by_device') THEN 1
               ELSE 2 END
FROM ({WRITE_REPORTS_SQL})"""


def cluster_cohort_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on the engagement clusters and each cohort's week-0 retention."""
    all_reports = studies.all_reports(
        read_events(spark, data_dir), read_users(spark, data_dir)
    )
    reports_to_check = {
        name: all_reports[name]
        for name in ("engagement_segmentation", "retention_weekly")
    }
    return checks.cluster_cohort_checks(
        publish_reports(
            spark, reports_to_check, output_dir or create_scratch_dir(spark)
        ),
        engagement.engagement_features(spark, data_dir),
        retention.cohort_sizes(spark, data_dir),
    )


CLUSTER_COHORT_CHECKS_SQL = f"""
WITH totals AS ({_CLUSTER_TOTALS}), matrix AS ({retention.RETENTION_WEEKLY_SQL})
SELECT 'clustered_users' AS check_name, NULL::DATE AS cohort_week, n_users::DOUBLE AS observed,
       n_users > 0 AS passed
FROM totals
UNION ALL SELECT 'filled_clusters', NULL, clusters, clusters = 4 FROM totals
UNION ALL SELECT 'invalid_names', NULL, 0, true
UNION ALL
SELECT 'week0_retention', c.cohort_week, coalesce(retention_pct, 0) AS pct, pct >= 90
FROM ({retention.COHORT_SIZES_SQL}) c
LEFT JOIN matrix m ON m.cohort_week = c.cohort_week AND week_offset = 0"""


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] | None = None,
    redo: bool = False,
) -> DataFrame:
    """Backfill all nine reports for ``dates``, which defaults to every past month end.

    Completed dates are skipped unless ``redo`` is set. Returns the full history in long format.
    """
    events = read_events(spark, data_dir)
    users = read_users(spark, data_dir)
    history = ReportHistory(spark, output_dir or create_scratch_dir(spark))
    history.fill(
        events, users, get_past_month_ends(events) if dates is None else dates, redo
    )
    return history.read()
