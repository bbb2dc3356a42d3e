"""Causal inference queries: A/B tests, a staggered rollout and the mobile conversion gap."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.models import propensity
from eventlens.operators import causal, experiments
from eventlens.queries.inputs import read_events, read_users
from eventlens.queries.shared_sql import LOG_CTE, STAGES_CTE
from eventlens.sources.tables import scan_table

_SUBJECTS_CTE = f"""{LOG_CTE},
subjects AS (
    SELECT experiment, user_id, min(assigned_at) AS t, min(arm) = 'treatment' AS treated
    FROM experiment_assignments
    WHERE user_id IS NOT NULL AND arm IN ('control', 'treatment')
    GROUP BY experiment, user_id HAVING count(DISTINCT arm) = 1
)"""


def experiment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch and users assigned to both arms."""
    table_names = ("experiment_assignments", "experiment_plans")
    return experiments.experiment_health(
        *(scan_table(spark, data_dir, name) for name in table_names)
    )


EXPERIMENT_HEALTH_SQL = """
WITH users AS (
    SELECT experiment, user_id, list(DISTINCT arm) AS arms
    FROM experiment_assignments
    WHERE user_id IS NOT NULL AND arm IN ('control', 'treatment')
    GROUP BY ALL
),
sizes AS (
    SELECT experiment, count(*) FILTER (arms = ['control']) AS n_control,
           count(*) FILTER (arms = ['treatment']) AS n_treatment,
           count(*) FILTER (len(arms) = 2) AS n_in_both_arms
    FROM users GROUP BY experiment
),
plans AS (SELECT experiment, treatment_share AS p FROM experiment_plans WHERE p > 0 AND p < 1)
SELECT sizes.*, p AS treatment_share,
       (n_treatment * (1 - p) - n_control * p)
           / sqrt(nullif(n_treatment + n_control, 0) * p * (1 - p)) AS z_score,
       abs(z_score) > 3.2905267 AS ratio_mismatch
FROM sizes LEFT JOIN plans USING (experiment)"""


def experiment_cuped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each experiment's effect on active days with CUPED variance reduction."""
    assignments = scan_table(spark, data_dir, "experiment_assignments")
    return experiments.experiment_cuped(assignments, read_events(spark, data_dir))


EXPERIMENT_CUPED_SQL = f"""
WITH {_SUBJECTS_CTE},
outcomes AS (
    SELECT experiment, user_id, treated,
           count(DISTINCT day) FILTER (event_time >= t - INTERVAL 28 DAYS AND event_time < t) AS x,
           count(DISTINCT day) FILTER (event_time >= t AND event_time < t + INTERVAL 28 DAYS) AS y
    FROM subjects LEFT JOIN log USING (user_id)
    WHERE t + INTERVAL 28 DAYS <= (SELECT now FROM latest)
    GROUP BY ALL
),
slopes AS (
    SELECT experiment, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) ELSE 0 END AS theta
    FROM outcomes GROUP BY experiment
)
SELECT experiment, count(*) FILTER (NOT treated) AS n_control,
       count(*) FILTER (treated) AS n_treatment,
       avg(y) FILTER (treated) - avg(y) FILTER (NOT treated) AS effect,
       sqrt(var_samp(y) FILTER (treated) / n_treatment
            + var_samp(y) FILTER (NOT treated) / n_control) AS std_error,
       theta,
       avg(y - theta * x) FILTER (treated) - avg(y - theta * x) FILTER (NOT treated)
           AS cuped_effect,
       sqrt(var_samp(y - theta * x) FILTER (treated) / n_treatment
            + var_samp(y - theta * x) FILTER (NOT treated) / n_control) AS cuped_std_error
FROM outcomes JOIN slopes USING (experiment)
GROUP BY experiment, theta HAVING least(n_control, n_treatment) >= 2"""


def experiment_sequential_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a daily sequential test on purchase conversion, with always-valid p-values."""
    assignments = scan_table(spark, data_dir, "experiment_assignments")
    return experiments.experiment_sequential_test(
        assignments, read_events(spark, data_dir)
    )


EXPERIMENT_SEQUENTIAL_TEST_SQL = f"""
WITH {_SUBJECTS_CTE},
outcomes AS (
    SELECT experiment, user_id, treated, t::DATE + 7 AS matured,
           count(*) FILTER (bought AND event_time >= t AND event_time < t + INTERVAL 7 DAYS) > 0
               AS converted
    FROM subjects LEFT JOIN log USING (user_id)
    WHERE t + INTERVAL 7 DAYS <= (SELECT now FROM latest)
    GROUP BY 1, 2, 3, 4
),
looks AS (
    SELECT experiment, look_date, count(*) FILTER (NOT treated) AS n_control,
           count(*) FILTER (treated) AS n_treatment,
           count(*) FILTER (converted AND NOT treated) / nullif(n_control, 0) AS p0,
           count(*) FILTER (converted AND treated) / nullif(n_treatment, 0) AS p1,
           p1 - p0 AS effect, p0 * (1 - p0) / n_control + p1 * (1 - p1) / n_treatment AS v
    FROM (SELECT DISTINCT experiment, matured AS look_date FROM outcomes)
    JOIN outcomes USING (experiment)
    WHERE matured <= look_date
    GROUP BY 1, 2
)
SELECT experiment, look_date, n_control, n_treatment, effect,
       least(1, min(CASE WHEN v > 0 THEN sqrt(1 + 1e-4 / v)
                         * exp(-1e-4 * effect * effect / (2 * v * (v + 1e-4))) ELSE 1 END)
                OVER (PARTITION BY experiment ORDER BY look_date)) AS p_value
FROM looks"""


def rollout_staggered_did(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the checkout rollout's weekly effect on purchase rate.

    Uses staggered difference-in-differences, since the launch date varies by country.
    """
    events = read_events(spark, data_dir)
    users = read_users(spark, data_dir)
    rollouts = scan_table(spark, data_dir, "country_rollouts")
    return causal.rollout_staggered_did(events, users, rollouts)


ROLLOUT_STAGGERED_DID_SQL = f"""
WITH {LOG_CTE},
countries AS (
    SELECT country, CASE WHEN launched_on <= (SELECT today FROM latest)
                         THEN date_trunc('week', launched_on)::DATE END AS wave
    FROM country_rollouts
),
weeks AS (
    SELECT DISTINCT wave AS launch_week, unnest(range(-4, 9))::INTEGER AS event_week
    FROM countries WHERE wave IS NOT NULL
),
panel AS (
    SELECT launch_week, event_week, user_id, wave IS NOT NULL AS treated,
           launch_week + 7 * event_week AS week
    FROM shop_users JOIN countries USING (country)
    JOIN weeks ON signup_date < launch_week - 7 AND coalesce(wave, launch_week) = launch_week
),
rates AS (
    SELECT launch_week, event_week, count(*) FILTER (treated) AS treated_users,
           count(*) FILTER (NOT treated) AS control_users,
           count(*) FILTER (treated AND bought) / treated_users AS treated_rate,
           count(*) FILTER (NOT treated AND bought) / control_users AS control_rate
    FROM panel LEFT JOIN (SELECT DISTINCT user_id, week, bought FROM log WHERE bought)
         USING (user_id, week)
    WHERE week + 6 <= (SELECT today FROM latest)
    GROUP BY 1, 2 HAVING least(treated_users, control_users) > 0
)
SELECT r.*, (r.treated_rate - r.control_rate) - (b.treated_rate - b.control_rate) AS effect
FROM rates r JOIN rates b ON b.launch_week = r.launch_week AND b.event_week = -1"""


def mobile_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the desktop-mobile gap in add-to-cart rate into mix and rate effects."""
    events = read_events(spark, data_dir)
    users = read_users(spark, data_dir)
    return causal.mobile_gap_decomposition(events, users)


MOBILE_GAP_DECOMPOSITION_SQL = f"""
WITH {STAGES_CTE},
strata AS (
    SELECT country, channel, count(*) FILTER (device = 'mobile') AS mobile_users,
           count(*) FILTER (device = 'desktop') AS desktop_users,
           avg(cart::INTEGER) FILTER (device = 'mobile') AS mobile_rate,
           avg(cart::INTEGER) FILTER (device = 'desktop') AS desktop_rate
    FROM passed JOIN shop_users USING (user_id)
    GROUP BY 1, 2 HAVING least(mobile_users, desktop_users) > 0
)
SELECT * EXCLUDE (wm, wd), (wd - wm) * (desktop_rate + mobile_rate) / 2 AS mix_effect,
       (desktop_rate - mobile_rate) * (wd + wm) / 2 AS rate_effect
FROM (
    SELECT *, mobile_users / sum(mobile_users) OVER () AS wm,
           desktop_users / sum(desktop_users) OVER () AS wd
    FROM strata
)"""


def mobile_propensity_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mobile and desktop add-to-cart rates after propensity score adjustment."""
    events = read_events(spark, data_dir)
    users = read_users(spark, data_dir)
    return propensity.mobile_propensity_effect(events, users)
