"""Retention of weekly signup cohorts. Weeks start on Monday; any event counts as activity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    exp,
    lag,
    lit,
    log,
    product,
    regr_intercept,
    regr_r2,
    regr_slope,
    to_date,
    unix_date,
    when,
)

from eventlens.functions.columns import (
    alias_columns,
    explode_range,
    total,
    has_variance,
)
from eventlens.functions.dates import add_weeks, start_of_week, weeks_between
from eventlens.functions.ratios import (
    cents_to_dollars,
    percent,
    safe_divide,
    rounded_percent,
)
from eventlens.operators.events import (
    PURCHASE,
    has_event_name,
    purchase_cents,
    get_valid_events,
)
from eventlens.session import materialize


def assign_cohorts(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``cohort_week`` and ``by`` columns for each user with a signup date."""
    users_with_signup = users.filter(col("signup_date").isNotNull())
    return users_with_signup.select(
        "user_id", *by, start_of_week("signup_date").alias("cohort_week")
    )


def cohort_sizes(users: DataFrame) -> DataFrame:
    """Count the users who signed up in each week."""
    return assign_cohorts(users).groupBy("cohort_week").agg(count("*").alias("size"))


def weekly_activity(events: DataFrame) -> DataFrame:
    """Return the distinct weeks in which each user was active."""
    return (
        get_valid_events(events)
        .select("user_id", start_of_week("event_date").alias("active_week"))
        .distinct()
    )


def member_weeks(activity: DataFrame, users: DataFrame, horizon: int = 12) -> DataFrame:
    """Add cohort and offset to :func:`weekly_activity`, keeping the first ``horizon`` weeks."""
    return (
        activity.join(assign_cohorts(users), "user_id")
        .withColumn("week_offset", weeks_between("cohort_week", "active_week"))
        .filter(col("week_offset").between(0, horizon - 1))
    )


def count_active_users(weeks: DataFrame) -> DataFrame:
    """Count the rows of :func:`member_weeks` per cohort and week offset."""
    return weeks.groupBy("cohort_week", "week_offset").agg(
        count("*").alias("active_users")
    )


def build_retention_matrix(active_counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Join :func:`count_active_users` to :func:`cohort_sizes` and compute retention rates."""
    return _format_retention_matrix(
        active_counts.join(
            sizes.withColumnRenamed("size", "cohort_size"), "cohort_week"
        )
    )


def _format_retention_matrix(cells: DataFrame) -> DataFrame:
    retention_pct = rounded_percent("active_users", "cohort_size").alias(
        "retention_pct"
    )
    return cells.select(
        "cohort_week", "week_offset", retention_pct, "active_users", "cohort_size"
    )


def retention_weekly(
    events: DataFrame, users: DataFrame, horizon: int = 12
) -> DataFrame:
    """Compute each cohort's retention in its first ``horizon`` weeks. Empty cells are omitted."""
    active_counts = count_active_users(
        member_weeks(weekly_activity(events), users, horizon)
    )
    return build_retention_matrix(active_counts, cohort_sizes(users)).orderBy(
        "cohort_week", "week_offset"
    )


def build_cohort_grid(
    events: DataFrame,
    users: DataFrame,
    offsets: range,
    whole_weeks: bool,
    by: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build a dense grid of observed cohort weeks, zero-filling weeks with no activity.

    A week is observed once the log extends to its Monday or, with ``whole_weeks``, its Sunday.
    ``measures`` are aggregated per user and week, then summed per cell; the default counts
    ``active_users``.
    """
    measures = measures or {"active_users": F.max(lit(1))}
    group_cols = [*by, "cohort_week", "week_offset"]
    sums = [total(name).alias(name) for name in measures]
    cohort_users = assign_cohorts(users, by)

    # The left join keeps users without a cohort, so the same pass finds the log's last date.
    activity = materialize(
        get_valid_events(events)
        .groupBy("user_id", start_of_week("event_date").alias("active_week"))
        .agg(F.max("event_date").alias("last_date"), *alias_columns(measures))
        .join(cohort_users, "user_id", "left")
        .withColumn("week_offset", weeks_between("cohort_week", "active_week"))
        .groupBy(*group_cols)
        .agg(F.max("last_date").alias("last_date"), *sums)
    )
    observed_on = date_add(
        add_weeks("cohort_week", col("week_offset")), 6 if whole_weeks else 0
    )
    observed_weeks = (
        cohort_users.groupBy(*by, "cohort_week")
        .agg(count("*").alias("cohort_size"))
        .withColumn("week_offset", explode_range(offsets[0], offsets[-1]))
        .filter(observed_on <= activity.agg(F.max("last_date")).scalar())
    )
    return (
        observed_weeks.unionByName(activity, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(F.max("cohort_size").alias("cohort_size"), *sums)
        .filter(col("cohort_size").isNotNull())
    )


def retention_observed(
    events: DataFrame, users: DataFrame, horizon: int = 12
) -> DataFrame:
    """Return the retention matrix for complete weeks only, zero-filling weeks with no activity."""
    grid = build_cohort_grid(events, users, range(horizon), whole_weeks=True)
    return _format_retention_matrix(grid).orderBy("cohort_week", "week_offset")


def _pooled_retention_curves(
    events: DataFrame, users: DataFrame, by: str, offsets: range, whole_weeks: bool
) -> DataFrame:
    return (
        build_cohort_grid(events, users, offsets, whole_weeks, [by])
        .groupBy(by, "week_offset")
        .agg(
            F.sum("active_users").alias("active_users"),
            F.sum("cohort_size").alias("eligible_users"),
        )
    )


def retention_by_dimension(
    events: DataFrame, users: DataFrame, by: str = "channel", horizon: int = 13
) -> DataFrame:
    """Compute a retention curve per value of ``by``, pooled over cohorts whose week has started."""
    curves = _pooled_retention_curves(
        events, users, by, range(horizon), whole_weeks=False
    )
    return curves.withColumn("retention_pct", percent("active_users", "eligible_users"))


def retention_power_law_fit(
    events: DataFrame,
    users: DataFrame,
    by: str = "channel",
    horizon: int = 13,
    min_points: int = 3,
) -> DataFrame:
    """Fit ``scale * week^exponent`` and ``scale * e^(rate * week)`` to each retention curve.

    Both are least-squares regressions on log retention, over the complete weeks after the signup
    week that have at least one active user. R squared is null for a flat curve.
    """
    retention = safe_divide("active_users", "eligible_users")
    week = col("week_offset").cast("double")

    def fit_regression(x: Column, model: str, slope_name: str) -> list[Column]:
        y = log(retention)
        return [
            exp(regr_intercept(y, x)).alias(f"{model}_scale"),
            regr_slope(y, x).alias(f"{model}_{slope_name}"),
            when(has_variance(retention), regr_r2(y, x)).alias(f"{model}_r2"),
        ]

    return (
        _pooled_retention_curves(events, users, by, range(1, horizon), whole_weeks=True)
        .filter(col("active_users") > 0)
        .groupBy(by)
        .agg(
            count("*").alias("n_points"),
            *fit_regression(log(week), "power", "exponent"),
            *fit_regression(week, "exp", "rate"),
        )
        .filter(col("n_points") >= min_points)
    )


def cohort_revenue_curve(
    events: DataFrame, users: DataFrame, horizon: int = 12, purchase: str = PURCHASE
) -> DataFrame:
    """Compute buyers, revenue and cumulative revenue per user for each started cohort week."""
    measures = {
        "buyers": F.max(has_event_name(purchase).cast("int")),
        "revenue_cents": F.sum(purchase_cents(purchase)),
    }
    cumulative_cents = F.sum("revenue_cents").over(
        Window.partitionBy("cohort_week").orderBy("week_offset")
    )
    grid = build_cohort_grid(
        events, users, range(horizon), whole_weeks=False, measures=measures
    )
    return grid.withColumn(
        "cumulative_dollars_per_user",
        safe_divide(cents_to_dollars(cumulative_cents), "cohort_size"),
    )


def retention_survival(
    events: DataFrame, users: DataFrame, by: str = "channel", churn_days: int = 28
) -> DataFrame:
    """Estimate Kaplan-Meier hazard and survival over the weeks from signup to a user's last event.

    Users inactive for ``churn_days`` at the end of the log have churned; the others are censored.
    """
    last_seen = (
        get_valid_events(events)
        .groupBy("user_id")
        .agg(F.max("event_date").alias("last_date"))
    )
    days_inactive = datediff(last_seen.agg(F.max("last_date")).scalar(), "last_date")
    signup_date = to_date("signup_date")
    weeks_desc_window = Window.partitionBy(by).orderBy(desc("weeks"))
    weeks_asc_window = Window.partitionBy(by).orderBy("weeks")
    at_risk = F.sum(col("churned") + col("censored")).over(weeks_desc_window)
    return (
        last_seen.join(users.select("user_id", "signup_date", by), "user_id")
        .filter(datediff("last_date", signup_date) >= 0)
        .groupBy(by, weeks_between(signup_date, "last_date").alias("weeks"))
        .agg(
            count_if(days_inactive >= churn_days).alias("churned"),
            count_if(days_inactive < churn_days).alias("censored"),
        )
        .select(by, "weeks", at_risk.alias("at_risk"), "churned", "censored")
        .withColumn("hazard", safe_divide("churned", "at_risk"))
        .withColumn("survival", product(1 - col("hazard")).over(weeks_asc_window))
    )


def growth_accounting(events: DataFrame) -> DataFrame:
    """Count each week's new, retained and resurrected users, and those lost since the prior week.

    The quick ratio is users gained per user lost; a value above 1 indicates growth.
    """
    prev_active_week = lag("active_week").over(
        Window.partitionBy("user_id").orderBy("active_week")
    )
    weeks_since_active = col("weeks_away")
    prev_week_window = Window.orderBy(unix_date("active_week")).rangeBetween(-7, -7)
    prev_active_users = coalesce(F.max("active_users").over(prev_week_window), lit(0))
    gained_users = col("new_users") + col("resurrected_users")
    return (
        weekly_activity(events)
        .withColumn("weeks_away", weeks_between(prev_active_week, "active_week"))
        .groupBy("active_week")
        .agg(
            count("*").alias("active_users"),
            count_if(weeks_since_active.isNull()).alias("new_users"),
            count_if(weeks_since_active == 1).alias("retained_users"),
            count_if(weeks_since_active > 1).alias("resurrected_users"),
        )
        .withColumn("lost_users", prev_active_users - col("retained_users"))
        .withColumn("quick_ratio", safe_divide(gained_users, "lost_users"))
        .orderBy("active_week")
    )
