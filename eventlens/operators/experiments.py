"""Analysis of two-arm (A/B) experiments."""

from datetime import datetime, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    covar_samp,
    date_add,
    exp,
    first,
    greatest,
    least,
    lit,
    sqrt,
    to_date,
    var_samp,
    when,
)

from eventlens.functions.columns import alias_columns, named_struct
from eventlens.functions.dates import to_interval, start_of_day, moment
from eventlens.functions.ratios import safe_divide
from eventlens.operators.events import (
    PURCHASE,
    days_ago,
    has_event_name,
    filter_date_range,
    get_valid_events,
)

ARMS = ("control", "treatment")


def get_first_exposures(assignments: DataFrame) -> DataFrame:
    """Return each user's first exposure and arm per experiment; ``arm`` is null if in both."""
    is_treated = col("arm") == "treatment"
    unique_arm = when(bool_and(is_treated), "treatment").when(
        ~bool_or(is_treated), "control"
    )
    return (
        assignments.filter(col("user_id").isNotNull() & col("arm").isin(*ARMS))
        .groupBy("experiment", "user_id")
        .agg(F.min("assigned_at").alias("assigned_at"), unique_arm.alias("arm"))
    )


def experiment_health(
    assignments: DataFrame, plans: DataFrame, significance: float = 0.001
) -> DataFrame:
    """Report arm sizes, users assigned to both arms, and a sample ratio mismatch check.

    A sample ratio mismatch (Fabijan et al., 2019) invalidates the experiment's results.
    The check is null without a planned ``treatment_share`` strictly between 0 and 1.
    """
    arm_sizes = {f"n_{arm}": count_if(col("arm") == arm) for arm in ARMS}
    treatment_share = col("treatment_share")
    valid_plans = plans.filter((treatment_share > 0) & (treatment_share < 1))
    expected_treated = (col("n_control") + col("n_treatment")) * treatment_share
    z_score = safe_divide(
        col("n_treatment") - expected_treated,
        sqrt(expected_treated * (1 - treatment_share)),
    )
    is_mismatch = F.abs(z_score) > NormalDist().inv_cdf(1 - significance / 2)
    return (
        get_first_exposures(assignments)
        .groupBy("experiment")
        .agg(
            *alias_columns(arm_sizes),
            count_if(col("arm").isNull()).alias("n_in_both_arms"),
        )
        .join(valid_plans.select("experiment", treatment_share), "experiment", "left")
        .withColumns({"z_score": z_score, "ratio_mismatch": is_mismatch})
    )


def _active_dates_around_exposure(
    assignments: DataFrame,
    events: DataFrame,
    event_filter: Column,
    days: int,
    as_of: datetime | None,
) -> DataFrame:
    """Count dates with a matching event before and after exposure, per user observed for ``days``.

    A period of whole days never lies strictly inside one date, so a date's first and last event
    determine whether it has an event in the period. This lets the join run on user-days instead
    of raw events.
    """
    exposure_time = col("assigned_at")
    period = to_interval(timedelta(days=days))
    min_time, max_time = map(
        moment, assignments.agg(F.min(exposure_time), F.max(exposure_time)).first()
    )
    daily_activity = (
        filter_date_range(
            get_valid_events(events, as_of),
            start_of_day(min_time, -days),
            start_of_day(max_time, days + 1),
        )
        .filter(event_filter)
        .groupBy("user_id", "event_date")
        .agg(
            F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")
        )
    )

    def count_active_dates(start: Column, end: Column) -> Column:
        return count_if((col("last_at") >= start) & (col("first_at") < end))

    return (
        get_first_exposures(assignments)
        .filter(
            col("arm").isNotNull() & (exposure_time <= days_ago(events, days, as_of))
        )
        .join(daily_activity, "user_id", "left")
        .groupBy("user_id", "experiment", "arm", "assigned_at")
        .agg(
            count_active_dates(exposure_time - period, exposure_time).alias("before"),
            count_active_dates(exposure_time, exposure_time + period).alias("after"),
        )
    )


def experiment_cuped(
    assignments: DataFrame,
    events: DataFrame,
    days: int = 28,
    as_of: datetime | None = None,
) -> DataFrame:
    """Estimate each experiment's effect on post-exposure active dates, with and without CUPED.

    CUPED (Deng et al., 2013) subtracts ``theta`` times the pre-exposure active dates from the
    outcome. This removes variance that the treatment cannot have caused.
    """
    moments = named_struct(
        n=count("*"),
        mean_x=avg("before"),
        mean_y=avg("after"),
        var_x=var_samp("before"),
        var_y=var_samp("after"),
        cov=covar_samp("before", "after"),
    )
    control, treatment = arms = [col(arm) for arm in ARMS]
    experiment_stats = (
        _active_dates_around_exposure(assignments, events, lit(True), days, as_of)
        .groupBy("experiment", "arm")
        .agg(moments.alias("moments"))
        .groupBy("experiment")
        .pivot("arm", list(ARMS))
        .agg(first("moments"))
        .filter((control.n >= 2) & (treatment.n >= 2))
    )

    # Total sums of squares and cross-products: within-arm plus between-arm components.
    diff_x = treatment.mean_x - control.mean_x
    diff_y = treatment.mean_y - control.mean_y
    between_weight = control.n * safe_divide(treatment.n, control.n + treatment.n)
    sum_xy = (
        sum((arm.n - 1) * arm.cov for arm in arms) + between_weight * diff_x * diff_y
    )
    sum_xx = (
        sum((arm.n - 1) * arm.var_x for arm in arms) + between_weight * diff_x * diff_x
    )

    def std_error(coef: Column | float) -> Column:
        variances = (
            (arm.var_y - 2 * coef * arm.cov + coef * coef * arm.var_x) / arm.n
            for arm in arms
        )
        return sqrt(greatest(sum(variances), lit(0.0)))

    # Non-constant integers have a sum of squares of at least 0.5, so less is floating-point error.
    theta = col("theta")
    return experiment_stats.withColumn(
        "theta", when(sum_xx > 0.25, safe_divide(sum_xy, sum_xx)).otherwise(0.0)
    ).select(
        "experiment",
        control.n.alias("n_control"),
        treatment.n.alias("n_treatment"),
        diff_y.alias("effect"),
        std_error(0.0).alias("std_error"),
        theta,
        (diff_y - theta * diff_x).alias("cuped_effect"),
        std_error(theta).alias("cuped_std_error"),
    )


def experiment_sequential_test(
    assignments: DataFrame,
    events: DataFrame,
    days: int = 7,
    prior_variance: float = 0.0001,
    as_of: datetime | None = None,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Run a daily test of conversion within ``days`` of exposure, with an always-valid p-value.

    This is the mixture sequential probability ratio test (Johari et al., 2017), with a normal
    prior of ``prior_variance`` on the effect. A user is included from the date their observation
    period ends.
    """
    counts = {}
    for arm in ARMS:
        counts[f"n_{arm}"] = count_if(col("arm") == arm)
        counts[f"converted_{arm}"] = count_if((col("arm") == arm) & (col("after") > 0))
    rates = {arm: safe_divide(f"converted_{arm}", f"n_{arm}") for arm in ARMS}
    effect = rates["treatment"] - rates["control"]
    variance = sum(
        safe_divide(rates[arm] * (1 - rates[arm]), f"n_{arm}") for arm in ARMS
    )
    marginal_variance = variance + prior_variance
    exponent = safe_divide(
        prior_variance * effect * effect, 2 * variance * marginal_variance
    )
    inverse_likelihood_ratio = sqrt(safe_divide(marginal_variance, variance)) * exp(
        -exponent
    )

    cumulative_window = Window.partitionBy("experiment").orderBy("look_date")
    return (
        _active_dates_around_exposure(
            assignments, events, has_event_name(purchase), days, as_of
        )
        .groupBy(
            "experiment", date_add(to_date("assigned_at"), days).alias("look_date")
        )
        .agg(*alias_columns(counts))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in counts})
        .select(
            "experiment",
            "look_date",
            "n_control",
            "n_treatment",
            effect.alias("effect"),
            least(
                lit(1.0), F.min(inverse_likelihood_ratio).over(cumulative_window)
            ).alias("p_value"),
        )
    )
