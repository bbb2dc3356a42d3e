"""Observational analyses: mobile conversion gap decomposition and staggered rollout effects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    least,
    when,
)

from eventlens.functions.columns import alias_columns, explode_range, total
from eventlens.functions.dates import add_weeks, start_of_week
from eventlens.functions.ratios import safe_divide
from eventlens.operators.events import PURCHASE, buyer_id, get_valid_events
from eventlens.operators.funnel import (
    STEPS,
    FunnelStep,
    adjacent_step_conditions,
    funnel_user_stages,
)
from eventlens.operators.retention import assign_cohorts
from eventlens.session import materialize

DEVICES = ("mobile", "desktop")


def build_device_subjects(
    events: DataFrame, users: DataFrame, steps: Sequence[FunnelStep] = STEPS
) -> DataFrame:
    """Return mobile and desktop viewers with their attributes and a first-session cart flag."""
    carted = adjacent_step_conditions(steps)[1].eqNullSafe(True).alias("carted")
    outcomes = funnel_user_stages(events, steps[:2]).select("user_id", carted)
    return outcomes.join(users.filter(col("device").isin(*DEVICES)), "user_id")


def mobile_gap_decomposition(
    events: DataFrame,
    users: DataFrame,
    by: Sequence[str] = ("country", "channel"),
    steps: Sequence[FunnelStep] = STEPS,
) -> DataFrame:
    """Decompose the desktop-mobile gap in cart rate over the strata that have both devices.

    ``mix_effect`` is the part due to differences in user composition, and ``rate_effect`` is the
    part due to rate differences within a stratum (Kitagawa, 1955). Summed over all strata, they
    equal the gap.
    """
    is_device = {device: col("device") == device for device in DEVICES}
    user_counts = {f"{device}_users": count_if(is_device[device]) for device in DEVICES}
    cart_rates = {
        f"{device}_rate": safe_divide(
            count_if(is_device[device] & col("carted")), count_if(is_device[device])
        )
        for device in DEVICES
    }
    strata = materialize(
        build_device_subjects(events, users, steps)
        .groupBy(*by)
        .agg(*alias_columns(user_counts), *alias_columns(cart_rates))
        .filter(least(*user_counts) > 0)
    )
    mobile_share, desktop_share = (
        safe_divide(name, strata.agg(F.sum(name)).scalar()) for name in user_counts
    )
    mobile_rate, desktop_rate = map(col, cart_rates)
    return strata.withColumns(
        {
            "mix_effect": (desktop_share - mobile_share)
            * (desktop_rate + mobile_rate)
            / 2,
            "rate_effect": (desktop_rate - mobile_rate)
            * (desktop_share + mobile_share)
            / 2,
        }
    )


def rollout_staggered_did(
    events: DataFrame,
    users: DataFrame,
    rollouts: DataFrame,
    weeks_before: int = 4,
    weeks_after: int = 8,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Estimate the difference-in-differences in weekly purchase rate per country rollout wave.

    Each wave is compared with the countries that have not launched by the end of the log, and
    with the week before its own launch (Callaway and Sant'Anna, 2021). Only complete weeks and
    users who signed up before that base week are included.
    """
    if weeks_before < 1:
        raise ValueError("weeks_before must include the base week")
    cohort_totals = _compute_cohort_totals(events, users, rollouts, purchase)
    last_date = cohort_totals.agg(F.max("last_date")).scalar()
    wave = when(col("launched_on") <= last_date, start_of_week("launched_on"))
    waves = rollouts.select(wave.alias("wave")).agg(collect_set("wave")).scalar()
    week = add_weeks("launch_week", col("event_week"))
    groups = {
        "treated": col("wave") == col("launch_week"),
        "control": col("wave").isNull(),
    }

    def group_size(in_group: Column) -> Column:
        return total(when(in_group, col("size")))

    def purchase_rate(in_group: Column) -> Column:
        purchased_in_week = in_group & (col("bought_week") == col("week"))
        return safe_divide(
            total(when(purchased_in_week, col("buyers"))), group_size(in_group)
        )

    rate_diff = col("treated_rate") - col("control_rate")
    baseline_diff = F.max(when(col("event_week") == -1, rate_diff)).over(
        Window.partitionBy("launch_week")
    )
    return (
        cohort_totals.withColumns({"wave": wave, "waves": waves})
        .withColumn("launch_week", explode("waves"))
        .filter(col("cohort_week") < add_weeks("launch_week", -1))
        .withColumn("event_week", explode_range(-weeks_before, weeks_after))
        .withColumn("week", week)
        .filter(date_add("week", 6) <= last_date)
        .groupBy("launch_week", "event_week")
        .agg(
            *(
                group_size(in_group).alias(f"{name}_users")
                for name, in_group in groups.items()
            ),
            *(
                purchase_rate(in_group).alias(f"{name}_rate")
                for name, in_group in groups.items()
            ),
        )
        .filter(least("treated_users", "control_users") > 0)
        .withColumn("effect", rate_diff - baseline_diff)
    )


def _compute_cohort_totals(
    events: DataFrame, users: DataFrame, rollouts: DataFrame, purchase: str
) -> DataFrame:
    """Return one ``size`` row and weekly ``buyers`` rows per launch date and signup week.

    The row count depends only on the date range, not on data volume. The maximum ``last_date``
    is the last date in the log.
    """
    cohort_users = assign_cohorts(users, ["country"]).join(rollouts, "country")
    cohort_keys = ["launched_on", "cohort_week"]
    cohort_sizes = cohort_users.groupBy(*cohort_keys).agg(count("*").alias("size"))
    weekly_buyers = (
        get_valid_events(events)
        .groupBy(buyer_id(purchase), start_of_week("event_date").alias("bought_week"))
        .agg(F.max("event_date").alias("last_date"))
        .join(cohort_users, "user_id", "left")
        .groupBy(*cohort_keys, "bought_week")
        .agg(count("*").alias("buyers"), F.max("last_date").alias("last_date"))
    )
    return materialize(
        cohort_sizes.unionByName(weekly_buyers, allowMissingColumns=True)
    )
