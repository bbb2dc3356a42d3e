"""First-session conversion funnels.

A user enters the funnel once, at their earliest event of the first step. Each later step's time
is its earliest event in the conversion window that starts at entry. Two rules determine whether a
step is counted:

* *adjacent*: the step must occur strictly after the previous step, whether or not that step was
  counted. A later step can therefore have a higher count than an earlier one.
* *strict*: all earlier steps must also have been counted, so counts never increase.
"""

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    grouping,
    inline,
    least,
    lit,
    make_dt_interval,
    percentile_approx,
    row_number,
    sequence,
    to_date,
    unix_date,
    when,
)

from eventlens.functions.columns import alias_columns, named_struct, explode_structs
from eventlens.functions.dates import (
    count_distinct_dates,
    to_interval,
    start_of_day,
    moment,
    seconds_between,
    start_of_week,
)
from eventlens.functions.ratios import percent, safe_divide, rounded_percent
from eventlens.operators.events import (
    CART,
    CHECKOUT,
    PURCHASE,
    VIEW,
    days_ago,
    has_event_name,
    filter_date_range,
    get_valid_events,
)
from eventlens.operators.sieve import bloom_prefilter
from eventlens.session import materialize


class FunnelStep(NamedTuple):
    """A funnel step: its event name, its label in rate column names and its count column name."""

    event: str
    label: str
    reached: str

    @property
    def time(self) -> str:
        return f"{self.reached}_at"


STEPS = (
    FunnelStep(VIEW, "view", "viewed"),
    FunnelStep(CART, "cart", "carted"),
    FunnelStep(CHECKOUT, "checkout", "checkout"),
    FunnelStep(PURCHASE, "purchase", "purchased"),
)
FIRST_SESSION = timedelta(hours=24)


def build_funnel_steps(
    view: str, cart: str, checkout: str, purchase: str
) -> list[FunnelStep]:
    """Build the four standard steps with custom event names."""
    event_names = (view, cart, checkout, purchase)
    return [
        step._replace(event=name) for step, name in zip(STEPS, event_names, strict=True)
    ]


def adjacent_step_conditions(steps: Sequence[FunnelStep]) -> list[Column]:
    """Return one condition per step that checks a row of step times against the adjacent rule."""
    times = [col(step.time) for step in steps]
    return [
        times[0].isNotNull(),
        *(later > earlier for earlier, later in pairwise(times)),
    ]


def strict_step_conditions(steps: Sequence[FunnelStep]) -> list[Column]:
    """Return one condition per step that checks a row of step times against the strict rule."""
    return list(accumulate(adjacent_step_conditions(steps), operator.and_))


def first_step_times(steps: Sequence[FunnelStep]) -> list[Column]:
    """Return aggregate expressions for the earliest event time of each step."""
    return [
        F.min(when(has_event_name(s.event), col("event_time"))).alias(s.time)
        for s in steps
    ]


def step_counts(
    steps: Sequence[FunnelStep], conditions: Sequence[Column]
) -> list[Column]:
    """Return aggregate expressions that count the rows matching each step's condition."""
    return [
        count_if(cond).alias(step.reached)
        for step, cond in zip(steps, conditions, strict=True)
    ]


def _conversion_rate(source: FunnelStep, target: FunnelStep) -> Column:
    rate = rounded_percent(target.reached, source.reached)
    return rate.alias(f"pct_{source.label}_to_{target.label}")


def funnel_user_stages(
    events: DataFrame,
    steps: Sequence[FunnelStep] = STEPS,
    window: timedelta = FIRST_SESSION,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Return one row per entrant, with the time of each step in ``[entry, entry + window)``.

    For most users, a step's first occurrence overall is also its first since entry, so a single
    aggregation is enough. Only users with a step before entry require a second scan of the log.
    """
    if len(steps) < 2:
        raise ValueError("a funnel needs at least two steps")
    valid_events = get_valid_events(events)
    entry_time = col(steps[0].time)
    step_events = _filter_step_events(valid_events, steps).dropna(subset=list(keys))
    first_times = step_events.groupBy(*keys).agg(*first_step_times(steps))
    entrants = materialize(first_times.filter(entry_time.isNotNull()))
    min_entry, max_entry = (
        entrants.filter(has_step_before_entry(steps))
        .agg(F.min(entry_time), F.max(entry_time))
        .first()
    )
    if min_entry is None:
        return resolve_step_times(entrants, valid_events.limit(0), steps, window, keys)
    bounds = start_of_day(moment(min_entry)), start_of_day(
        moment(max_entry) + to_interval(window), 1
    )
    return resolve_step_times(
        entrants, filter_date_range(valid_events, *bounds), steps, window, keys
    )


def stages_as_of(
    stages: DataFrame, as_of: datetime, steps: Sequence[FunnelStep] = STEPS
) -> DataFrame:
    """Derive :func:`funnel_user_stages` at ``as_of`` from stages computed on a longer log.

    Each step time is a minimum, so truncating the log either leaves it unchanged or makes it null.
    """
    truncated_times = {
        s.time: when(col(s.time) <= moment(as_of), col(s.time)) for s in steps[1:]
    }
    return stages.filter(col(steps[0].time) <= moment(as_of)).withColumns(
        truncated_times
    )


def has_step_before_entry(steps: Sequence[FunnelStep]) -> Column:
    """Return whether any step's first occurrence precedes funnel entry."""
    return least(*(step.time for step in steps)) < col(steps[0].time)


def explode_window_dates(
    entrants: DataFrame, entry_time: Column, window: timedelta
) -> DataFrame:
    """Return one row per entrant and ``event_date`` that overlaps their conversion window."""
    dates = sequence(to_date(entry_time), to_date(entry_time + to_interval(window)))
    return entrants.withColumn("event_date", explode(dates))


def _filter_step_events(log: DataFrame, steps: Sequence[FunnelStep]) -> DataFrame:
    return log.filter(col("event_name").isin([step.event for step in steps]))


def resolve_step_times(
    entrants: DataFrame,
    log: DataFrame,
    steps: Sequence[FunnelStep],
    window: timedelta,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Convert the entrants' :func:`first_step_times` to their first times inside the window.

    ``log`` only needs to cover the windows of entrants matching :func:`has_step_before_entry`.
    """
    entry_step, *later_steps = steps
    entry_time = col(entry_step.time)
    window_end = entry_time + to_interval(window)
    to_recompute = entrants.filter(has_step_before_entry(steps)).select(
        *keys, entry_time
    )

    # Adding the date to the join key keeps the rest of a heavy user's history out of the join.
    # Use an inner join so that adaptive query execution (AQE) can split a single skewed date.
    window_dates = explode_window_dates(to_recompute, entry_time, window)
    join_keys = [*keys, "event_date"]
    recomputed = (
        bloom_prefilter(_filter_step_events(log, later_steps), window_dates, join_keys)
        .join(window_dates, join_keys)
        .filter(col("event_time") >= entry_time)
        .unionByName(to_recompute, allowMissingColumns=True)
        .groupBy(*keys, entry_time)
        .agg(*first_step_times(later_steps))
    )
    times_in_window = {
        step.time: when(col(step.time) < window_end, col(step.time))
        for step in later_steps
    }
    return (
        entrants.filter(~has_step_before_entry(steps))
        .unionByName(recomputed)
        .withColumns(times_in_window)
    )


def funnel_overall(
    events: DataFrame,
    steps: Sequence[FunnelStep] = STEPS,
    window: timedelta = FIRST_SESSION,
) -> DataFrame:
    """Return one row with adjacent-rule user counts per step and step-to-step conversion rates."""
    return overall_conversion(funnel_user_stages(events, steps, window), steps)


def overall_conversion(
    stages: DataFrame, steps: Sequence[FunnelStep] = STEPS
) -> DataFrame:
    """Compute :func:`funnel_overall` from precomputed step times."""
    counts = stages.agg(*step_counts(steps, adjacent_step_conditions(steps)))
    return counts.select("*", *(_conversion_rate(*pair) for pair in pairwise(steps)))


def funnel_by_dimension(
    events: DataFrame,
    users: DataFrame,
    by: str = "device",
    steps: Sequence[FunnelStep] = STEPS,
    window: timedelta = FIRST_SESSION,
) -> DataFrame:
    """Compute adjacent-rule conversion of ``users`` per value of ``by``, largest group first."""
    return conversion_by_dimension(
        funnel_user_stages(events, steps, window), users, by, steps
    )


def conversion_by_dimension(
    stages: DataFrame,
    users: DataFrame,
    by: str = "device",
    steps: Sequence[FunnelStep] = STEPS,
) -> DataFrame:
    """Compute :func:`funnel_by_dimension` from precomputed step times."""
    step_pairs = dict.fromkeys([*pairwise(steps), (steps[0], steps[-1])])
    return (
        stages.join(users.select("user_id", by), "user_id")
        .groupBy(by)
        .agg(*step_counts(steps, adjacent_step_conditions(steps)))
        .select(by, steps[0].reached, *(_conversion_rate(*pair) for pair in step_pairs))
        .orderBy(desc(steps[0].reached), asc_nulls_last(by))
    )


def funnel_breakdown_totals(
    events: DataFrame,
    users: DataFrame,
    by: Sequence[str] = ("device", "country", "channel"),
    steps: Sequence[FunnelStep] = STEPS,
    window: timedelta = FIRST_SESSION,
) -> DataFrame:
    """Cube adjacent-rule counts over the ``by`` columns; ``grouped_by`` names the grouping set."""
    base_counts = (
        funnel_user_stages(events, steps, window)
        .join(users.select("user_id", *by), "user_id")
        .groupBy(*by)
        .agg(*step_counts(steps, adjacent_step_conditions(steps)))
    )
    count_cols = [step.reached for step in steps]
    grouping_set = concat_ws(",", *(when(grouping(name) == 0, name) for name in by))
    grouped_by = when(grouping_set == "", "total").otherwise(grouping_set)
    return (
        base_counts.cube(*by)
        .agg(
            grouped_by.alias("grouped_by"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .select("grouped_by", *by, *count_cols)
    )


def funnel_by_product(
    events: DataFrame,
    products: DataFrame,
    steps: Sequence[FunnelStep] = STEPS,
    window: timedelta = FIRST_SESSION,
) -> DataFrame:
    """Compute a strict funnel per product, where all of a user's steps must be on that product."""
    first_step, last_step = steps[0], steps[-1]
    return (
        funnel_user_stages(events, steps, window, keys=("user_id", "product_id"))
        .groupBy("product_id")
        .agg(*step_counts(steps, strict_step_conditions(steps)))
        .join(products.select("product_id", "category"), "product_id", "left")
        .select(
            "product_id",
            "category",
            *(step.reached for step in steps),
            percent(last_step.reached, first_step.reached).alias(
                f"pct_{first_step.label}_to_{last_step.label}"
            ),
        )
    )


def funnel_stage_trend(
    events: DataFrame,
    steps: Sequence[FunnelStep] = STEPS,
    window: timedelta = FIRST_SESSION,
) -> DataFrame:
    """Compute strict step rates, overall conversion and week-over-week change per entry week."""
    week_col = f"{steps[0].label}_week"
    rates = {
        f"{curr.label}_rate": safe_divide(curr.reached, prev.reached)
        for prev, curr in pairwise(steps)
    }
    previous_week_window = Window.orderBy(unix_date(week_col)).rangeBetween(-7, -7)
    conversion = col("conversion")
    return (
        funnel_user_stages(events, steps, window)
        .groupBy(start_of_week(steps[0].time).alias(week_col))
        .agg(*step_counts(steps, strict_step_conditions(steps)))
        .withColumns(
            {**rates, "conversion": safe_divide(steps[-1].reached, steps[0].reached)}
        )
        .withColumn(
            "conversion_change",
            conversion - F.max(conversion).over(previous_week_window),
        )
        .orderBy(week_col)
    )


def funnel_window_sensitivity(
    events: DataFrame,
    hours: Sequence[int] = (1, 6, 24, 72, 168),
    steps: Sequence[FunnelStep] = STEPS,
) -> DataFrame:
    """Compute the strict funnel for several window lengths, reusing the longest's step times."""
    first_step, last_step = steps[0], steps[-1]
    window_end = col(first_step.time) + make_dt_interval(hours="window_hours")
    conditions = [
        cond & (col(step.time) < window_end)
        for step, cond in zip(steps, strict_step_conditions(steps))
    ]
    return (
        funnel_user_stages(events, steps, timedelta(hours=max(hours)))
        .withColumn("window_hours", explode(lit(sorted(set(hours)))))
        .groupBy("window_hours")
        .agg(*step_counts(steps, conditions))
        .withColumn(
            f"pct_{first_step.label}_to_{last_step.label}",
            percent(last_step.reached, first_step.reached),
        )
        .orderBy("window_hours")
    )


def funnel_time_percentiles(
    events: DataFrame,
    users: DataFrame,
    by: str = "device",
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
    steps: Sequence[FunnelStep] = STEPS,
    window: timedelta = FIRST_SESSION,
) -> DataFrame:
    """Estimate percentiles of the seconds between consecutive steps (rank error 1/accuracy)."""
    durations = (
        named_struct(
            step=lit(curr.event), wait=seconds_between(col(prev.time), col(curr.time))
        )
        for prev, curr in pairwise(steps)
    )
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(col("wait").cast("double"), fractions, accuracy)
    return (
        funnel_user_stages(events, steps, window)
        .join(users.select("user_id", by), "user_id")
        .select(by, explode_structs(*durations))
        .filter(col("wait") > 0)
        .groupBy(by, "step")
        .agg(
            count("*").alias("n_users"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def _summarize_steps(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each named condition, with share of the first step and drop-off."""
    counts = [count_if(cond) for cond in conditions.values()]
    previous_counts = [lit(None), *counts]
    step_structs = (
        named_struct(
            step_index=lit(index + 1),
            step=lit(name),
            users=counts[index],
            pct_of_first=percent(counts[index], counts[0]),
            pct_drop=percent(
                previous_counts[index] - counts[index], previous_counts[index]
            ),
        )
        for index, name in enumerate(conditions)
    )
    return df.agg(array(*step_structs).alias("steps")).select(inline("steps"))


def funnel_dropoff(
    events: DataFrame,
    steps: Sequence[FunnelStep] = STEPS,
    window: timedelta = FIRST_SESSION,
) -> DataFrame:
    """Return one row per strict funnel step, flagging the first with the highest drop-off rate."""
    conditions = dict(
        zip((step.event for step in steps), strict_step_conditions(steps), strict=True)
    )
    dropoff_window = Window.orderBy(desc("pct_drop"), "step_index")
    is_biggest_drop = (row_number().over(dropoff_window) == 1) & col(
        "pct_drop"
    ).isNotNull()
    return (
        _summarize_steps(funnel_user_stages(events, steps, window), conditions)
        .withColumn("is_biggest_drop", is_biggest_drop)
        .orderBy("step_index")
    )


def acquisition_funnel(
    events: DataFrame,
    users: DataFrame,
    days: int = 28,
    habit_dates: int = 20,
    as_of: datetime | None = None,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Compute the lifecycle funnel: visit, signup, a purchase since signup, and habitual use.

    Habitual use is activity on at least ``habit_dates`` dates of the trailing ``days`` days.
    """
    recent_date = when(
        col("event_time") >= days_ago(events, days, as_of), col("event_date")
    )
    user_aggs = {
        "last_purchase_at": F.max(when(has_event_name(purchase), col("event_time"))),
        "recent_dates": count_distinct_dates(recent_date, days + 1),
    }
    visitors = (
        get_valid_events(events, as_of)
        .groupBy("user_id")
        .agg(*alias_columns(user_aggs))
        .join(users.select("user_id", "signup_date"), "user_id", "left")
    )
    is_activated = col("last_purchase_at") >= col("signup_date")
    stage_conditions = {
        "visit": lit(True),
        "signup": col("signup_date").isNotNull(),
        "activate": is_activated,
        "habitual": is_activated & (col("recent_dates") >= habit_dates),
    }
    return _summarize_steps(visitors, stage_conditions)
