"""The north-star metric, weekly purchasing active users (WPAU), and its drivers.

WPAU is the number of distinct buyers over seven calendar days. It is the product of weekly
active users (WAU) and their purchase conversion rate. Series have one row per date with events.
"""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    floor,
    lit,
    to_date,
    unix_date,
    when,
)

from eventlens.functions.columns import (
    alias_columns,
    named_struct,
    explode_structs,
    total,
)
from eventlens.functions.dates import count_distinct_dates, to_interval
from eventlens.functions.ratios import (
    cents_to_dollars,
    percent,
    safe_divide,
    rounded_percent,
    round_for_comparison,
)
from eventlens.operators.events import (
    CART,
    PURCHASE,
    buyer_id,
    has_event_name,
    filter_date_range,
    purchase_cents,
    lookback_start,
    get_valid_events,
)
from eventlens.operators.rolling import interval_distinct_count, rolling_distinct_count

# Labels for the window ending on the as-of date and the window preceding it.
PERIODS = ("this_week", "prev_week")


def buyer_days(events: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Return one row per buyer and purchase date. Non-purchase events get a null ``user_id``."""
    return get_valid_events(events).select(buyer_id(purchase), "event_date").distinct()


def compute_daily_spend(events: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Return the rows of :func:`buyer_days` with their total ``revenue_cents``."""
    per_day = get_valid_events(events).groupBy(buyer_id(purchase), "event_date")
    return per_day.agg(F.sum(purchase_cents(purchase)).alias("revenue_cents"))


def user_days(events: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Return the purchase count and spend for each user and date."""
    return (
        get_valid_events(events)
        .groupBy("user_id", "event_date")
        .agg(
            count_if(has_event_name(purchase)).alias("purchases"),
            F.sum(purchase_cents(purchase)).alias("revenue_cents"),
        )
    )


def compute_wpau_series(buyers: DataFrame, days: int = 7) -> DataFrame:
    """Compute the WPAU series from the output of :func:`buyer_days`."""
    return rolling_distinct_count(buyers, {"wpau": col("user_id").isNotNull()}, days)


def wpau_daily(events: DataFrame, days: int = 7, purchase: str = PURCHASE) -> DataFrame:
    """Count distinct buyers over the trailing ``days`` days of each report date, sorted by date."""
    return compute_wpau_series(buyer_days(events, purchase), days).orderBy(
        "report_date"
    )


def select_latest_dates(series: DataFrame, n: int = 14) -> DataFrame:
    """Return the latest ``n`` rows of a daily series, sorted by date."""
    return series.orderBy(desc("report_date")).limit(n).orderBy("report_date")


def wpau_recent(
    events: DataFrame, n: int = 14, days: int = 7, purchase: str = PURCHASE
) -> DataFrame:
    """Return the latest ``n`` dates of :func:`wpau_daily`."""
    return select_latest_dates(wpau_daily(events, days, purchase), n)


def wpau_revenue_weighted(
    events: DataFrame, days: int = 7, purchase: str = PURCHASE
) -> DataFrame:
    """Return WPAU and total revenue for each trailing window."""
    return rolling_distinct_count(
        compute_daily_spend(events, purchase),
        {"wpau": col("user_id").isNotNull()},
        days,
        aggregates={"revenue_dollars": cents_to_dollars(F.sum("revenue_cents"))},
    ).orderBy("report_date")


def _active_and_purchasing_flags(suffix: str = "") -> dict[str, Column]:
    return {f"wau{suffix}": lit(True), f"wpau{suffix}": col("purchases") > 0}


def wpau_driver_attribution(
    events: DataFrame, days: int = 7, purchase: str = PURCHASE
) -> DataFrame:
    """Decompose each date's change in WPAU over ``days`` into WAU and conversion effects.

    Each factor's change is weighted by the other's mean, so the effects sum to the total change.
    """
    previous_period = Window.orderBy(unix_date("report_date")).rangeBetween(
        -days, -days
    )

    def change(name: str) -> Column:
        return col(name) - F.max(name).over(previous_period)

    def mean(name: str) -> Column:
        return (col(name) + F.max(name).over(previous_period)) / 2

    effects = {
        "wpau_change": change("wpau"),
        "wau_effect": change("wau") * mean("conversion"),
        "conversion_effect": change("conversion") * mean("wau"),
    }
    return (
        rolling_distinct_count(
            user_days(events, purchase), _active_and_purchasing_flags(), days
        )
        .withColumn("conversion", safe_divide("wpau", "wau"))
        .withColumns(effects)
        .orderBy("report_date")
    )


def wpau_by_person(
    events: DataFrame, persons: DataFrame, days: int = 7, purchase: str = PURCHASE
) -> DataFrame:
    """Compute WAU and WPAU by user id and by person, and the WPAU overcount from using ids.

    ``persons`` maps ``user_id`` to ``person_id``, which is one of that person's user ids. Each
    unmapped id counts as a separate person.
    """
    per_user = get_valid_events(events).groupBy("user_id", "event_date")
    per_user = per_user.agg(count_if(has_event_name(purchase)).alias("purchases"))
    per_person = (
        per_user.join(persons.select("user_id", "person_id"), "user_id", "left")
        .groupBy(coalesce("person_id", "user_id").alias("person_id"), "event_date")
        .agg(F.sum("purchases").alias("purchases"))
    )
    user_counts = rolling_distinct_count(per_user, _active_and_purchasing_flags(), days)
    person_counts = rolling_distinct_count(
        per_person, _active_and_purchasing_flags("_persons"), days, "person_id"
    )
    overcount = percent(col("wpau") - col("wpau_persons"), "wpau_persons")
    return (
        user_counts.join(person_counts, "report_date")
        .select("report_date", "wau", "wau_persons", "wpau", "wpau_persons")
        .withColumn("overcount_pct", overcount)
    )


def weekly_paying_users(
    events: DataFrame, subscriptions: DataFrame, days: int = 7, purchase: str = PURCHASE
) -> DataFrame:
    """Count distinct buyers, paying subscribers and their union in each trailing window.

    A paid subscription is active in ``[started_at, ended_at)``; a null ``ended_at`` is open-ended.
    """
    purchase_intervals = buyer_days(events, purchase).select(
        "user_id",
        col("event_date").alias("first_date"),
        date_add("event_date", days).alias("end_date"),
        lit(False).alias("subscribed"),
    )
    ended_at = col("ended_at")
    last_date = coalesce(
        to_date(ended_at - to_interval(timedelta.resolution)), lit(date.max)
    )
    subscription_intervals = (
        subscriptions.filter(col("monthly_cents") > 0)
        .filter(ended_at.isNull() | (ended_at > col("started_at")))
        .groupBy("user_id", to_date("started_at").alias("first_date"))
        .agg(date_add(F.max(last_date), days).alias("end_date"))
        .withColumn("subscribed", lit(True))
    )
    subscribed = col("subscribed")
    is_paying = col("user_id").isNotNull()
    conditions = {
        "wpau": is_paying & ~subscribed,
        "subscribers": is_paying & subscribed,
        "paying_users": is_paying,
    }
    return interval_distinct_count(
        purchase_intervals.unionByName(subscription_intervals),
        conditions,
        reported=~subscribed,
    )


def _aggregate_by_user_period(
    events: DataFrame, days: int, as_of: datetime | None, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate ``measures`` per active user for each of the two latest periods."""
    start = lookback_start(events, days * len(PERIODS), as_of)
    last_date = date_add(to_date(start), days * len(PERIODS) - 1)
    periods_ago = floor(datediff(last_date, "event_date") / days).cast("int")
    return (
        filter_date_range(get_valid_events(events, as_of), start)
        .withColumn("periods_ago", periods_ago)
        .groupBy("user_id", "periods_ago")
        .agg(*alias_columns(measures))
        .withColumn("period_end", date_sub(last_date, col("periods_ago") * days))
    )


def _sum_by_period(period_users: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Return one row with a struct of summed ``metrics`` per period, including empty periods."""

    def period_totals(periods_ago: int, period: str) -> Column:
        in_period = col("periods_ago") == periods_ago
        sums = {
            name: total(when(in_period, metrics[name].cast("long"))) for name in metrics
        }
        return named_struct(period=lit(period), **sums).alias(period)

    return period_users.agg(
        *(period_totals(*indexed_period) for indexed_period in enumerate(PERIODS))
    )


def _unpivot_period_totals(
    period_users: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    return _sum_by_period(period_users, metrics).select(
        explode_structs(*map(col, PERIODS))
    )


def wpau_decomposition(
    events: DataFrame,
    days: int = 7,
    as_of: datetime | None = None,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Return WAU, WPAU and conversion for the current and previous week, always as two rows."""
    active_users = _aggregate_by_user_period(
        events, days, as_of, {"bought": bool_or(has_event_name(purchase))}
    )
    periods = _unpivot_period_totals(
        active_users, {"wau": lit(1), "wpau": col("bought")}
    )
    return periods.withColumn("purchase_conversion_pct", rounded_percent("wpau", "wau"))


def north_star_tree(
    events: DataFrame,
    users: DataFrame,
    days: int = 7,
    as_of: datetime | None = None,
    cart: str = CART,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Compute the four team metrics that drive WPAU, for the current and previous week.

    WAU splits into users who signed up in the period and all others. Conversion splits into the
    share who start a cart and the share of those who also buy.
    """
    action_flags = {
        "carted": bool_or(has_event_name(cart)),
        "bought": bool_or(has_event_name(purchase)),
    }
    active_users = _aggregate_by_user_period(events, days, as_of, action_flags)
    active_users = active_users.join(
        users.select("user_id", "signup_date"), "user_id", "left"
    )
    is_new = datediff("period_end", to_date("signup_date")).between(0, days - 1)
    metrics = {
        "wau": lit(1),
        "new_users": is_new,
        "returning_users": ~is_new.eqNullSafe(True),
        "cart_users": col("carted"),
        "wpau": col("bought"),
        "paid_carts": col("carted") & col("bought"),
    }
    return (
        _unpivot_period_totals(active_users, metrics)
        .withColumn("pct_cart_start", percent("cart_users", "wau"))
        .withColumn("pct_cart_to_pay", percent("paid_carts", "cart_users"))
        .drop("paid_carts")
    )


def gaming_signals(
    events: DataFrame,
    flat_pct: float = 2,
    days: int = 7,
    as_of: datetime | None = None,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Return one row of week-over-week changes, flagging team metrics that move without WPAU gains.

    A change within plus or minus ``flat_pct`` percent counts as flat. A null change sets no flag.
    """
    measures = {
        "bought": bool_or(has_event_name(purchase)),
        "dates": count_distinct_dates(col("event_date"), days),
    }
    metrics = {"wau": lit(1), "wpau": col("bought"), "dates": col("dates")}
    periods = _sum_by_period(
        _aggregate_by_user_period(events, days, as_of, measures), metrics
    )

    def period_metrics(period: Column) -> dict[str, Column]:
        return {
            "wau": period["wau"],
            "wpau": period["wpau"],
            "conversion": safe_divide(period["wpau"], period["wau"]),
            "active_days": safe_divide(period["dates"], period["wau"]),
        }

    current, previous = (period_metrics(col(period)) for period in PERIODS)
    changes = {
        name: percent(current[name] - previous[name], previous[name])
        for name in current
    }
    increased = {
        name: round_for_comparison(change) > flat_pct
        for name, change in changes.items()
    }
    decreased = {
        name: round_for_comparison(change) < -flat_pct
        for name, change in changes.items()
    }
    wpau_flat = ~increased["wpau"] & ~decreased["wpau"]
    flags = {
        "low_intent_traffic": increased["wau"] & decreased["conversion"] & wpau_flat,
        "forced_conversion": decreased["wau"] & wpau_flat,
        "notification_spam": increased["active_days"] & ~increased["wpau"],
    }
    return periods.select(
        *(change.alias(f"{name}_change_pct") for name, change in changes.items()),
        *(flag.eqNullSafe(True).alias(name) for name, flag in flags.items()),
    )
