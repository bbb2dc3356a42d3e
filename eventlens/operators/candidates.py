"""Daily north star metric candidates, including WPAU, and diagnostics for comparing them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    datediff,
    explode,
    inline,
    lit,
    stddev_pop,
    unix_date,
    weekday,
    when,
)

from eventlens.functions.columns import named_struct, explode_structs, has_variance
from eventlens.functions.ratios import cents_to_dollars, safe_divide
from eventlens.operators.events import PURCHASE
from eventlens.operators.north_star import user_days
from eventlens.operators.rolling import on_report_date, rolling_distinct_count

CANDIDATES = ("dau", "active_buyers", "revenue", "aov", "wpau")


def daily_kpis(events: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Return active users, revenue, average order value and buyers per date."""
    revenue = cents_to_dollars(F.sum("revenue_cents"))
    return (
        user_days(events, purchase)
        .groupBy(col("event_date").alias("report_date"))
        .agg(
            count("*").alias("dau"),
            revenue.alias("revenue_dollars"),
            safe_divide(revenue, F.sum("purchases")).alias("aov_dollars"),
            count_if(col("purchases") > 0).alias("active_buyers"),
        )
        .orderBy("report_date")
    )


def _build_candidate_series(events: DataFrame, purchase: str) -> DataFrame:
    """Return one row per date and one column per candidate, from a single scan of the events."""
    has_purchase = col("purchases") > 0
    revenue = cents_to_dollars(F.sum(on_report_date(col("revenue_cents"))))
    daily_aggregates = {
        "dau": count(on_report_date(lit(1))),
        "active_buyers": count_if(on_report_date(has_purchase)),
        "revenue": revenue,
        "aov": safe_divide(revenue, F.sum(on_report_date(col("purchases")))),
    }
    return rolling_distinct_count(
        user_days(events, purchase),
        {"wpau": has_purchase},
        7,
        aggregates=daily_aggregates,
    )


def _unpivot_candidates() -> Column:
    return explode_structs(
        *(
            named_struct(metric=lit(name), value=col(name).cast("double"))
            for name in CANDIDATES
        )
    )


def north_star_revenue_correlation(
    events: DataFrame, max_lag: int = 14, purchase: str = PURCHASE
) -> DataFrame:
    """Return the Pearson correlation of each candidate with revenue 0 to ``max_lag`` days later.

    Every candidate and lag has a row. The correlation is null unless both series vary.
    """
    lookahead_window = Window.orderBy(unix_date("report_date")).rangeBetween(0, max_lag)
    future_revenue = named_struct(
        later_date=col("report_date"), later_revenue=col("revenue")
    )
    lag_days = datediff("later_date", "report_date").alias("lag_days")
    lagged_pairs = (
        _build_candidate_series(events, purchase)
        .withColumn("ahead", collect_list(future_revenue).over(lookahead_window))
        .select("*", inline("ahead"))
        .select(_unpivot_candidates(), lag_days, "later_revenue")
        .filter(col("value").isNotNull())
    )
    metric_lag_grid = events.sparkSession.range(0, max_lag + 1, numPartitions=1).select(
        explode(lit(list(CANDIDATES))).alias("metric"),
        col("id").cast("int").alias("lag_days"),
    )
    stddev_product = stddev_pop("value") * stddev_pop("later_revenue")
    correlation = safe_divide(covar_pop("value", "later_revenue"), stddev_product)
    return (
        lagged_pairs.unionByName(metric_lag_grid, allowMissingColumns=True)
        .groupBy("metric", "lag_days")
        .agg(
            count("value").alias("n_pairs"),
            when(
                has_variance("value") & has_variance("later_revenue"), correlation
            ).alias("correlation"),
        )
    )


def weekday_seasonality(events: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Return each candidate's mean per weekday (1 is Monday) and its ratio to the overall mean."""
    metric_window = Window.partitionBy("metric")
    overall_mean = F.sum("sum_value").over(metric_window) / F.sum("n_dates").over(
        metric_window
    )
    return (
        _build_candidate_series(events, purchase)
        .select(_unpivot_candidates(), (weekday("report_date") + 1).alias("weekday"))
        .filter(col("value").isNotNull())
        .groupBy("metric", "weekday")
        .agg(count("*").alias("n_dates"), F.sum("value").alias("sum_value"))
        .withColumn("mean_value", safe_divide("sum_value", "n_dates"))
        .withColumn("seasonal_index", safe_divide("mean_value", overall_mean))
        .drop("sum_value")
    )
