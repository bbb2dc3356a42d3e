"""Exact distinct counts over sliding date windows, without a range join."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    greatest,
    lit,
    when,
)

from eventlens.functions.columns import (
    alias_columns,
    explode_range,
    named_struct,
    explode_structs,
    total,
)


def on_report_date(value: Column) -> Column:
    """Restrict an aggregate's input in :func:`rolling_distinct_count` to the window's last date."""
    return when(col("age") == 0, value)


def rolling_distinct_count(
    daily_activity: DataFrame,
    conditions: Mapping[str, Column],
    days: int,
    key: str = "user_id",
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count distinct keys over the trailing ``days`` days for each date in ``daily_activity``.

    ``daily_activity`` has one row per ``key`` and ``event_date``, which bounds the rows per key by
    the number of dates in the log. ``conditions`` maps each output count to its row predicate.
    ``aggregates`` are computed over all rows of each window.

    A row counts toward a window only if it is its key's first in that window. Rows can therefore
    be exploded to their windows and summed in the same task, with no further deduplication.
    """
    if days < 1:
        raise ValueError("a window needs at least one date")
    preceding_window = Window.partitionBy(key).orderBy("event_date")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    date, age = col("event_date"), col("age")

    def days_since_previous(condition: Column) -> Column:
        previous_date = F.max(when(condition, date)).over(preceding_window)
        return when(condition, coalesce(datediff(date, previous_date), lit(days)))

    counts = {
        name: count_if(col(f"{name}_days_away") + age >= days) for name in conditions
    }
    return (
        daily_activity.withColumns(
            {
                f"{name}_days_away": days_since_previous(conditions[name])
                for name in conditions
            }
        )
        .withColumn("age", explode_range(0, days - 1))
        .groupBy(date_add(date, age).alias("report_date"))
        .agg(
            *alias_columns({**counts, **(aggregates or {})}),
            F.min(age).alias("least_age"),
        )
        .filter(col("least_age") == 0)
        .drop("least_age")
    )


def interval_distinct_count(
    intervals: DataFrame,
    conditions: Mapping[str, Column],
    reported: Column,
    key: str = "user_id",
) -> DataFrame:
    """Count the distinct keys whose intervals ``[first_date, end_date)`` cover each report date.

    Report dates are the ``first_date`` values of rows matching ``reported``. ``conditions`` maps
    each output count to its row predicate. A key's overlapping intervals are trimmed, then each
    adds +1 at its start and -1 at its end to a running sum, so cost is independent of its length.
    """
    preceding_window = Window.partitionBy(key).orderBy("first_date", "end_date")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    first_date = col("first_date")
    end_date = col("end_date")

    def trimmed_start(condition: Column) -> Column:
        start = greatest(
            first_date, F.max(when(condition, end_date)).over(preceding_window)
        )
        return when(condition & (start < end_date), start)

    def make_delta(date: Column, group: str | None, change: int) -> Column:
        return named_struct(
            report_date=date, group=lit(group).cast("string"), change=lit(change)
        )

    deltas = [make_delta(when(reported, first_date), None, 0)]
    for name in conditions:
        start = col(f"{name}_start")
        deltas += [
            make_delta(start, name, 1),
            make_delta(when(start.isNotNull(), end_date), name, -1),
        ]
    net_changes = {
        name: total(when(col("group") == name, col("change"))) for name in conditions
    }
    cumulative_window = Window.orderBy("report_date")
    return (
        intervals.withColumns(
            {f"{name}_start": trimmed_start(conditions[name]) for name in conditions}
        )
        .select(explode_structs(*deltas))
        .filter(col("report_date").isNotNull())
        .groupBy("report_date")
        .agg(
            *alias_columns(net_changes),
            bool_or(col("group").isNull()).alias("reported"),
        )
        .withColumns({name: F.sum(name).over(cumulative_window) for name in conditions})
        .filter("reported")
        .drop("reported")
    )
