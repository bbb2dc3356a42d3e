"""Predict which recently active users will have no events in the next period."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expm1,
    lit,
    log1p,
    when,
)

from eventlens.functions.dates import count_distinct_dates, moment, seconds_between
from eventlens.models.segments import kmeans_segments
from eventlens.operators.engagement import engagement_features
from eventlens.operators.events import (
    get_latest_event_time,
    filter_since,
    get_valid_events,
)
from eventlens.session import materialize, run_concurrently

FEATURE_COLUMNS = (
    "log_dates",
    "log_closing_dates",
    "log_earlier_dates",
    "log_events",
    "log_days_present",
    "idle_days",
    "idle_days_by_habit",
    "is_listed",
)
_CHANNEL_HASH_BUCKETS = 64


def build_churn_examples(
    events: DataFrame, users: DataFrame, cutoff: datetime, days: int
) -> DataFrame:
    """Build one example per user and ``period`` of ``days`` in which they were active.

    Period 0 ends at ``cutoff``, and period -1 precedes it. A row's :data:`FEATURE_COLUMNS` use only
    events up to the end of its period; ``churned`` is true if the next period has no events.
    """
    period_length = timedelta(days=days)
    event_date = col("event_date")
    period_ends = {period: cutoff + period * period_length for period in (-2, -1, 0, 1)}

    def select_by_period(values: list[Column]) -> Column:
        conditions = (col("event_time") <= moment(end) for end in period_ends.values())
        return coalesce(*map(when, conditions, values))

    def days_before_end(time: Column) -> Column:
        return seconds_between(time, col("period_end")).cast("double") / 86_400

    last_quarter_start = select_by_period(
        [moment(end - period_length / 4) for end in period_ends.values()]
    )
    last_quarter_date = when(col("event_time") > last_quarter_start, event_date)
    period_features = (
        filter_since(
            get_valid_events(events, period_ends[1]),
            moment(period_ends[-2] - period_length + timedelta.resolution),
        )
        .withColumn("period", select_by_period([lit(period) for period in period_ends]))
        .withColumn(
            "period_end",
            select_by_period([moment(end) for end in period_ends.values()]),
        )
        .groupBy("user_id", "period", "period_end")
        .agg(
            log1p(count_distinct_dates(event_date, days + 1)).alias("log_dates"),
            log1p(count_distinct_dates(last_quarter_date, days + 1)).alias(
                "log_closing_dates"
            ),
            log1p(count("*")).alias("log_events"),
            log1p(days_before_end(F.min("event_time"))).alias("log_days_present"),
            days_before_end(F.max("event_time")).alias("idle_days"),
        )
    )

    user_window = Window.partitionBy("user_id").orderBy("period")
    prev_activity, next_activity = (
        F.max("log_dates").over(user_window.rangeBetween(n, n)) for n in (-1, 1)
    )
    return (
        period_features.withColumns(
            {"log_earlier_dates": prev_activity, "churned": next_activity.isNull()}
        )
        .filter(col("period").isin(-1, 0))
        .withColumn("idle_days_by_habit", col("idle_days") * col("log_dates"))
        .join(
            users.select("user_id", "channel", lit(1.0).alias("is_listed")),
            "user_id",
            "left",
        )
        .fillna({"is_listed": 0.0, "log_earlier_dates": 0.0})
    )


def score_churn(
    events: DataFrame, users: DataFrame, cutoff: datetime, days: int = 28
) -> DataFrame:
    """Predict each active user's ``churn_probability`` from the data available at ``cutoff``.

    A logistic regression is trained on the previous period, whose labels are known by the cutoff.
    """
    examples = materialize(build_churn_examples(events, users, cutoff, days))
    train, current = (examples.filter(col("period") == period) for period in (-1, 0))
    n_train, n_churned = train.agg(count("*"), count_if("churned")).first()
    if 0 < n_churned < n_train:
        stages = [
            FeatureHasher(
                inputCols=["channel"],
                outputCol="channels",
                numFeatures=_CHANNEL_HASH_BUCKETS,
            ),
            VectorAssembler(
                inputCols=[*FEATURE_COLUMNS, "channels"], outputCol="features"
            ),
            LogisticRegression(regParam=5 / n_train),
        ]
        labelled = train.withColumn("label", col("churned").cast("double"))
        current = Pipeline(stages=stages).fit(labelled).transform(current)
        probability = vector_to_array("probability")[1]
    else:
        # Training needs both classes. Fall back to the smoothed past odds divided by active days.
        odds = (n_churned + 1) / (n_train - n_churned + 1) / expm1("log_dates")
        probability = odds / (1 + odds)
    return current.select("user_id", probability.alias("churn_probability"), "churned")


def churn_prediction(events: DataFrame, users: DataFrame, days: int = 28) -> DataFrame:
    """Backtest :func:`score_churn` with a cutoff one period before the latest event.

    The result includes each user's engagement cluster at the cutoff and their actual churn label.
    """
    cutoff = (get_latest_event_time(events) or datetime.max) - timedelta(days=days)
    scores, (segments, _) = run_concurrently(
        events.sparkSession,
        lambda: score_churn(events, users, cutoff, days),
        lambda: kmeans_segments(
            engagement_features(get_valid_events(events, cutoff), days)
        ),
    )
    clustered = scores.join(segments.select("user_id", "cluster"), "user_id", "left")
    return clustered.select("user_id", "cluster", "churn_probability", "churned")


def churn_by_cluster(predictions: DataFrame) -> DataFrame:
    """Return predicted and actual churn per engagement cluster, highest predicted churn first."""
    return (
        predictions.groupBy("cluster")
        .agg(
            count("*").alias("n_users"),
            avg("churn_probability").alias("predicted_churn"),
            avg(col("churned").cast("double")).alias("actual_churn"),
        )
        .orderBy(desc("predicted_churn"))
    )
