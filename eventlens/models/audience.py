"""Select the highest-churn engagement cluster with returning users for a retention experiment."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from eventlens.functions.dates import moment
from eventlens.functions.ratios import safe_divide
from eventlens.models.kmeans import KMeansModel
from eventlens.models.segments import kmeans_segments
from eventlens.operators.engagement import engagement_features
from eventlens.operators.events import (
    get_latest_event_time,
    filter_since,
    get_valid_events,
)
from eventlens.session import materialize
from eventlens.sources.tables import create_literal_df


def churn_target_audience(
    events: DataFrame, users: DataFrame, days: int = 28, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return recent viewers with their cluster's rates and experiment ``arm``, and cluster risks.

    Only registered users in the target cluster are assigned an arm, by a seeded hash of their id.
    The second DataFrame is the output of :func:`compute_cluster_risks`.
    """
    now = get_latest_event_time(events) or datetime.max
    segments, model = kmeans_segments(engagement_features(events, days, now))
    risks = materialize(compute_cluster_risks(events, model, now, days))
    arm = when(xxhash64("user_id", lit(seed)) < 0, "control").otherwise("treatment")
    members = (
        segments.join(broadcast(risks), "cluster")
        .join(users.select("user_id", lit(True).alias("is_listed")), "user_id", "left")
        .withColumn("arm", when(col("is_target") & col("is_listed"), arm))
        .select(
            "user_id", "active_days_28d", "cluster", "churn_rate", "return_rate", "arm"
        )
    )
    return members, risks


def compute_cluster_risks(
    events: DataFrame, model: KMeansModel, now: datetime, days: int
) -> DataFrame:
    """Return each cluster's size and its historical churn and return rates.

    Users are assigned to clusters by their features two periods ago. ``churn_rate`` is the share
    with no events in the next period, and ``return_rate`` is the share of those churners who were
    active again later. The target has the highest churn rate among clusters with any returns.
    """
    cutoff = now - 2 * timedelta(days=days)
    churn_window_end = moment(now - timedelta(days=days))
    past_segments = replace(model, centres=model.means).assign(
        engagement_features(events, days, cutoff)
    )
    later_events = filter_since(
        get_valid_events(events), moment(cutoff + timedelta.resolution)
    )
    next_seen = later_events.groupBy("user_id").agg(
        F.min("event_time").alias("next_seen")
    )
    has_returned = col("next_seen") > churn_window_end
    n_churned = count_if(col("next_seen").isNull() | has_returned)
    rates = (
        past_segments.join(next_seen, "user_id", "left")
        .groupBy("cluster")
        .agg(
            safe_divide(n_churned, count("*")).alias("churn_rate"),
            safe_divide(count_if(has_returned), n_churned).alias("return_rate"),
        )
    )
    size_rows = enumerate(model.sizes.astype(int).tolist())
    sizes = create_literal_df(
        events.sparkSession, size_rows, "cluster int, n_users bigint"
    )
    risk_key = when(col("return_rate") > 0, struct("churn_rate", -col("cluster")))
    target_cluster = max_by("cluster", risk_key).over(Window.partitionBy())
    return sizes.join(rates, "cluster", "left").withColumn(
        "is_target", col("cluster").eqNullSafe(target_cluster)
    )
