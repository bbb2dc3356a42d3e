"""Streaming assignment of users to clusters using a saved k-means model."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_date

from eventlens.functions.columns import alias_columns
from eventlens.functions.dates import count_distinct_dates, moment
from eventlens.models.kmeans import KMeansModel
from eventlens.operators.engagement import FEATURES
from eventlens.operators.events import (
    PURCHASE,
    VIEW,
    has_event_name,
    get_latest_event_time,
    purchase_cents,
    filter_since,
    filter_trailing_days,
    get_valid_events,
)
from eventlens.session import run_concurrently
from eventlens.sources.schemas import DATE, LONG, TIMESTAMP_NTZ, build_schema
from eventlens.streaming.job import StreamJob

_MEASURES_SCHEMA = build_schema(views_28d=LONG, purchase_count=LONG, revenue_cents=LONG)
_ACTIVITY_SCHEMA = build_schema(
    _MEASURES_SCHEMA, user_id=LONG, event_time=TIMESTAMP_NTZ, event_date=DATE
)


class SegmentScoring(StreamJob):
    """Maintain features and cluster assignments for recent viewers without refitting the model.

    Each batch advances the sliding window for all users, so features are recomputed from the
    daily aggregates in ``user_days``. Only the partial day at the window start is read at event
    level, from ``recent_events``. Only changed or removed users are upserted into ``assignments``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        days: int = 28,
        view: str = VIEW,
        purchase: str = PURCHASE,
    ):
        super().__init__(spark, folder)
        self.model = KMeansModel.load(spark, model_path)
        self.days = days
        self.view = view
        self.purchase = purchase
        self.user_days = self._table("user_days", _ACTIVITY_SCHEMA)
        self.recent_events = self._dated(
            "recent_events", _ACTIVITY_SCHEMA, "event_date"
        )
        self.assignments = self._table(
            "assignments",
            "user_id bigint, views_28d bigint, active_days_28d bigint, purchase_count bigint, "
            "revenue_cents bigint, cluster int, centre array<double>",
            ["user_id"],
        )

    def start_from(self, history: DataFrame) -> None:
        """Backfill from events that predate the stream, unless assignments already exist."""
        if not self.assignments.versions():
            window_events = filter_trailing_days(
                history, self.days, get_latest_event_time(history)
            )
            self.store(self.transform(window_events), "history")

    def transform(self, events: DataFrame) -> DataFrame:
        measures = {
            "views_28d": has_event_name(self.view).cast("long"),
            "purchase_count": has_event_name(self.purchase).cast("long"),
            "revenue_cents": purchase_cents(self.purchase),
        }
        return get_valid_events(events).select(
            *alias_columns(measures), "user_id", "event_time", "event_date"
        )

    def store(self, batch: DataFrame, label: str) -> None:
        sum_exprs = [F.sum(name).alias(name) for name in _MEASURES_SCHEMA.names]
        max_event_time = F.max("event_time").alias("event_time")
        new_user_days = batch.groupBy("user_id", "event_date").agg(
            *sum_exprs, max_event_time
        )
        run_concurrently(
            self.spark,
            lambda: self.user_days.append(new_user_days, label),
            lambda: self.recent_events.append(batch, label),
        )
        user_days = self.user_days.read()
        window_end = user_days.agg(max_event_time).first()[0]
        if window_end is None:
            return

        window_start = window_end - timedelta(days=self.days)
        event_date = col("event_date")
        start_date = to_date(moment(window_start))
        partial_day_events = filter_since(
            self.recent_events.read([str(window_start.date())]), moment(window_start)
        )
        features = (
            user_days.filter(event_date > start_date)
            .unionByName(partial_day_events)
            .groupBy("user_id")
            .agg(
                *sum_exprs,
                count_distinct_dates(event_date, self.days + 1).alias("active_days_28d")
            )
            .filter(col("views_28d") > 0)
        )
        self._write_changes(features, label)
        self.user_days.compact_if_due(keep=event_date >= start_date)

    def _write_changes(self, features: DataFrame, label: str) -> None:
        """Upsert assignments for users whose features changed.

        Removed users are written as tombstones (null features) and dropped at the next compaction.
        """
        stored = self.result().select("user_id", struct(*FEATURES).alias("stored"))
        joined = features.join(stored, "user_id", "full")
        changed = joined.filter(~col("stored").eqNullSafe(struct(*FEATURES)))
        assigned = self.model.assign(changed).withColumn(
            "centre", self.model.centre_of()
        )
        self.assignments.upsert(assigned, label, keep=col("views_28d").isNotNull())

    def result(self) -> DataFrame:
        return self.assignments.read().filter(col("views_28d").isNotNull())
