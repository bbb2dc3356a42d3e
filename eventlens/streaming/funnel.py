"""Streaming computation of the first-session funnel."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from eventlens.functions.dates import to_interval, start_of_week
from eventlens.operators.events import get_valid_events
from eventlens.operators.funnel import (
    FIRST_SESSION,
    STEPS,
    FunnelStep,
    has_step_before_entry,
    first_step_times,
    resolve_step_times,
    explode_window_dates,
)
from eventlens.operators.sieve import bloom_prefilter
from eventlens.session import materialize
from eventlens.sources.dated import collect_partition_dates
from eventlens.sources.schemas import DATE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from eventlens.streaming.job import StreamJob, parse_batch_number
from eventlens.streaming.state import earliest_in_batch, with_batch_time

_STEP_EVENTS_SCHEMA = build_schema(
    user_id=LONG, event_name=STRING, event_time=TIMESTAMP_NTZ, event_date=DATE
)


class FunnelStages(StreamJob):
    """Track each user's funnel step times, handling arbitrarily late and out-of-order events.

    Spark's state store holds the first timestamp per user and step, which resolves most users.
    Users with a step before their first view are looked up in the ``early_steps`` partitions that
    cover their funnel window. A late view can only move the window earlier, so that table does not
    need steps after the window ends. A row is appended to ``changes`` whenever an event may have
    changed a user's stages.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        steps: Sequence[FunnelStep] = STEPS,
        window: timedelta = FIRST_SESSION,
    ):
        super().__init__(spark, folder)
        self.steps = steps
        self.window = window
        self._times = [step.time for step in steps]
        stages_schema = build_schema(
            user_id=LONG, **dict.fromkeys(self._times, TIMESTAMP_NTZ)
        )
        self.changes = self._dated(
            "stages", build_schema(stages_schema, batch=LONG, week=DATE), "week"
        )
        self.early_steps = self._dated(
            "early_steps", build_schema(_STEP_EVENTS_SCHEMA, week=DATE), "week"
        )

    def transform(self, events_df: DataFrame) -> DataFrame:
        event_names = [step.event for step in self.steps]
        steps_df = (
            get_valid_events(events_df)
            .filter(col("event_name").isin(event_names))
            .select(*_STEP_EVENTS_SCHEMA.names)
        )
        earliest_new = earliest_in_batch(col("event_time")).alias("earliest_new")
        first_times_df = (
            with_batch_time(steps_df)
            .groupBy("user_id")
            .agg(*first_step_times(self.steps), earliest_new)
        )
        later_steps_df = steps_df.filter(col("event_name") != event_names[0])
        return first_times_df.unionByName(later_steps_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df)
        user_date_keys = ["user_id", "event_date"]
        window_start = col(self._times[0])
        window_end = window_start + to_interval(self.window)
        first_times_df = batch_df.filter("event_name IS NULL").select(
            "user_id", *self._times, "earliest_new"
        )
        later_steps_df = batch_df.filter("event_name IS NOT NULL").select(
            *_STEP_EVENTS_SCHEMA.names
        )
        candidate_dates_df = (
            later_steps_df.groupBy(*user_date_keys)
            .agg(F.min("event_time").alias("first_at"))
            .join(first_times_df, "user_id")
            .filter(window_start.isNull() | (col("first_at") < window_end))
        )
        candidate_steps_df = bloom_prefilter(
            later_steps_df, candidate_dates_df, user_date_keys
        )
        self.early_steps.append(
            candidate_steps_df.withColumn("week", start_of_week("event_date")), label
        )

        affected_df = first_times_df.filter(col("earliest_new") < window_end).drop(
            "earliest_new"
        )
        lookup_dates_df = explode_window_dates(
            affected_df.filter(has_step_before_entry(self.steps)),
            window_start,
            self.window,
        )
        early_steps_df = self.early_steps.read(
            collect_partition_dates(lookup_dates_df, start_of_week("event_date"))
        )
        stages_df = resolve_step_times(
            affected_df, early_steps_df, self.steps, self.window
        )
        metadata_cols = {
            "batch": lit(parse_batch_number(label)),
            "week": start_of_week(window_start),
        }
        self.changes.append(stages_df.withColumns(metadata_cols), label)

    def result(self) -> DataFrame:
        latest_values = (
            max_by(time_col, "batch").alias(time_col) for time_col in self._times
        )
        return self.changes.read().groupBy("user_id").agg(*latest_values)
