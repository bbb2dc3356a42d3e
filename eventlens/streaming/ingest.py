"""Streaming ingestion into the event log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, when

from eventlens.functions.dates import start_of_week
from eventlens.operators.events import (
    MAX_DELAY,
    is_late_arriving,
    is_valid_event,
    purchase_cents,
)
from eventlens.plans.event_log import EventLog
from eventlens.session import run_concurrently
from eventlens.sources.schemas import (
    DATE,
    RAW_EVENTS_SCHEMA,
    EVENTS_SCHEMA,
    LONG,
    STRING,
    build_schema,
)
from eventlens.streaming.job import StreamJob


class EventIngest(StreamJob):
    """Deduplicate a stream into an :class:`EventLog`, keeping each event's earliest arrival.

    Rows with no user or event time, or delayed by more than ``max_delay``, go to ``quarantine``.
    Duplicates go to ``repeats`` with their counts. The log itself serves as the deduplication
    state, and ``max_delay`` limits each batch to the log's most recent date partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta = MAX_DELAY
    ):
        super().__init__(spark, folder)
        self.max_delay = max_delay
        self.log = EventLog(spark, folder)
        quarantine_schema = build_schema(RAW_EVENTS_SCHEMA, reason=STRING, week=DATE)
        self.quarantine = self._dated("quarantine", quarantine_schema, "week")
        self.repeats = self._dated(
            "repeats", build_schema(EVENTS_SCHEMA, copies=LONG, week=DATE), "week"
        )

    def transform(self, events_df: DataFrame) -> DataFrame:
        reason = when(~is_valid_event(), "invalid").when(
            is_late_arriving(self.max_delay), "too_late"
        )
        return events_df.withColumns(
            {"reason": reason, "week": start_of_week("received_at")}
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        is_accepted = col("reason").isNull()
        run_concurrently(
            self.spark,
            lambda: self._merge(batch_df.filter(is_accepted), label),
            lambda: self.quarantine.append(batch_df.filter(~is_accepted), label),
        )

    def _merge(self, accepted_df: DataFrame, label: str) -> None:
        compared_df = self.log.compare(accepted_df)
        duplicate_count = col("copies") - col("stored_at").isNull().cast("int")
        duplicate_cols = {
            "copies": duplicate_count,
            "week": start_of_week("received_at"),
        }
        # Write duplicates first: once the log is updated, a retry would see every event as a duplicate.
        self.repeats.append(
            compared_df.filter(duplicate_count > 0).withColumns(duplicate_cols), label
        )
        self.log.absorb(compared_df)

    def result(self) -> DataFrame:
        """Return row counts and purchase revenue by event date and outcome; totals match the input."""

        def select_metrics(
            df: DataFrame, outcome: Column, row_count: Column
        ) -> DataFrame:
            return df.select(
                to_date("event_time").alias("event_date"),
                outcome.alias("outcome"),
                row_count.alias("n_rows"),
                (row_count * purchase_cents()).alias("revenue_cents"),
            )

        return (
            select_metrics(self.log.read(), lit("stored"), lit(1))
            .union(select_metrics(self.repeats.read(), lit("repeat"), col("copies")))
            .union(select_metrics(self.quarantine.read(), col("reason"), lit(1)))
            .groupBy("event_date", "outcome")
            .agg(*(F.sum(name).alias(name) for name in ("n_rows", "revenue_cents")))
        )
