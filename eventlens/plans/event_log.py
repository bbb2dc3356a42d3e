"""A deduplicated event log, loaded incrementally in batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, least, to_date

from eventlens.functions.columns import alias_columns
from eventlens.operators.events import purchase_cents, get_valid_events
from eventlens.operators.sieve import bloom_prefilter
from eventlens.session import materialize
from eventlens.sources.dated import DatedTable, collect_partition_dates
from eventlens.sources.schemas import (
    DATE,
    RAW_EVENTS_SCHEMA,
    EVENTS_SCHEMA,
    build_schema,
)
from eventlens.sources.stored import StoredTable

# Events have no ID, so rows that match on these columns (null-safe) are treated as duplicates.
_DEDUP_KEYS = [*EVENTS_SCHEMA.names, "event_date"]


class EventLog:
    """Events partitioned by date, each with its earliest ``received_at``.

    Stored files are never rewritten. If an out-of-order batch has an earlier ``received_at`` for
    a stored event, the correction is upserted into the small ``earlier_receipts`` table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = build_schema(RAW_EVENTS_SCHEMA, event_date=DATE)
        self.events = DatedTable(spark, f"{folder}/events", schema, "event_date")
        self.earlier_receipts = StoredTable(
            spark, f"{folder}/earlier_receipts", schema, _DEDUP_KEYS
        )

    def read(self, dates: set[str] | None = None) -> DataFrame:
        """Read the full log, or only the given date partitions."""
        events = self.events.read(dates)
        if not self.earlier_receipts.versions():
            return events
        corrections = self.earlier_receipts.read()
        join_condition = [
            events[name].eqNullSafe(corrections[name]) for name in _DEDUP_KEYS
        ]
        columns = {name: events[name] for name in events.columns}
        columns["received_at"] = least(
            events["received_at"], corrections["received_at"]
        )
        return events.join(corrections, join_condition, "left").select(
            *alias_columns(columns)
        )

    def merge(self, batch: DataFrame) -> None:
        """Append a batch's new events. Idempotent: merging the same batch again writes nothing."""
        self.absorb(self.compare(batch))

    def compare(self, batch: DataFrame) -> DataFrame:
        """Deduplicate a batch and match it against the stored log.

        ``copies`` counts an event's occurrences in the batch, and ``stored_at`` is null for new
        events. Only the date partitions in the batch are read, and a Bloom filter limits the
        shuffle to stored rows that may match.
        """
        incoming = get_valid_events(batch)
        affected_partitions = self.read(collect_partition_dates(incoming, "event_date"))
        existing = bloom_prefilter(
            affected_partitions, incoming, ["user_id", "event_time"]
        )
        existing = existing.withColumnRenamed("received_at", "stored_at")
        return materialize(
            incoming.unionByName(existing, allowMissingColumns=True)
            .groupBy(*_DEDUP_KEYS)
            .agg(
                F.min("received_at").alias("received_at"),
                count("received_at").alias("copies"),
                F.min("stored_at").alias("stored_at"),
            )
            .filter(col("copies") > 0)
        )

    def absorb(self, comparison: DataFrame) -> None:
        """Write the new events and ``received_at`` corrections found by :meth:`compare`."""
        is_new = col("stored_at").isNull()
        is_earlier = col("received_at") < col("stored_at")
        new_count, earlier_count = comparison.agg(
            count_if(is_new), count_if(is_earlier)
        ).first()
        if new_count:
            self.events.append(comparison.filter(is_new))
        if earlier_count:
            self.earlier_receipts.upsert(comparison.filter(is_earlier))


def summarize_event_log(log: DataFrame) -> DataFrame:
    """Aggregate events, users, late events (first received on a later date) and revenue by date."""
    return log.groupBy("event_date").agg(
        count("*").alias("n_events"),
        count_distinct("user_id").alias("n_users"),
        count_if(to_date("received_at") > col("event_date")).alias("n_late"),
        F.sum(purchase_cents()).alias("revenue_cents"),
    )
