"""Refund rates computed from a stream-stream join of payments and refunds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    struct,
    to_date,
    when,
)

from eventlens.functions.columns import total
from eventlens.functions.dates import to_interval, start_of_week
from eventlens.functions.ratios import percent
from eventlens.operators.guardrails import REFUND_LIMIT_PCT, filter_settled_payments
from eventlens.session import materialize, session_settings
from eventlens.sources.dated import collect_partition_dates
from eventlens.streaming.job import (
    ROCKSDB_PROVIDER,
    STATE_STORE_PROVIDER_KEY,
    StreamJob,
)
from eventlens.streaming.state import deduplicate_within_partitions, with_watermark

REFUND_WINDOW = timedelta(days=14)

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


class RefundMatching(StreamJob):
    """Compute the refund rate per payment date and flag rates at or above ``limit_pct``.

    Only refunds issued within ``refund_window`` of the payment are counted.

    Each stream must arrive in event-time order. Either may run ahead of the other: rows are
    buffered in the join state until the slower stream's watermark passes them. The job fails if
    input arrives more than a day out of order within its own stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        refund_window: timedelta = REFUND_WINDOW,
        limit_pct: float = REFUND_LIMIT_PCT,
    ):
        super().__init__(spark, folder)
        self.within = refund_window
        self.limit_pct = limit_pct
        self.ledger = self._dated(
            "ledger",
            "paid_date date, refunded_id bigint, payments bigint, refunded_cents bigint, week date",
            "week",
        )
        self.rates = self._table(
            "daily_rates",
            "paid_date date, n_payments bigint, n_refunded bigint, refunded_cents bigint, "
            "refund_pct double, alert boolean",
            ["paid_date"],
        )

    def transform(self, payments: DataFrame, refunds: DataFrame) -> DataFrame:
        paid_at = col("paid_at")
        refunded_at = col("refunded_at")
        settled_payments = filter_settled_payments(payments).select(
            "payment_id", paid_at
        )
        refund_events = refunds.select(
            "refund_id",
            col("payment_id").alias("refunded_id"),
            col("amount_cents").alias("refunded_cents"),
            refunded_at,
        )
        event_times = settled_payments.select(paid_at).unionByName(
            refund_events.select(refunded_at), True
        )
        refund_events = with_watermark(
            deduplicate_within_partitions(refund_events),
            "refund_clock",
            refunded_at,
            timedelta(),
        )

        # The padded range condition on the watermark columns lets Spark evict join state; the
        # condition on refunded_at enforces the exact refund window.
        paid_clock = col("paid_clock")
        padded_window = to_interval(self.within + timedelta(days=1))
        matches = with_watermark(
            settled_payments, "paid_clock", paid_at, timedelta()
        ).join(
            refund_events.dropDuplicates(["refund_id", "refund_clock"]),
            (col("payment_id") == col("refunded_id"))
            & col("refund_clock").between(paid_clock, paid_clock + padded_window)
            & refunded_at.between(paid_at, paid_at + to_interval(self.within)),
        )
        matched_refunds = matches.select(paid_at, "refunded_id", "refunded_cents")
        return event_times.unionByName(matched_refunds, allowMissingColumns=True)

    def store(self, batch: DataFrame, label: str) -> None:
        # Spark disables AQE for stateful streams. Restore it for the stateless steps after the
        # join; without it, each state partition would write its own file for every week.
        with session_settings(
            batch.sparkSession,
            {_AQE_ENABLED_KEY: self.spark.conf.get(_AQE_ENABLED_KEY)},
        ):
            self._book(batch, label)

    def _book(self, batch: DataFrame, label: str) -> None:
        arrival_time = when(
            col("refunded_id").isNull(), coalesce("paid_at", "refunded_at")
        )
        ledger_entries = materialize(
            batch.groupBy(to_date("paid_at").alias("paid_date"), "refunded_id").agg(
                count_if(col("refunded_id").isNull()).alias("payments"),
                total("refunded_cents").alias("refunded_cents"),
                F.min(arrival_time).alias("earliest"),
                F.max(arrival_time).alias("latest"),
            )
        )
        stream_name = when(col("paid_date").isNull(), "refunds").otherwise("payments")
        arrival_ranges = ledger_entries.groupBy(stream_name).agg(
            struct(F.min("earliest"), F.max("latest"))
        )
        self._require_order(dict(arrival_ranges.collect()), label)

        ledger_entries = ledger_entries.dropna(subset="paid_date").withColumn(
            "week", start_of_week("paid_date")
        )
        if not (weeks := collect_partition_dates(ledger_entries, "week")):
            return
        self.ledger.append(ledger_entries, label)
        self.rates.upsert(
            self.ledger.read(weeks)
            .groupBy("paid_date")
            .agg(
                F.sum("payments").alias("n_payments"),
                count_distinct("refunded_id").alias("n_refunded"),
                F.sum("refunded_cents").alias("refunded_cents"),
            )
            .withColumn("refund_pct", percent("n_refunded", "n_payments"))
            .withColumn("alert", col("refund_pct") >= self.limit_pct)
        )

    def result(self) -> DataFrame:
        return self.rates.read().orderBy("paid_date")

    def _own_defaults(self, every: str | None) -> dict[str, str]:
        """Use join state format version 3 on RocksDB. This only affects new checkpoints.

        It opens and commits one state store per partition instead of four.
        """
        if (
            self.spark.conf.get(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
            != ROCKSDB_PROVIDER
        ):
            return {}
        return {"spark.sql.streaming.join.stateFormatVersion": "3"}
