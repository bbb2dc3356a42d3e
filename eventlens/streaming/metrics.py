"""Streaming metrics: WPAU (the north star metric), daily KPIs, retention and purchaser totals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, to_date, when

from eventlens.functions.columns import explode_range, total
from eventlens.functions.ratios import cents_to_dollars, safe_divide
from eventlens.operators import retention, rfm
from eventlens.operators.events import (
    PURCHASE,
    has_event_name,
    purchase_cents,
    get_valid_events,
)
from eventlens.operators.sieve import bloom_prefilter
from eventlens.plans.wpau_series import WpauSeries
from eventlens.session import materialize, once
from eventlens.sources.dated import collect_partition_dates
from eventlens.streaming.job import CHANGELOG_CHECKPOINTING_KEY, StreamJob
from eventlens.streaming.state import (
    earliest_in_batch,
    deduplicate_within_partitions,
    with_batch_time,
    with_watermark,
)


class WpauDaily(StreamJob):
    """Update the daily WPAU series with each micro-batch.

    Arbitrarily late events are counted, so streaming state could never be evicted. Historical
    buyers are stored in a table instead, and each batch reads only the dates it needs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days: int = 7, purchase: str = PURCHASE
    ):
        super().__init__(spark, folder)
        self.published = WpauSeries(spark, folder, days, purchase)

    def transform(self, events: DataFrame) -> DataFrame:
        return events.select("user_id", "event_name", "event_time")

    def store(self, batch: DataFrame, label: str) -> None:
        self.published.update(batch)

    def result(self) -> DataFrame:
        return self.published.series.read().orderBy("report_date")


class DailyKpis(StreamJob):
    """Compute daily active users, buyers and revenue.

    A date is finalized ``grace_days`` days after it ends. Later events only increment its
    ``late_events``, so deduplication state is needed only for dates that are still open.
    The job fails if input arrives more than a day out of order.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grace_days: int = 3,
        purchase: str = PURCHASE,
    ):
        super().__init__(spark, folder)
        self.grace_days = grace_days
        self.purchase = purchase
        self.figures = self._table(
            "daily_kpis",
            "report_date date, dau bigint, active_buyers bigint, revenue_dollars double, "
            "aov_dollars double, late_events bigint",
            ["report_date"],
        )

    def transform(self, events: DataFrame) -> DataFrame:
        valid_events = get_valid_events(events).withColumnRenamed(
            "event_date", "report_date"
        )
        is_late = datediff(to_date("received_at"), "report_date") > self.grace_days
        is_order = has_event_name(self.purchase) & ~is_late
        watermark_delay = timedelta(days=self.grace_days + 1)

        # Every event emits an active-user row (role 0); a purchase also emits a buyer row (role 1).
        role = explode_range(0, is_order.cast("int")).alias("role")
        roles = deduplicate_within_partitions(
            valid_events.filter(~is_late).select("report_date", "user_id", role)
        )
        day_start = col("report_date").cast("timestamp_ntz")
        distinct_roles = (
            with_watermark(roles, "clock", day_start, watermark_delay)
            .dropDuplicates()
            .drop("clock")
        )

        # A second watermark on arrival time prevents client clock skew from evicting state early.
        amounts = with_watermark(
            valid_events, "clock", col("received_at"), watermark_delay
        ).select(
            "report_date",
            "received_at",
            is_late.alias("is_late"),
            when(is_order, purchase_cents(self.purchase)).alias("order_cents"),
        )
        revenue = cents_to_dollars(total("order_cents"))
        return (
            distinct_roles.unionByName(
                with_batch_time(amounts), allowMissingColumns=True
            )
            .groupBy("report_date")
            .agg(
                count_if(col("role") == 0).alias("dau"),
                count_if(col("role") == 1).alias("active_buyers"),
                revenue.alias("revenue_dollars"),
                safe_divide(revenue, count("order_cents")).alias("aov_dollars"),
                count_if("is_late").alias("late_events"),
                earliest_in_batch(col("received_at")).alias("earliest"),
                F.max("received_at").alias("latest"),
            )
        )

    def store(self, batch: DataFrame, label: str) -> None:
        # With only one row per date, coalesce to avoid a shuffle and a file per state partition.
        batch = materialize(batch).coalesce(1)
        arrival_range = batch.agg(F.min("earliest"), F.max("latest")).first()
        self._require_order({"events": arrival_range}, label)
        self.figures.upsert(batch)

    def result(self) -> DataFrame:
        return self.figures.read().orderBy("report_date")

    def _own_defaults(self, every: str | None) -> dict[str, str]:
        """Snapshot state in ``availableNow`` runs so the next run has no changelog to replay."""
        return {} if every else {CHANGELOG_CHECKPOINTING_KEY: "false"}


class RetentionWeekly(StreamJob):
    """Maintain the cohort retention matrix for a static user table, counting all late events.

    Each batch appends only the user-weeks missing from ``counted``, so that table holds at most
    ``horizon`` rows per user. Only the partitions for weeks present in the batch are read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, users: DataFrame, horizon: int = 12
    ):
        super().__init__(spark, folder)
        self.users = users
        self.horizon = horizon
        self._sizes = once(lambda: materialize(retention.cohort_sizes(users)))
        self.counted = self._dated(
            "counted", "user_id bigint, active_week date", "active_week"
        )
        self.matrix = self._table(
            "retention",
            "cohort_week date, week_offset int, retention_pct double, active_users bigint, "
            "cohort_size bigint",
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return events.select("user_id", "event_time")

    def store(self, batch: DataFrame, label: str) -> None:
        activity = materialize(retention.weekly_activity(batch))
        stored_user_weeks = self.counted.read(
            collect_partition_dates(activity, "active_week")
        )
        counted = bloom_prefilter(stored_user_weeks, activity, activity.columns)
        uncounted = activity.join(counted, activity.columns, "left_anti")
        candidate_users = bloom_prefilter(self.users, activity, ["user_id"])
        new_user_weeks = materialize(
            retention.member_weeks(uncounted, candidate_users, self.horizon)
        )

        # Write the matrix first: once user-weeks are marked as counted, a retry would skip them.
        if self.matrix.label() != label:
            new_counts = retention.count_active_users(new_user_weeks)
            total_counts = (
                new_counts.union(self.matrix.read().select(*new_counts.columns))
                .groupBy("cohort_week", "week_offset")
                .agg(F.sum("active_users").alias("active_users"))
            )
            self.matrix.replace(
                retention.build_retention_matrix(total_counts, self._sizes()), label
            )
        self.counted.append(new_user_weeks, label)

    def result(self) -> DataFrame:
        return self.matrix.read().orderBy("cohort_week", "week_offset")


class PurchaserTotals(StreamJob):
    """Maintain each purchaser's last purchase time, purchase frequency and total spend.

    Recency changes daily for every purchaser, so it is computed at read time and each batch
    upserts only the purchasers it contains.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, purchase: str = PURCHASE):
        super().__init__(spark, folder)
        self.purchase = purchase
        self.totals = self._table(
            "totals",
            "user_id bigint, last_purchase_at timestamp_ntz, frequency bigint, "
            "monetary_cents bigint",
            ["user_id"],
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return rfm.purchase_totals(events, purchase=self.purchase)

    def store(self, batch: DataFrame, label: str) -> None:
        self.totals.upsert(batch)

    def result(self) -> DataFrame:
        purchasers = rfm.with_recency(self.totals.read())
        return purchasers.select("user_id", "last_purchase_at", *rfm.MEASURES)
