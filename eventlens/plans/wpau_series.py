"""The published WPAU series, updated incrementally as new and late events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, unix_date, when

from eventlens.operators.events import PURCHASE
from eventlens.operators.north_star import buyer_days, compute_wpau_series
from eventlens.session import materialize
from eventlens.sources.dated import DatedTable
from eventlens.sources.files import HadoopFolder
from eventlens.sources.stored import StoredTable

# Number of dates per partition of the buyers table.
_BLOCK_DAYS = 14


class WpauSeries:
    """The ``series`` table, plus the ``buyer_days`` state that avoids rescanning the event log."""

    def __init__(
        self, spark: SparkSession, folder: str, days: int = 7, purchase: str = PURCHASE
    ):
        self.days = days
        self.purchase = purchase
        self.spark = spark
        self._restarts = HadoopFolder(spark, f"{folder}/buyer_days")
        self.series = StoredTable(
            spark, f"{folder}/series", "report_date date, wpau bigint", ["report_date"]
        )

    @property
    def buyers(self) -> DatedTable:
        """The table of buyers per date, in the folder created by the latest :meth:`start_from`."""
        path = (
            f"{self._restarts.path}/{max(map(int, self._restarts.names()), default=0)}"
        )
        return DatedTable(
            self.spark, path, "user_id bigint, event_date date, block int", "block"
        )

    def start_from(self, events: DataFrame) -> None:
        """Rebuild the series from ``events``, overwriting any existing series."""
        generation = 1 + max(map(int, self._restarts.names()), default=0)
        HadoopFolder(self.spark, f"{self._restarts.path}/{generation}").create()
        self.buyers.append(_with_date_block(buyer_days(events, self.purchase)))
        self.series.replace(compute_wpau_series(self.buyers.read(), self.days))

    def update(self, events: DataFrame) -> None:
        """Ingest a batch of events, and upsert the dates that are new or whose value changed.

        Only the affected windows are recomputed. Idempotent: repeating an update writes nothing.
        """
        incoming = materialize(buyer_days(events, self.purchase))
        epoch_day = unix_date("event_date")
        offsets = range(self.days)
        affected_days = {
            day + offset
            for (day,) in incoming.select(epoch_day).distinct().collect()
            for offset in offsets
        }
        lookback_days = {day - offset for day in affected_days for offset in offsets}
        existing = self.buyers.read({str(day // _BLOCK_DAYS) for day in lookback_days})
        existing = existing.filter(epoch_day.isin(lookback_days)).drop("block")

        new_buyer_days = materialize(incoming.subtract(existing))
        recomputed = compute_wpau_series(existing.union(new_buyer_days), self.days)
        recomputed = recomputed.filter(unix_date("report_date").isin(affected_days))
        changed = materialize(recomputed.subtract(self.series.read()))
        if not new_buyer_days.isEmpty():
            self.buyers.append(_with_date_block(new_buyer_days))
        if not changed.isEmpty():
            self.series.upsert(changed)


def _with_date_block(buyers: DataFrame) -> DataFrame:
    return buyers.withColumn("block", floor(unix_date("event_date") / _BLOCK_DAYS))


def diff_series(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two versions of the series, marking dates ``inserted``, ``updated`` or ``unchanged``."""
    wpau_before = col("wpau_before")
    outcome = (
        when(wpau_before.isNull(), "inserted")
        .when(wpau_before != col("wpau"), "updated")
        .otherwise("unchanged")
    )
    joined = after.join(
        before.withColumnRenamed("wpau", "wpau_before"), "report_date", "left"
    )
    return joined.select("report_date", wpau_before, "wpau", outcome.alias("outcome"))
