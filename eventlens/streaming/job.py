"""Shared logic for starting and resuming streaming jobs and writing their micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlens.session import is_local, session_settings
from eventlens.sources.dated import DatedTable
from eventlens.sources.stored import StoredTable
from eventlens.sources.tables import create_literal_df
from eventlens.streaming.state import OUT_OF_ORDER_TOLERANCE

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# Session config overrides these defaults. RocksDB keeps large state off the executor heap.
_STREAM_DEFAULTS = {
    STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER,
    CHANGELOG_CHECKPOINTING_KEY: "true",
    # Otherwise each partition's state store preallocates megabytes of disk, even if nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_LATEST_ARRIVALS_SCHEMA = "stream string, latest_arrival timestamp_ntz"


class OutOfOrderDelivery(RuntimeError):
    """Raised when input is so far out of order that the state it needs may have been evicted."""


def parse_batch_number(label: str) -> int:
    return int(label.removeprefix("batch"))


def read_inbox_stream(
    spark: SparkSession, inbox_path: str, schema: StructType
) -> DataFrame:
    """Read Parquet files under ``inbox_path`` recursively as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(inbox_path)
    )


def disable_state_row_tracking(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable state row counting, unless the session configures it explicitly.

    Counting costs one lookup per write, which is wasted if progress metrics are not monitored.
    """
    return session_settings(
        spark, {_TRACK_STATE_ROWS_KEY: spark.conf.get(_TRACK_STATE_ROWS_KEY, "false")}
    )


class StreamJob(ABC):
    """Base class for a streaming query whose checkpoint and tables share one directory.

    On restart, Spark replays the uncommitted micro-batch. :meth:`store` must therefore be
    idempotent: it either upserts absolute values or appends under the batch label.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    @abstractmethod
    def store(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from its tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        ``every`` is the trigger interval. By default, process all available input and then stop.
        """
        defaults = _STREAM_DEFAULTS | self._own_defaults(every)
        if is_local(self.spark):
            # State partitions are never coalesced, and the default 200 is too many for local mode.
            num_cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(num_cores)
        settings = {
            name: self.spark.conf.get(name, value) for name, value in defaults.items()
        }
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with session_settings(self.spark, settings):
            return (
                self.transform(*streams)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(
                    lambda batch, batch_id: self.store(batch, f"batch{batch_id}")
                )
                .trigger(**trigger)
                .start()
            )

    def _own_defaults(self, every: str | None) -> dict[str, str]:
        """Return job-specific config defaults for the trigger. Session config overrides them."""
        return {}

    def _table(
        self, name: str, schema: StructType | str, keys: Sequence[str] = ()
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def _dated(self, name: str, schema: StructType | str, date_col: str) -> DatedTable:
        return DatedTable(self.spark, f"{self.folder}/{name}", schema, date_col)

    def _require_order(
        self, arrival_ranges: Mapping[str, Sequence[datetime | None]], label: str
    ) -> None:
        """Raise if the batch is too far out of order; otherwise record the latest arrival times.

        Call this before writing the batch, since stateful operators may have dropped late rows.
        ``arrival_ranges`` maps each stream to its earliest and latest arrival time in this batch.
        """
        table = self._table("arrival_clocks", _LATEST_ARRIVALS_SCHEMA)
        if table.label() == label:
            return
        high_water_marks = dict(table.read().collect())
        for stream_name, (earliest, latest) in arrival_ranges.items():
            if earliest is None:
                continue
            high_water_mark = high_water_marks.get(stream_name, earliest)
            if high_water_mark - earliest > OUT_OF_ORDER_TOLERANCE:
                raise OutOfOrderDelivery(
                    f"{stream_name} of {earliest} came after those of {high_water_mark}; "
                    "replay the deliveries in order into a new job folder"
                )
            high_water_marks[stream_name] = max(high_water_mark, latest)
        table.replace(
            create_literal_df(
                self.spark, high_water_marks.items(), _LATEST_ARRIVALS_SCHEMA
            ),
            label,
        )
