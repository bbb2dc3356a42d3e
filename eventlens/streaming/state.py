"""Watermarking and deduplication helpers for stateful streaming queries."""

from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    timestamp_seconds,
    unix_micros,
    when,
)

from eventlens.functions.columns import named_struct
from eventlens.functions.dates import moment, seconds_between

# Streams are read in arrival order; state is retained this much longer to tolerate reordering.
OUT_OF_ORDER_TOLERANCE = timedelta(days=1)


def with_watermark(
    stream: DataFrame, col_name: str, time_col: Column, delay: timedelta
) -> DataFrame:
    """Add a watermark column ``col_name`` derived from the wall-clock timestamp ``time_col``.

    Watermarks require instants after the Unix epoch. Counting seconds from just before year 1 maps
    every timestamp to such an instant, in any time zone. If a query has several watermarks, the
    minimum determines state eviction.
    """
    shifted_time = timestamp_seconds(
        seconds_between(moment(datetime.min), time_col) + 1
    )
    delay_seconds = (delay + OUT_OF_ORDER_TOLERANCE) // timedelta(seconds=1)
    return stream.withColumn(col_name, shifted_time).withWatermark(
        col_name, f"{delay_seconds} seconds"
    )


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add ``batch_time``, the micro-batch's original start time, which is stable across retries."""
    return stream.withColumn("batch_time", unix_micros(current_timestamp()))


def earliest_in_batch(time_col: Column) -> Column:
    """Return a streaming aggregate for the minimum ``time_col`` in a group's latest micro-batch.

    Requires the ``batch_time`` column added by :func:`with_batch_time`.
    """
    return F.min(
        when(time_col.isNotNull(), named_struct(age=-col("batch_time"), time=time_col))
    )["time"]


def deduplicate_within_partitions(stream: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch within a partition, ahead of a streaming ``dropDuplicates``.

    That operator has no map-side aggregation, so every row of a hot key would otherwise be
    shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)
