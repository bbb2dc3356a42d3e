"""Split a table into consecutive batches to backfill an incremental job from historical data."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, when, year

from eventlens.functions.dates import moment
from eventlens.sources.schemas import LONG, build_schema
from eventlens.sources.stored import StoredTable


class StagedBatches(StoredTable):
    """A staging copy of ``table`` partitioned by ``batch``, so each batch scans only its files."""

    def __init__(self, table: DataFrame, path: str):
        schema = build_schema(table.schema, batch=LONG)
        super().__init__(table.sparkSession, path, schema, partition_by=["batch"])

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Skip the shuffle, as there are few batches. Use small row groups for read parallelism."""
        return df.write.option("parquet.block.size", 4 * 2**20)


def assign_batch_number(table: DataFrame, order_col: str, num_batches: int) -> Column:
    """Return a zero-based batch number by approximate ``order_col`` quantile; ties share a batch."""
    quantiles = [batch / num_batches for batch in range(1, num_batches)]
    bounds = (
        table.agg(percentile_approx(order_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    data_type = table.schema[order_col].dataType
    exceeds_bounds = (
        col(order_col) > lit(str(bound)).cast(data_type) for bound in bounds or ()
    )
    return sum(
        (when(condition, 1).otherwise(0) for condition in exceeds_bounds), lit(0)
    )


def split_into_equal_batches(
    table: DataFrame, order_col: str, num_batches: int
) -> list[DataFrame]:
    batch_number = assign_batch_number(table, order_col, num_batches)
    return [table.filter(batch_number == batch) for batch in range(num_batches)]


def stage_monthly_batches(
    table: DataFrame, time_col: str, path: str
) -> list[DataFrame]:
    """Stage one batch per calendar month of the non-null ``time_col`` at ``path``, oldest first."""
    staging = StagedBatches(table, path)
    staging.replace(table.withColumn("batch", year(time_col) * 100 + F.month(time_col)))
    return [
        staging.read([month]).drop("batch")
        for month in sorted(staging.partitions(), key=int)
    ]


def split_off_latest(
    table: DataFrame, time_col: str, span: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Split into rows at least ``span`` before the max of the non-null ``time_col``, and the rest."""
    max_time = table.agg(F.max(time_col)).first()[0] or datetime.max
    is_older = col(time_col) <= moment(max_time - span)
    return table.filter(is_older), table.filter(~is_older)
