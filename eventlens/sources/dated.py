"""Append-only tables partitioned by date first, so a batch lists only the partitions it needs.

Each write adds a ``write=<write_id>`` directory under each of its date partitions, and is
committed once its marker exists under ``_writes``. As with versioned tables, failed writes are
never read, nothing is deleted, and only one writer at a time is supported.
"""

import uuid
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from eventlens.sources.files import HadoopFolder
from eventlens.sources.stored import MARK_SUCCESS, validate_label, create_empty_df


def collect_partition_dates(df: DataFrame, date: Column | str) -> set[str]:
    """Collect the distinct non-null values of ``date``, formatted as in partition paths."""
    return {str(value) for (value,) in df.select(date).dropna().distinct().collect()}


class DatedTable:
    """A table partitioned by the column ``date``, which may also hold weeks or other periods."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, date: str
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.date = date

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given dates without listing other partitions."""
        prefix = f"{self.date}="
        is_committed = cache(lambda write_id: self._entry(write_id).exists())
        if dates is None:
            partition_dirs = [
                name for name in self._folder("").names() if name.startswith(prefix)
            ]
        else:
            partition_dirs = [prefix + date for date in sorted(dates)]
        paths = [
            f"{self.path}/{partition_dir}/{write_dir}"
            for partition_dir in partition_dirs
            for write_dir in self._folder(partition_dir).names()
            if is_committed(write_dir.removeprefix("write="))
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.select(*self.schema.names)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``. Idempotent per ``label``: an already committed write is skipped."""
        validate_label(label)
        if label and self._folder(f"_writes/{label}").names():
            return
        write_id = f"{label or 'unlabelled'}-{uuid.uuid4().hex}"
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        output_df = typed_df.hint("rebalance", self.date).withColumn(
            "write", lit(write_id)
        )
        writer = output_df.write.option(MARK_SUCCESS, "false")
        writer.parquet(self.path, mode="append", partitionBy=[self.date, "write"])
        self._entry(write_id).create()

    def _entry(self, write_id: str) -> HadoopFolder:
        label, _, attempt_id = write_id.rpartition("-")
        return self._folder(f"_writes/{label}/{attempt_id}")

    def _folder(self, relative_path: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path}/{relative_path}")
