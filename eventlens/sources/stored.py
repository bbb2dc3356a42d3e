"""Versioned output tables with atomic writes.

Each write goes to a new Parquet directory, such as ``report/table_version=00000002-full``, and is
committed only once Spark writes its ``_SUCCESS`` marker. A failed write therefore leaves the
table unchanged, and a job can read the table it is replacing. Nothing is ever deleted.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, max_by, substring_index
from pyspark.sql.types import StructType

from eventlens.sources.files import HadoopFolder

# Compact a table once a read would have to merge this many versions.
COMPACT_AFTER = 16

MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_FOLDER_NAME = re.compile(
    r"table_version=(\d{8})-(full|added|changed)(?:-([\w.-]+))?", re.ASCII
)


def validate_label(label: str | None) -> None:
    """Raise ValueError if ``label`` is not safe to use in a directory name."""
    if label and not re.fullmatch(r"[\w-][\w.-]*", label, re.ASCII):
        raise ValueError(
            f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(1).select(*null_cols).limit(0)


class TableVersion(NamedTuple):
    """Metadata for a single write to a versioned table."""

    number: int
    kind: str
    label: str | None

    @property
    def folder(self) -> str:
        return "-".join(
            filter(None, (f"table_version={self.number:08d}", self.kind, self.label))
        )


class StoredTable:
    """A table consisting of its latest full snapshot and the incremental writes since.

    ``keys`` is the primary key for :meth:`upsert`. Partitioned tables require a ``schema``; with
    one, the table reads as empty until its first write. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self._folder = HadoopFolder(spark, path)

    def versions(self) -> list[TableVersion]:
        """Return the committed versions that make up the current table, newest first."""
        active_versions = []
        for version in filter(self._finished, reversed(self._started())):
            active_versions.append(version)
            if version.kind == "full":
                break
        return active_versions

    def label(self) -> str | None:
        """Return the label of the latest committed version."""
        return next((version.label for version in self.versions()), None)

    def partitions(self) -> set[str]:
        """Return the values of the first partition column, formatted as in partition paths."""
        return {value for value, _ in self._partition_folders()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given :meth:`partitions` without listing files in others."""
        versions = self.versions()
        if not self.keys and any(version.kind == "changed" for version in versions):
            raise ValueError(
                f"{self.path} holds upserts; open it with the keys of its rows"
            )
        if partitions is None:
            paths = [f"{self.path}/{version.folder}" for version in versions]
        else:
            paths = [
                path for value, path in self._partition_folders() if value in partitions
            ]
        if paths:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            df = reader.option("basePath", self.path).parquet(*paths)
        elif self.schema:
            df = create_empty_df(self.spark, self.schema)
        else:
            raise FileNotFoundError(f"no finished table at {self.path}")
        if self.keys and len(paths) > 1:
            df = self._newest_per_key(df)
        return (
            df.select(*self.schema.names) if self.schema else df.drop("table_version")
        )

    def replacements(self) -> Iterator[TableVersion]:
        """Return the committed full snapshots that are still on disk, newest first."""
        return (
            v
            for v in reversed(self._started())
            if v.kind == "full" and self._finished(v)
        )

    def read_replacement(self, version: TableVersion) -> DataFrame:
        """Read a snapshot returned by :meth:`replacements`. The table must have a schema."""
        df = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{version.folder}"
        )
        return df.select(*self.schema.names)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, "full", label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``. Idempotent per ``label``: an already committed write is skipped."""
        if not self._has_written(label):
            self._write(df, "added", label)

    def upsert(
        self, df: DataFrame, label: str | None = None, keep: Column | None = None
    ) -> None:
        """Upsert one row per key, writing only those rows, then compact the table if needed."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        if not self._has_written(label):
            self._write(df, "changed", label)
        self.compact_if_due(keep)

    def compact_if_due(self, keep: Column | None = None) -> None:
        """At :data:`COMPACT_AFTER` versions, compact into one snapshot filtered by ``keep``."""
        if len(self.versions()) >= COMPACT_AFTER:
            self.replace(
                self.read() if keep is None else self.read().filter(keep), self.label()
            )

    def superseded(self) -> list[str]:
        """Return the directories that predate the latest snapshot, which the owner may expire."""
        min_active_number = min(
            (version.number for version in self.versions()), default=0
        )
        return [
            f"{self.path}/{v.folder}"
            for v in self._started()
            if v.number < min_active_number
        ]

    def _started(self) -> list[TableVersion]:
        matches = filter(None, map(_FOLDER_NAME.fullmatch, self._folder.names()))
        return [TableVersion(int(match[1]), match[2], match[3]) for match in matches]

    def _finished(self, version: TableVersion) -> bool:
        return self._folder.holds(f"{version.folder}/_SUCCESS")

    def _has_written(self, label: str | None) -> bool:
        return bool(label) and any(
            v.label == label and self._finished(v) for v in self._started()
        )

    def _partition_folders(self) -> Iterator[tuple[str, str]]:
        for version in self.versions():
            folder = HadoopFolder(self.spark, f"{self.path}/{version.folder}")
            for name in folder.names():
                column, _, value = name.partition("=")
                if column == self.partition_by[0]:
                    yield value, f"{folder.path}/{name}"

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        columns = df.drop("table_version").columns
        version_number = substring_index("table_version", "-", 1).cast("int")
        latest_values = [
            max_by(c, version_number).alias(c) for c in columns if c not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*latest_values).select(*columns)

    def _write(self, df: DataFrame, kind: str, label: str | None) -> None:
        validate_label(label)
        version_number = 1 + max(
            (version.number for version in self._started()), default=0
        )
        folder = TableVersion(version_number, kind, label).folder
        if self.schema is not None:
            df = df.select(
                *(col(field.name).cast(field.dataType) for field in self.schema)
            )
        writer = self._writer(df).option(MARK_SUCCESS, "true")
        writer.parquet(f"{self.path}/{folder}", partitionBy=self.partition_by or None)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Rebalance partitioned output to avoid small files while splitting skewed partitions."""
        return (
            df.hint("rebalance", *self.partition_by) if self.partition_by else df
        ).write
