"""Read input tables with schema validation, and write output tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.sources.files import HadoopFolder
from eventlens.sources.schemas import TABLE_SCHEMAS
from eventlens.sources.stored import StoredTable

# Source types that can be losslessly upcast to each declared type.
_NARROWER_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "timestamp_ntz": {"date"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def open_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without validation, failing fast if it is missing."""
    path = f"{data_dir}/{name}.parquet"
    if not HadoopFolder(spark, path).exists():
        raise FileNotFoundError(f"input table {name} not found at {path}")
    return spark.read.parquet(path)


def conform_to_schema(df: DataFrame, name: str, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema`` and upcast columns that have a narrower type."""
    actual_types = dict(df.dtypes)
    errors = []
    upcast_cols = {}
    for field in schema:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name, "missing")
        if actual_type in _NARROWER_TYPES.get(expected_type, ()):
            upcast_cols[field.name] = col(field.name).cast(field.dataType)
        elif actual_type != expected_type:
            errors.append(
                f"{field.name} should be {expected_type} but is {actual_type}"
            )
    if errors:
        raise SchemaError(f"table {name}: {'; '.join(errors)}")
    return df.withColumns(upcast_cols)


def scan_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table and select exactly the columns in its schema.

    Fails fast if the table is missing, or if a declared column is missing or has the wrong type.
    """
    schema = schema or TABLE_SCHEMAS[name]
    return conform_to_schema(open_input(spark, data_dir, name), name, schema).select(
        *schema.names
    )


def ingest_table(
    frame: DataFrame,
    schema: StructType,
    column_mapping: Mapping[str, str | Column] | None = None,
    view: str | None = None,
) -> DataFrame:
    """Map a DataFrame onto ``schema``, and optionally register it as the temp view ``view``.

    ``column_mapping`` maps target column names to source columns or expressions. Unmapped
    columns are read from the source column of the same name.
    """
    sources = {name: (column_mapping or {}).get(name, name) for name in schema.names}
    source_names = {
        name: source for name, source in sources.items() if isinstance(source, str)
    }
    if missing_cols := sorted(set(source_names.values()) - set(frame.columns)):
        raise SchemaError(f"missing columns: {', '.join(missing_cols)}")
    sources |= {name: col(source) for name, source in source_names.items()}
    mapped_df = frame.select(
        *(sources[f.name].cast(f.dataType).alias(f.name) for f in schema)
    )
    if view:
        mapped_df.createOrReplaceTempView(view)
    return mapped_df


def replace_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the versioned table at ``path`` with ``frame`` and read it back."""
    table = StoredTable(
        frame.sparkSession, path, frame.schema, partition_by=partition_by
    )
    table.replace(frame)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a versioned table that was written with ``replace`` or ``append``."""
    return StoredTable(spark, path).read()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals, such as model parameters, without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
