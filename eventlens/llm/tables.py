"""Schemas and readers for the corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import StructType

from eventlens.sources.tables import scan_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of ``<data_dir>/<name>.parquet``."""
    return scan_table(spark, data_dir, name, StructType.fromDDL(SCHEMAS[name]))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given deterministic fold; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
