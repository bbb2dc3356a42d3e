"""Readers for the events and users tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.events import get_valid_events
from eventlens.plans.snapshot import open_snapshot
from eventlens.sources.files import HadoopFolder
from eventlens.sources.schemas import ACCOUNTS_SCHEMA, EVENTS_SCHEMA
from eventlens.sources.tables import conform_to_schema, open_input, scan_table


def _is_snapshot_dir(spark: SparkSession, data_dir: str) -> bool:
    folder = HadoopFolder(spark, data_dir)
    return not folder.holds("shop_events.parquet") and folder.holds("rejected_events")


def read_events(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Read events from raw tables or a snapshot, keeping valid events up to ``as_of`` if given."""
    if _is_snapshot_dir(spark, data_dir):
        events = open_snapshot(spark, data_dir).events
    else:
        events = scan_table(spark, data_dir, "shop_events", EVENTS_SCHEMA)
    return events if as_of is None else get_valid_events(events, as_of)


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read users from raw tables or a snapshot, keeping all available attribute columns."""
    if _is_snapshot_dir(spark, data_dir):
        return open_snapshot(spark, data_dir).users
    return conform_to_schema(
        open_input(spark, data_dir, "shop_users"), "shop_users", ACCOUNTS_SCHEMA
    )


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unfiltered raw events, including the ``received_at`` column."""
    return scan_table(spark, data_dir, "shop_events")
