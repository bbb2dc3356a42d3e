"""The stored snapshot of users and events that the report suites read."""

import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, to_date, when

from eventlens.functions.columns import total
from eventlens.operators.events import (
    mark_as_stored_log,
    is_valid_event,
    get_valid_events,
)
from eventlens.session import run_concurrently
from eventlens.sources.schemas import (
    DATE,
    RAW_EVENTS_SCHEMA,
    EVENTS_SCHEMA,
    STRING,
    USERS_SCHEMA,
    build_schema,
)
from eventlens.sources.stored import StoredTable, TableVersion
from eventlens.sources.tables import scan_table


class IncompleteSnapshotError(RuntimeError):
    """Raised when no load has written all of the snapshot's tables."""


class Snapshot(NamedTuple):
    users: DataFrame
    events: DataFrame
    rejected_events: DataFrame


def get_snapshot_tables(spark: SparkSession, folder: str) -> dict[str, StoredTable]:
    """Return the snapshot's tables by name. Events are partitioned by date to allow pruning."""
    events_schema = build_schema(EVENTS_SCHEMA, event_date=DATE)
    rejected_schema = build_schema(RAW_EVENTS_SCHEMA, reason=STRING)
    return {
        "users": StoredTable(spark, f"{folder}/users", USERS_SCHEMA),
        "events": StoredTable(
            spark, f"{folder}/events", events_schema, partition_by=["event_date"]
        ),
        "rejected_events": StoredTable(
            spark, f"{folder}/rejected_events", rejected_schema
        ),
    }


def read_inputs(spark: SparkSession, data_dir: str) -> Snapshot:
    """Read both raw tables, validate their schemas and reject events with a null user or time."""
    users = scan_table(spark, data_dir, "shop_users")
    events = scan_table(spark, data_dir, "shop_events")
    reason = when(col("user_id").isNull(), "no_user").otherwise("no_time")
    return Snapshot(
        users,
        get_valid_events(events),
        events.filter(~is_valid_event()).withColumn("reason", reason),
    )


def rebuild_snapshot(spark: SparkSession, data_dir: str, folder: str) -> Snapshot:
    """Overwrite the snapshot in ``folder`` from the raw tables, and open it."""
    inputs = read_inputs(spark, data_dir)._asdict()
    load_id = uuid.uuid4().hex
    tables = get_snapshot_tables(spark, folder)
    run_concurrently(
        spark,
        *(partial(tables[name].replace, inputs[name], load_id) for name in tables),
    )
    return open_snapshot(spark, folder)


def open_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Read the latest complete load and register the ``users`` and ``events`` temp views.

    Tables from the same load share a load ID, the part of the label before the first dot. If a
    load is in progress or has failed, the previous one remains readable.
    """
    tables = get_snapshot_tables(spark, folder)
    for candidate in tables["events"].replacements():
        versions = {
            name: _find_version_for_load(table, _get_load_id(candidate))
            for name, table in tables.items()
        }
        if all(versions.values()):
            break
    else:
        raise IncompleteSnapshotError(
            f"no load has finished in {folder}; rebuild the snapshot"
        )
    snapshot = Snapshot(
        **{name: tables[name].read_replacement(versions[name]) for name in tables}
    )
    mark_as_stored_log(snapshot.events)
    snapshot.users.createOrReplaceTempView("users")
    snapshot.events.createOrReplaceTempView("events")
    return snapshot


def _get_load_id(version: TableVersion) -> str:
    return (version.label or "").partition(".")[0]


def _find_version_for_load(table: StoredTable, load_id: str) -> TableVersion | None:
    return next(
        (
            version
            for version in table.replacements()
            if _get_load_id(version) == load_id
        ),
        None,
    )


def summarize_snapshot(snapshot: Snapshot) -> DataFrame:
    """Aggregate rows, distinct users and revenue by table, outcome and date for reconciliation."""

    def select_audit_columns(
        df: DataFrame, table_name: str, outcome: Column, time_col: str, cents: Column
    ):
        return df.select(
            lit(table_name).alias("table_name"),
            outcome.alias("outcome"),
            to_date(time_col).alias("row_date"),
            "user_id",
            cents.alias("cents"),
        )

    stored_outcome = lit("stored")
    revenue = col("revenue_cents")
    return (
        select_audit_columns(
            snapshot.users, "users", stored_outcome, "signup_date", lit(0)
        )
        .union(
            select_audit_columns(
                snapshot.events, "events", stored_outcome, "event_date", revenue
            )
        )
        .union(
            select_audit_columns(
                snapshot.rejected_events, "events", col("reason"), "event_time", revenue
            )
        )
        .groupBy("table_name", "outcome", "row_date")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            total("cents").alias("revenue_cents"),
        )
    )
