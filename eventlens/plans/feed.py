"""Ingest the collector's raw feed into a typed event table and a quarantine table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from eventlens.operators.sieve import bloom_prefilter
from eventlens.session import cached, run_concurrently
from eventlens.sources.feed import validate_lines
from eventlens.sources.schemas import (
    RAW_EVENTS_SCHEMA,
    EVENTS_SCHEMA,
    LONG,
    TABLE_SCHEMAS,
    STRING,
    build_schema,
)
from eventlens.sources.stored import StoredTable


class FeedStore:
    """The ``events`` and ``quarantine`` tables in one folder. Each line goes to exactly one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.events = StoredTable(
            spark, f"{folder}/events", build_schema(RAW_EVENTS_SCHEMA, line_id=LONG)
        )
        self.quarantine = StoredTable(
            spark,
            f"{folder}/quarantine",
            build_schema(TABLE_SCHEMAS["event_feed"], reason=STRING),
        )

    def ingest(self, feed: DataFrame) -> None:
        """Validate and append new lines. Idempotent, so a run can safely be repeated or resumed."""
        existing_ids = bloom_prefilter(
            self.lines().select("line_id"), feed, ["line_id"]
        )
        new_lines = feed.join(existing_ids, "line_id", "left_anti")
        is_valid = col("outcome") == "stored"
        validated = validate_lines(new_lines).withColumns(
            {"body": when(~is_valid, col("body")), "reason": col("outcome")}
        )
        with cached(validated) as lines:
            run_concurrently(
                self.spark,
                partial(self.events.append, lines.filter(is_valid)),
                partial(self.quarantine.append, lines.filter(~is_valid)),
            )

    def lines(self) -> DataFrame:
        """Return every ingested line with its outcome and, if valid, its parsed event."""
        outcome = lit("stored").alias("outcome")
        stored = self.events.read().select("line_id", outcome, *EVENTS_SCHEMA.names)
        quarantined = self.quarantine.read().select(
            "line_id", col("reason").alias("outcome")
        )
        return stored.unionByName(quarantined, allowMissingColumns=True)
