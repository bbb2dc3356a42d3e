"""Helpers for building small test inputs and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb

from eventlens.sources.schemas import TABLE_SCHEMAS
from eventlens.sources.tables import create_literal_df
from eventlens.streaming.job import read_inbox_stream

# Disable automatic broadcast joins and partition coalescing to mimic a large cluster.
FULL_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}
SKEWED_ROW_COUNT = 400_000

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def parse_time(text: str) -> datetime:
    """Parse ``MM-DD`` and an optional time of day (default noon) as a datetime in 2025."""
    return datetime.fromisoformat(
        f"2025-{text}" if " " in text else f"2025-{text} 12:00"
    )


def event(
    user_id, name, event_time, product_id=None, cents=0, received_time=None
) -> tuple:
    return (
        user_id,
        name,
        event_time and parse_time(event_time),
        product_id,
        cents,
        parse_time(received_time or event_time),
    )


def make_user_row(
    user_id, signup="01-01", country=None, device=None, channel=None
) -> tuple:
    return (user_id, signup and parse_time(f"{signup} 00:00"), country, device, channel)


def table(spark, name: str, rows):
    return create_literal_df(spark, rows, TABLE_SCHEMAS[name].simpleString())


def events(spark, *rows):
    return table(spark, "shop_events", [event(*row) for row in rows])


def users(spark, *rows):
    return table(spark, "shop_users", [make_user_row(*row) for row in rows])


def rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def run_micro_batch(job, *input_dfs) -> int:
    """Run one micro-batch on the given DataFrames and return the state store row count."""
    streams = []
    for i, df in enumerate(input_dfs):
        df.write.parquet(inbox_path := f"{job.folder}/inbox-{i}", mode="append")
        streams.append(read_inbox_stream(job.spark, inbox_path, df.schema))
    query = job.start(*streams)
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def sql(data_dir: str, query: str):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in (Path(data_dir, f"{name}.parquet") for name in TABLE_SCHEMAS):
        if path.exists():
            connection.read_parquet(str(path)).create_view(path.stem)
    return connection.execute(query)


def get_file_mtimes(directory) -> dict[str, int]:
    """Return each file's modification time, for checking that a job did not rewrite it."""
    return {
        str(p): p.stat().st_mtime_ns for p in Path(directory).rglob("*") if p.is_file()
    }


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual, expected = (
        sorted(map(tuple, records), key=_row_sort_key) for records in (actual, expected)
    )
    assert len(actual) == len(expected), f"{actual[:5]} against {expected[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    result = sql(data_dir, query)
    sql_dtypes = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in sql_dtypes
    ]
    assert_same_rows(df.collect(), result.fetchall())
