"""Tests for schema enforcement on read and for versioned and date-partitioned tables."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from eventlens.sources import stored
from eventlens.sources.dated import DatedTable
from eventlens.sources.files import HadoopFolder
from eventlens.sources.schemas import EVENTS_SCHEMA, USERS_SCHEMA
from eventlens.sources.stored import StoredTable
from eventlens.sources.tables import (
    SchemaError,
    ingest_table,
    read_table,
    replace_table,
    scan_table,
    create_literal_df,
)
from tests.support import assert_same_rows, parse_time, get_file_mtimes, rows, users

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="shop_users"):
        scan_table(spark, str(tmp_path), "shop_users")
    with pytest.raises(FileNotFoundError, match="no finished table"):
        read_table(spark, f"{tmp_path}/report")


def test_missing_and_mistyped_columns_are_reported_together(spark, tmp_path):
    invalid_df = users(spark, (1,)).drop("device").withColumn("user_id", lit("one"))
    invalid_df.write.parquet(f"{tmp_path}/shop_users.parquet")
    error_pattern = "user_id should be bigint but is string.*device.*missing"
    with pytest.raises(SchemaError, match=error_pattern):
        scan_table(spark, str(tmp_path), "shop_users")


def test_narrower_types_are_widened_and_extra_columns_dropped(spark, tmp_path):
    overrides = {
        "user_id": lit(1),
        "signup_date": lit(date(2025, 3, 9)),
        "extra": lit(0),
    }
    users(spark, (1,)).withColumns(overrides).write.parquet(
        f"{tmp_path}/shop_users.parquet"
    )
    scanned_df = scan_table(spark, str(tmp_path), "shop_users")
    assert scanned_df.schema == USERS_SCHEMA
    assert rows(scanned_df) == [(1, parse_time("03-09 00:00"), None, None, None)]


def test_ingest_maps_columns_and_registers_view(spark):
    raw_df = spark.sql(
        "SELECT '7' uid, 'purchase' event_name, '2025-01-06 12:00' ts, 2 usd"
    )
    column_map = {
        "user_id": "uid",
        "event_time": "ts",
        "revenue_cents": col("usd") * 100,
    }
    with pytest.raises(SchemaError, match="product_id"):
        ingest_table(raw_df, EVENTS_SCHEMA, column_map)
    ingest_table(
        raw_df, EVENTS_SCHEMA, column_map | {"product_id": lit(None)}, view="mapped"
    )
    assert rows(spark.table("mapped")) == [
        (7, "purchase", parse_time("01-06"), None, 200)
    ]


def test_replace_can_read_from_target_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    initial_df = replace_table(
        create_literal_df(spark, [(1, "a"), (2, None)], KEY_VALUE_SCHEMA),
        str(tmp_path),
        ["key"],
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert rows(
        replace_table(initial_df.filter("key = 2"), str(tmp_path), ["key"])
    ) == [(2, None)]
    assert (
        rows(replace_table(initial_df.filter("key = 3"), str(tmp_path), ["key"])) == []
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.append(spark.range(9).filter("assert_true(id < 8) IS NULL"), "batch0")
    assert table.read().count() == 2
    for _ in range(2):
        table.append(spark.range(9), "batch0")
    assert table.read().count() == 11


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 3)
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert rows(table.read()) == []
    expected = {}
    for updates in [{1: "a", None: "b"}, {1: None}, {2: "c", None: "d"}, {2: "e"}]:
        table.upsert(create_literal_df(spark, updates.items(), KEY_VALUE_SCHEMA))
        expected |= updates
        assert_same_rows(table.read().collect(), expected.items())
    assert len(table.versions()) == 2
    assert table.superseded() == [
        f"{tmp_path}/table_version={n:08}-changed" for n in (1, 2, 3)
    ]
    with pytest.raises(ValueError, match="holds upserts"):
        read_table(spark, str(tmp_path))


def test_label_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, str(tmp_path)).replace(spark.range(1), "../other")


def test_partitioned_append_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = DatedTable(spark, str(tmp_path), "id bigint, day int", "day")
    batch = spark.range(6).selectExpr("id", "id % 2 AS day")
    with monkeypatch.context() as patch:
        # Simulate a crash between writing the data files and creating the commit marker.
        patch.setattr(HadoopFolder, "create", lambda folder: None)
        table.append(batch, "batch-0")
    assert rows(table.read()) == []
    for _ in range(2):
        table.append(batch, "batch-0")
    assert sorted(rows(table.read(["1", "7"]))) == [(1, 1), (3, 1), (5, 1)]
