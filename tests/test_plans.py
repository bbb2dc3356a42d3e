"""Tests for batch job outputs, input validation and failure recovery."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from eventlens.catalogue import QUERIES, plain_sql
from eventlens.operators.candidates import daily_kpis
from eventlens.operators.events import PURCHASE, VIEW
from eventlens.operators.north_star import wpau_daily
from eventlens.plans.event_log import EventLog
from eventlens.plans.refresh import full_refresh
from eventlens.plans.snapshot import (
    IncompleteSnapshotError,
    open_snapshot,
    rebuild_snapshot,
)
from eventlens.plans.user_table import UserTable
from eventlens.plans.wpau_series import WpauSeries
from eventlens.queries.inputs import read_raw_events, read_users
from eventlens.sources.batches import split_into_equal_batches
from eventlens.sources.stored import StoredTable
from eventlens.sources.tables import SchemaError, read_table, scan_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_time,
    events,
    get_file_mtimes,
    rows,
    sql,
)

ENTRY_POINTS = [
    "snapshot_rebuild",
    "funnel_retention_report",
    "segmentation_report",
    "north_star_report",
    "users_upsert",
    "wpau_restatement",
    "rfm_named_segments",
]


@pytest.mark.parametrize("name", ENTRY_POINTS)
def test_rerun_overwrites_output_without_modifying_input(
    spark, datasets, name, tmp_path
):
    data_dir = datasets["odd"]
    input_mtimes = get_file_mtimes(data_dir)
    QUERIES[name](spark, datasets["sf0.001"], str(tmp_path))
    assert_matches_sql(
        QUERIES[name](spark, data_dir, str(tmp_path)), data_dir, plain_sql(name)
    )
    assert get_file_mtimes(data_dir) == input_mtimes


@pytest.mark.parametrize("name", [*ENTRY_POINTS, "full_refresh_restart"])
def test_missing_input_writes_no_output(spark, datasets, name, tmp_path):
    shutil.copy(f"{datasets['odd']}/shop_users.parquet", tmp_path)
    with pytest.raises(FileNotFoundError):
        QUERIES[name](spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_reports_require_only_referenced_columns(spark, datasets, tmp_path):
    data_dir = datasets["odd"]
    pruned_dir = str(tmp_path)
    scan_table(spark, data_dir, "shop_events").drop("received_at").write.parquet(
        f"{pruned_dir}/shop_events.parquet"
    )
    users_df = read_users(spark, data_dir).withColumnRenamed("channel", "campaign")
    users_df.write.parquet(f"{pruned_dir}/shop_users.parquet")
    assert_matches_sql(
        QUERIES["write_reports"](spark, pruned_dir),
        data_dir,
        plain_sql("write_reports"),
    )
    by_campaign_df = QUERIES["retention_by_dimension"](spark, pruned_dir, by="campaign")
    assert_same_rows(
        rows(by_campaign_df), rows(QUERIES["retention_by_channel"](spark, data_dir))
    )
    with pytest.raises(SchemaError, match="channel"):
        rebuild_snapshot(spark, pruned_dir, f"{pruned_dir}/snapshot")


def test_last_complete_snapshot_is_queryable_after_failed_rebuild(
    spark, datasets, tmp_path, monkeypatch
):
    with pytest.raises(IncompleteSnapshotError):
        open_snapshot(spark, str(tmp_path))
    rebuild_snapshot(spark, datasets["odd"], str(tmp_path))
    original_replace = StoredTable.replace

    def fail_on_events(table, *args):
        if table.path.endswith("/events"):
            raise RuntimeError("made-up failure")
        original_replace(table, *args)

    monkeypatch.setattr(StoredTable, "replace", fail_on_events)
    with pytest.raises(RuntimeError, match="made-up"):
        rebuild_snapshot(spark, datasets["sf0.001"], str(tmp_path))

    open_snapshot(spark, str(tmp_path))
    sql_template = (
        "SELECT user_id, event_name, event_time, product_id, revenue_cents FROM {}"
    )
    expected_sql = sql_template.format(
        "shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL"
    )
    assert_matches_sql(
        spark.sql(sql_template.format("events")), datasets["odd"], expected_sql
    )
    assert_matches_sql(
        spark.table("users"), datasets["odd"], "SELECT * FROM shop_users"
    )


def test_raw_rows_unioned_with_snapshot_are_cleaned(spark, datasets, tmp_path):
    snapshot = rebuild_snapshot(spark, datasets["odd"], str(tmp_path))
    dirty_df = events(
        spark, (None, VIEW, "01-05"), (1, VIEW, None, 1, 0, "01-05"), (2, VIEW, "01-06")
    )
    combined_df = snapshot.events.unionByName(dirty_df, allowMissingColumns=True)
    raw_df = read_raw_events(spark, datasets["odd"]).union(dirty_df)
    assert_same_rows(rows(daily_kpis(combined_df)), rows(daily_kpis(raw_df)))


def test_refresh_recomputes_only_incomplete_outputs(spark, datasets, tmp_path):
    data_dir = datasets["odd"]
    output_dir = str(tmp_path)
    full_refresh(spark, datasets["sf0.001"], output_dir, "monday")
    assert (
        full_refresh(spark, data_dir, output_dir, "tuesday", stop_after="funnel")
        is None
    )
    # Simulate an interrupted write: data files without a _SUCCESS marker.
    partial_path = tmp_path / "rfm_top" / "table_version=00000002-full-tuesday.1"
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(3).write.options(**no_marker_options).parquet(str(partial_path))
    completed_mtimes = {
        name: get_file_mtimes(tmp_path / name) for name in ("events", "funnel_overall")
    }

    manifest = full_refresh(
        spark, f"{tmp_path}/input-no-longer-there", output_dir, "tuesday"
    )

    assert_matches_sql(manifest, data_dir, plain_sql("full_refresh_restart"))
    assert completed_mtimes == {
        name: get_file_mtimes(tmp_path / name) for name in completed_mtimes
    }
    for name in {row.output_name for row in manifest.collect()} & set(
        filter(plain_sql, QUERIES)
    ):
        assert_matches_sql(
            read_table(spark, f"{output_dir}/{name}"), data_dir, plain_sql(name)
        )
    segments_df = read_table(spark, f"{output_dir}/engagement_segmentation")
    assert_same_rows(
        segments_df.collect(), QUERIES["cluster_names"](spark, data_dir).collect()
    )
    assert_same_rows(
        full_refresh(spark, data_dir, output_dir, "tuesday").collect(),
        manifest.collect(),
    )


def test_event_log_merge_appends_only_new_events(spark, tmp_path):
    log = EventLog(spark, str(tmp_path))
    log.merge(events(spark, (1, None, "01-05"), (1, None, "01-05"), (2, VIEW, "01-06")))
    before = get_file_mtimes(tmp_path)
    resent_and_late_df = events(
        spark, *((n, None, "01-05", None, 0, "02-01") for n in (1, 3, None))
    )

    log.merge(resent_and_late_df)
    after = get_file_mtimes(tmp_path)
    log.merge(resent_and_late_df)

    assert before.items() <= after.items() and get_file_mtimes(tmp_path) == after
    new_files = (
        Path(path) for path in after.keys() - before if path.endswith(".parquet")
    )
    assert {path.parents[1].name for path in new_files} == {"event_date=2025-01-05"}
    actual = sorted(rows(log.read().select("user_id", "received_at")))
    assert actual == [
        (1, parse_time("01-05")),
        (2, parse_time("01-06")),
        (3, parse_time("02-01")),
    ]


def test_event_log_is_independent_of_batch_boundaries_and_order(
    spark, datasets, tmp_path
):
    events_df = read_raw_events(spark, datasets["odd"])
    single_batch_log, reversed_log = (
        EventLog(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    single_batch_log.merge(events_df)
    for batch in reversed(split_into_equal_batches(events_df, "received_at", 4)):
        reversed_log.merge(batch)
    assert reversed_log.earlier_receipts.read().count() > 0
    assert_same_rows(reversed_log.read().collect(), single_batch_log.read().collect())


def test_user_upserts_are_order_independent(spark, datasets, tmp_path):
    data_dir = datasets["odd"]
    table = UserTable(spark, str(tmp_path))
    table.start_from(read_users(spark, data_dir))
    batches = split_into_equal_batches(
        scan_table(spark, data_dir, "user_updates"), "update_id", 4
    )
    for index in (3, 0, 2, 3, 1):
        table.merge(batches[index])
    assert_matches_sql(table.read(), data_dir, plain_sql("users_upsert"))
    invalid_sql = """SELECT DISTINCT * FROM user_updates
        WHERE user_id IS NULL OR (change_type IN ('upsert', 'delete')) IS NOT TRUE"""
    assert_same_rows(
        table.quarantine.read().collect(), sql(data_dir, invalid_sql).fetchall()
    )


def test_series_update_writes_only_changed_dates(spark, tmp_path):
    wpau = WpauSeries(spark, str(tmp_path))
    wpau.start_from(
        events(spark, *((1, VIEW, f"01-{day}") for day in (10, 12, 17, 18)))
    )
    late_df = events(spark, (2, PURCHASE, "01-11"))
    wpau.update(late_df)
    mtimes = get_file_mtimes(tmp_path)
    wpau.update(late_df)

    assert get_file_mtimes(tmp_path) == mtimes
    latest_df = spark.read.parquet(
        f"{tmp_path}/series/{wpau.series.versions()[0].folder}"
    )
    assert sorted(rows(latest_df)) == [(date(2025, 1, day), 1) for day in (11, 12, 17)]


def test_incremental_series_matches_batch_series(spark, datasets, tmp_path):
    events_df = read_raw_events(spark, datasets["odd"])
    wpau = WpauSeries(spark, str(tmp_path))
    batches = split_into_equal_batches(events_df, "event_time", 4)
    for index in (2, 0, 3, 1):
        wpau.update(batches[index])
    assert_same_rows(wpau.series.read().collect(), wpau_daily(events_df).collect())
