"""Check that report backfills share event log scans across dates without changing results."""

from datetime import date, datetime, time

import pytest
from pyspark.sql.functions import col

from eventlens.functions.dates import moment
from eventlens.operators.events import CART, CHECKOUT, PURCHASE, VIEW, get_valid_events
from eventlens.plans.history import ReportHistory
from eventlens.plans.studies import all_reports, publish_reports
from eventlens.queries.inputs import read_events, read_users
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, event, events, rows, users


def make_edge_case_tables(spark):
    """Return synthetic events, users and report dates around the end of January.

    The 28-day window for the January report starts on 01-03 at 15:00.
    """
    events_df = events(
        spark,
        (1, "search", "01-31 15:00"),
        (None, VIEW, "01-31 20:00"),
        (1, VIEW, None, None, 0, "01-31"),
        (1, VIEW, "01-03 14:59:59.999999"),
        (1, PURCHASE, "01-03 14:00", None, 700),
        *[(2, VIEW, "01-03 15:00")] * 3,
        (2, VIEW, "01-03 09:00"),
        *[(2, PURCHASE, "01-03 16:00", None, 250)] * 2,
        (2, PURCHASE, "01-03 10:00", None, -50),
        (3, PURCHASE, "01-30", None, None),
        (4, None, "01-29"),
        (5, CART, "01-20"),
        (5, VIEW, "01-31 13:00"),
        (5, CART, "01-31 14:00"),
        (5, CHECKOUT, "02-01 00:00", None, 999),
        (5, PURCHASE, "02-01 09:00", None, 999),
        (6, VIEW, "02-01 10:00"),
    )
    user_rows = [
        (1, "01-01", None, "mobile"),
        (2, None),
        (5, "01-20"),
        (5, "01-20"),
        (6, "02-01"),
    ]
    return (
        events_df,
        users(spark, *user_rows),
        [date(2024, 12, 31), date(2025, 1, 31), date(2025, 2, 28)],
    )


@pytest.mark.parametrize("dataset", ["edges", "odd"])
def test_backfill_matches_point_in_time_reports(spark, datasets, dataset, tmp_path):
    if dataset == "edges":
        events_df, users_df, dates = make_edge_case_tables(spark)
    else:
        events_df = read_events(spark, datasets["odd"])
        users_df = read_users(spark, datasets["odd"])
        dates = [date(2024, 2, 29), date(2024, 3, 13)]
    history = ReportHistory(spark, f"{tmp_path}/history")
    history.fill(events_df, users_df, dates)
    for day in dates:
        as_of = datetime.combine(day, time.max)
        users_as_of_df = users_df.filter(
            col("signup_date").isNull() | (col("signup_date") <= moment(as_of))
        )
        expected = publish_reports(
            spark,
            all_reports(get_valid_events(events_df, as_of), users_as_of_df),
            f"{tmp_path}/{day}",
        )
        for name, report in expected.items():
            assert history.report(day, name).dtypes == report.dtypes
            assert_same_rows(rows(history.report(day, name)), rows(report))


def test_scan_count_is_independent_of_number_of_dates(spark, tmp_path):
    days = ("01-05", "02-05", "03-05")
    event_rows = [
        event(1, name, day) for name, day in zip((CART, VIEW, PURCHASE), days)
    ]
    events_df = read_events(spark, write_tables(tmp_path, {"shop_events": event_rows}))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    history = ReportHistory(spark, f"{tmp_path}/history")
    dates = [date.fromisoformat(f"2025-{day}") for day in days]
    scan_counts = []
    for _ in range(2):
        history.fill(
            events_df.mapInArrow(count_rows, events_df.schema),
            users(spark, (1,)),
            dates,
        )
        scan_counts.append(rows_read.value / len(event_rows))
    assert history.finished_dates() == dates and scan_counts == [4, 4]
