"""Point-in-time history of all reports, each computed as of the end of a past date."""

import uuid
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, lit

from eventlens.functions.dates import to_interval, moment
from eventlens.operators.events import get_latest_event_time, get_valid_events
from eventlens.operators.funnel import funnel_user_stages, stages_as_of
from eventlens.plans.condensed import (
    get_last_event_per_date,
    materialize_aggregated_log,
)
from eventlens.plans.studies import (
    ENGAGEMENT_DAYS,
    unpivot_all_reports,
    all_reports,
    publish_reports,
)
from eventlens.session import materialize, run_concurrently
from eventlens.sources.files import HadoopFolder
from eventlens.sources.stored import StoredTable, create_empty_df
from eventlens.sources.tables import read_table

_CELLS = (
    "as_of_date date, report string, row_key string, metric string, metric_value double"
)


def get_past_month_ends(events: DataFrame) -> list[date]:
    """Return the last date of each month with events, excluding the latest such month."""
    month_ends = (
        get_valid_events(events).select(last_day("event_date")).distinct().collect()
    )
    return sorted(month_end for (month_end,) in month_ends)[:-1]


def _end_of_day(day: date) -> datetime:
    return datetime.combine(day, time.max)


class ReportHistory:
    """Nine reports per date, stored under ``as_of_date=<date>/<attempt_id>``.

    A date's ``cells`` table is the commit marker: it is written last and labeled with the attempt
    ID. Until then, the date counts as missing or keeps its previous reports.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def finished_dates(self) -> list[date]:
        name_parts = (
            name.partition("=")
            for name in HadoopFolder(self.spark, self.folder).names()
        )
        started_dates = (
            date.fromisoformat(value)
            for key, _, value in name_parts
            if key == "as_of_date"
        )
        return [day for day in started_dates if self._cells(day).versions()]

    def fill(
        self,
        events: DataFrame,
        users: DataFrame,
        dates: Iterable[date],
        redo: bool = False,
    ) -> None:
        """Backfill the missing ``dates``, or rebuild all of them if ``redo`` is set.

        Scans of the events are shared across dates, so adding dates does not add scans.
        """
        pending_dates = sorted(
            set(dates).difference(() if redo else self.finished_dates())
        )
        if not pending_dates:
            return
        events = get_valid_events(events, _end_of_day(pending_dates[-1]))
        last_events = materialize(get_last_event_per_date(events))
        latest_times = {
            day: get_latest_event_time(get_valid_events(last_events, _end_of_day(day)))
            for day in pending_dates
        }

        # Only engagement windows start mid-day and need cutoffs; all others cover whole dates.
        window = to_interval(timedelta(days=ENGAGEMENT_DAYS))
        log = materialize_aggregated_log(
            events, [moment(ts) - window for ts in latest_times.values() if ts]
        )
        stages = materialize(funnel_user_stages(events))
        tasks = (
            partial(self._build, log, users, stages, latest_times[day], day)
            for day in pending_dates
        )
        run_concurrently(self.spark, *tasks)

    def report(self, day: date, name: str) -> DataFrame:
        """Read one report for a completed date."""
        return read_table(
            self.spark, f"{self._path(day)}/{self._cells(day).label()}/{name}"
        )

    def read(self) -> DataFrame:
        """Read the long-format metrics for all completed dates."""
        tables = (self._cells(day).read() for day in self.finished_dates())
        return reduce(DataFrame.union, tables, create_empty_df(self.spark, _CELLS))

    def _build(
        self,
        log: DataFrame,
        users: DataFrame,
        stages: DataFrame,
        latest_time: datetime | None,
        day: date,
    ) -> None:
        as_of = _end_of_day(day)
        attempt_id = uuid.uuid4().hex
        users_as_of = users.filter(
            col("signup_date").isNull() | (col("signup_date") <= moment(as_of))
        )
        reports = all_reports(
            get_valid_events(log, as_of),
            users_as_of,
            stages_as_of(stages, as_of),
            latest_time,
        )
        published = publish_reports(
            self.spark, reports, f"{self._path(day)}/{attempt_id}"
        )
        metrics = unpivot_all_reports(published).withColumn("as_of_date", lit(str(day)))
        self._cells(day).replace(metrics, attempt_id)

    def _path(self, day: date) -> str:
        return f"{self.folder}/as_of_date={day}"

    def _cells(self, day: date) -> StoredTable:
        return StoredTable(self.spark, f"{self._path(day)}/cells", _CELLS)
