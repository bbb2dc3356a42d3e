"""The three report suites, each a set of reports that are published together."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, date_sub, lit, when

from eventlens.functions.columns import named_struct, explode_structs, total
from eventlens.models.segments import cluster_names, profile_clusters, kmeans_segments
from eventlens.operators import engagement, funnel, north_star, retention, revenue, rfm
from eventlens.operators.events import get_latest_event_time
from eventlens.session import materialize, once, run_concurrently
from eventlens.sources.schemas import STRING, build_schema
from eventlens.sources.tables import conform_to_schema, replace_table

# Report builders by name. Reports are built lazily so that a restart can skip completed ones.
ReportSuite = dict[str, Callable[[], DataFrame]]

SUITES = ("funnel", "segmentation", "north_star")
# Lookback window for the power-user curve and the engagement segments.
ENGAGEMENT_DAYS = 28


def build_funnel_suite(
    events: DataFrame, users: DataFrame, stages: DataFrame | None = None
) -> ReportSuite:
    """Build the suite for first-time viewer funnel conversion and signup cohort retention."""
    devices = conform_to_schema(users, "users", build_schema(device=STRING))

    @once
    def get_stages() -> DataFrame:
        return (
            materialize(funnel.funnel_user_stages(events)) if stages is None else stages
        )

    return {
        "funnel_overall": lambda: funnel.overall_conversion(get_stages()),
        "retention_weekly": lambda: retention.retention_weekly(events, users),
        "funnel_by_device": lambda: funnel.conversion_by_dimension(
            get_stages(), devices, "device"
        ),
    }


def build_segmentation_suite(
    events: DataFrame, latest_time: datetime | None = None
) -> ReportSuite:
    """Build the suite for top RFM customers, engagement and revenue concentration."""
    get_as_of = once(lambda: latest_time or get_latest_event_time(events))

    def build_segments() -> DataFrame:
        features = engagement.engagement_features(events, ENGAGEMENT_DAYS, get_as_of())
        assignments, _ = kmeans_segments(features)
        return cluster_names(profile_clusters(assignments))

    return {
        "rfm_top": lambda: rfm.rfm_top(events),
        "power_user_curve": lambda: engagement.power_user_curve(
            events, ENGAGEMENT_DAYS, get_as_of()
        ),
        "revenue_concentration": lambda: revenue.revenue_concentration(events),
        "engagement_segmentation": build_segments,
    }


def build_north_star_suite(
    events: DataFrame, latest_time: datetime | None = None
) -> ReportSuite:
    """Build the suite for the WPAU (weekly buyers) series and its week-over-week decomposition."""
    return {
        "wpau_daily": lambda: north_star.wpau_daily(events),
        "wpau_decomposition": lambda: north_star.wpau_decomposition(
            events, as_of=latest_time
        ),
    }


def build_all_suites(
    events: DataFrame,
    users: DataFrame,
    stages: DataFrame | None = None,
    latest_time: datetime | None = None,
) -> dict[str, ReportSuite]:
    """Return all suites by name. Pass the funnel ``stages`` and ``latest_time`` if precomputed."""
    suites = (
        build_funnel_suite(events, users, stages),
        build_segmentation_suite(events, latest_time),
        build_north_star_suite(events, latest_time),
    )
    return dict(zip(SUITES, suites, strict=True))


def all_reports(
    events: DataFrame,
    users: DataFrame,
    stages: DataFrame | None = None,
    latest_time: datetime | None = None,
) -> ReportSuite:
    suites = build_all_suites(events, users, stages, latest_time)
    return {name: suite[name] for suite in suites.values() for name in suite}


def publish_reports(
    spark: SparkSession, suite: ReportSuite, folder: str
) -> dict[str, DataFrame]:
    """Overwrite each report's table under ``folder``, and return the written tables by name."""

    def write(name: str) -> DataFrame:
        return replace_table(suite[name](), f"{folder}/{name}")

    return dict(
        zip(suite, run_concurrently(spark, *(partial(write, name) for name in suite)))
    )


def write_reports(
    events: DataFrame, users: DataFrame, suite_name: str, folder: str
) -> DataFrame:
    """Publish one of the :data:`SUITES`, or ``all``, and return each report's row count."""
    if suite_name not in (*SUITES, "all"):
        raise ValueError(
            f"unknown suite {suite_name!r}; choose from {', '.join(SUITES)} or all"
        )
    suite = (
        all_reports(events, users)
        if suite_name == "all"
        else build_all_suites(events, users)[suite_name]
    )
    return count_rows_per_table(
        publish_reports(events.sparkSession, suite, folder), "report"
    )


def count_rows_per_table(
    tables: Mapping[str, DataFrame], name_column: str
) -> DataFrame:
    """Return one row per table with its name and ``n_rows``."""
    counts = (
        table.agg(lit(name).alias(name_column), count("*").alias("n_rows"))
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, counts)


def unpivot_reports(
    reports: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot reports to long format, so that reports of any schema can feed one dashboard table.

    ``row_key`` concatenates a report's ``keys`` with slashes, and is ``all`` if it has none.
    """

    def unpivot_report(name: str) -> DataFrame:
        first_key, *other_keys = [col(key).cast("string") for key in keys[name]] or [
            lit("all")
        ]
        row_key = concat(first_key, *(concat(lit("/"), key) for key in other_keys))
        metric_structs = (
            named_struct(metric=lit(metric), metric_value=col(metric).cast("double"))
            for metric in reports[name].columns
            if metric not in keys[name]
        )
        id_columns = (lit(name).alias("report"), row_key.alias("row_key"))
        return reports[name].select(*id_columns, explode_structs(*metric_structs))

    return reduce(DataFrame.union, map(unpivot_report, keys))


def unpivot_funnel_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Convert the funnel suite to long format with :func:`unpivot_reports`."""
    keys = {
        "funnel_overall": [],
        "retention_weekly": ["cohort_week", "week_offset"],
        "funnel_by_device": ["device"],
    }
    return unpivot_reports(reports, keys)


def unpivot_segmentation_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Convert the segmentation suite to long format with :func:`unpivot_reports`.

    ``engagement_segmentation`` is reduced to its cluster and user counts.
    """
    cluster_totals = reports["engagement_segmentation"].agg(
        count("*").alias("clusters"), total("n_users").alias("n_users")
    )
    keys = {
        "rfm_top": ["user_id"],
        "power_user_curve": ["l_value"],
        "revenue_concentration": ["revenue_decile"],
        "engagement_segmentation": [],
    }
    return unpivot_reports({**reports, "engagement_segmentation": cluster_totals}, keys)


def summarize_north_star_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union both weeks of the WPAU decomposition with the latest dates of the daily series."""
    series = reports["wpau_daily"]
    decomposition = reports["wpau_decomposition"]
    latest_date = series.agg(F.max("report_date")).scalar()
    week_end = date_sub(latest_date, when(col("period") == "prev_week", 7).otherwise(0))
    decomposition = decomposition.select(
        "period", week_end.alias("report_date"), *decomposition.drop("period").columns
    )
    recent_series = north_star.select_latest_dates(series).withColumn(
        "period", lit("daily")
    )
    return decomposition.unionByName(recent_series, allowMissingColumns=True)


def unpivot_all_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Convert all three suites to long format with :func:`unpivot_reports`."""
    summary = {"north_star": summarize_north_star_reports(reports)}
    north_star_metrics = unpivot_reports(
        summary, {"north_star": ["period", "report_date"]}
    )
    return (
        unpivot_funnel_reports(reports)
        .union(unpivot_segmentation_reports(reports))
        .union(north_star_metrics)
    )
