"""Data quality checks for the reports. Failures are returned as rows for review, not raised."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    max_by,
    min_by,
)

from eventlens.functions.columns import named_struct, explode_structs, total
from eventlens.functions.ratios import safe_divide
from eventlens.models.segments import SEGMENT_NAMES

CHECKED_REPORTS = (
    "funnel_overall",
    "retention_weekly",
    "funnel_by_device",
    "revenue_concentration",
    "wpau_daily",
    "wpau_decomposition",
)


def _build_check_result(
    name: str, observed: Column, predicate: Callable[[Column], Column]
) -> Column:
    return named_struct(
        check_name=lit(name),
        observed=observed.cast("double"),
        passed=predicate(observed).eqNullSafe(True),
    )


def report_checks(
    reports: Mapping[str, DataFrame], expected_devices: int = 3
) -> DataFrame:
    """Return one row per check on the :data:`CHECKED_REPORTS`. A null metric fails its check."""
    viewed, carted, checkout, purchased = map(
        col, ("viewed", "carted", "checkout", "purchased")
    )
    min_drop_off = least(viewed - carted, carted - checkout, checkout - purchased)
    revenue_pct = col("pct_of_total_revenue")
    row_count = count("*")
    decile_gap = min_by(revenue_pct, "revenue_decile") - max_by(
        revenue_pct, "revenue_decile"
    )
    checks = {
        "funnel_overall": [
            _build_check_result("funnel_falls", F.min(min_drop_off), lambda x: x >= 0),
            _build_check_result(
                "cart_rate",
                F.min(safe_divide(carted, viewed)),
                lambda x: (x > 0.2) & (x < 0.5),
            ),
        ],
        "retention_weekly": [
            _build_check_result("retention_rows", row_count, lambda x: x > 0)
        ],
        "funnel_by_device": [
            _build_check_result(
                "device_rows", row_count, lambda x: x == expected_devices
            )
        ],
        "revenue_concentration": [
            _build_check_result(
                "shares_sum", F.sum(revenue_pct), lambda x: (x > 99) & (x < 101)
            ),
            _build_check_result("top_decile_lead", decile_gap, lambda x: x > 0),
        ],
        "wpau_daily": [
            _build_check_result(
                "buyer_dates",
                safe_divide(count_if(col("wpau") > 0), row_count),
                lambda x: x > 0.5,
            )
        ],
        "wpau_decomposition": [
            _build_check_result(
                "buyers_within_actives",
                F.min(col("wau") - col("wpau")),
                lambda x: x >= 0,
            )
        ],
    }
    results = (
        reports[name].agg(array(*checks[name]).alias("checks")).select(inline("checks"))
        for name in CHECKED_REPORTS
    )
    return reduce(DataFrame.union, results)


def cluster_cohort_checks(
    reports: Mapping[str, DataFrame],
    features: DataFrame,
    cohorts: DataFrame,
    k: int = 4,
    min_week0_pct: float = 90.0,
) -> DataFrame:
    """Three rules for ``engagement_segmentation``, and one per cohort for ``retention_weekly``.

    The clusters must hold all users of ``features``, number ``k`` and have known names. Nearly all
    of a cohort must be active in the week of their signup.
    """
    expected_users = features.agg(count("*")).scalar()
    row_count = count("*")
    is_invalid = ~col("segment").isin(*SEGMENT_NAMES).eqNullSafe(True)
    non_empty_count = count_if(col("n_users") >= 1)
    checks = array(
        _build_check_result(
            "clustered_users",
            total("n_users"),
            lambda x: (x > 0) & (x == expected_users),
        ),
        _build_check_result(
            "filled_clusters", non_empty_count, lambda x: (x == k) & (x == row_count)
        ),
        _build_check_result("invalid_names", count_if(is_invalid), lambda x: x == 0),
    )
    cluster_results = reports["engagement_segmentation"].agg(checks.alias("checks"))
    signup_weeks = reports["retention_weekly"].filter(col("week_offset") == 0)
    week0_pct = coalesce("retention_pct", lit(0.0))
    cohort_results = cohorts.join(signup_weeks, "cohort_week", "left").select(
        "cohort_week",
        explode_structs(
            _build_check_result(
                "week0_retention", week0_pct, lambda x: x >= min_week0_pct
            )
        ),
    )
    results = cluster_results.select(inline("checks")).unionByName(
        cohort_results, allowMissingColumns=True
    )
    return results.select("check_name", "cohort_week", "observed", "passed")
