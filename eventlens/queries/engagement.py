"""User engagement, segmentation and churn queries."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from eventlens.models import audience, churn, density, mixture, scaling, segments
from eventlens.models.kmeans import MODEL_SCHEMA, KMeansModel
from eventlens.operators import engagement, rfm
from eventlens.operators.events import get_latest_event_time
from eventlens.plans.releases import create_segment_release, compare_segment_assignments
from eventlens.queries.inputs import read_events, read_users
from eventlens.queries.shared_sql import (
    FEATURES_CTE,
    LOG_CTE,
    percent_sql,
    rounded_percent_sql,
)
from eventlens.session import run_concurrently, create_scratch_dir
from eventlens.sources.tables import replace_table, create_literal_df


def active_days(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count each user's distinct active dates in the last 28 days."""
    return engagement.active_days(read_events(spark, data_dir, as_of))


ACTIVE_DAYS_SQL = f"""
WITH {FEATURES_CTE}
SELECT user_id, count(DISTINCT day) AS active_days_in_28 FROM recent GROUP BY ALL"""


def power_user_curve(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count users by number of active days, to show whether there is a tail of power users."""
    return engagement.power_user_curve(read_events(spark, data_dir, as_of))


POWER_USER_CURVE_SQL = f"""
WITH actives AS ({ACTIVE_DAYS_SQL})
SELECT active_days_in_28 AS l_value, count(*) AS users,
       {rounded_percent_sql("count(*)", "(SELECT count(*) FROM actives)")} AS pct_of_active_users
FROM actives GROUP BY 1"""


def power_user_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-day and 28-day power user curves per date, to track growth in the tail."""
    return engagement.power_user_trend(read_events(spark, data_dir))


POWER_USER_TREND_SQL = f"""
WITH {LOG_CTE},
windows AS (SELECT DISTINCT day AS report_date, unnest([7, 28]) AS window_days FROM log),
levels AS (
    SELECT report_date, window_days, user_id, count(*) AS l_value
    FROM windows JOIN (SELECT DISTINCT user_id, day FROM log)
      ON day <= report_date AND day > report_date - window_days
    GROUP BY ALL
)
SELECT report_date, window_days, l_value, count(*) AS users,
       {percent_sql("count(*)", "sum(count(*)) OVER (PARTITION BY report_date, window_days)")}
           AS pct_of_active_users
FROM levels GROUP BY 1, 2, 3"""


def engagement_features(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the 28-day segmentation features: views, active days, purchases and revenue."""
    return engagement.engagement_features(read_events(spark, data_dir, as_of))


ENGAGEMENT_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Z-score the engagement features and write the means and standard deviations to ``scaling``."""
    base_dir = output_dir or create_scratch_dir(spark)
    features = engagement_features(spark, data_dir)
    scaled, scaler = scaling.standardize_features(features, engagement.FEATURES)
    replace_table(scaler.to_frame(spark), f"{base_dir}/scaling")
    return scaled


_Z_SCORES = ", ".join(
    f"coalesce(({x} - avg({x}) OVER ()) / nullif(stddev_pop({x}) OVER (), 0), 0) AS z_{x}"
    for x in engagement.FEATURES
)
STANDARDIZE_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT *, {_Z_SCORES} FROM features"


def kmeans_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 4,
    seed: int = 0,
    as_of: datetime | None = None,
) -> DataFrame:
    """Cluster recent viewers with k-means and write centroids and scaling to ``kmeans_model``."""
    base_dir = output_dir or create_scratch_dir(spark)
    assignments, model = segments.kmeans_segments(
        engagement_features(spark, data_dir, as_of), k, seed
    )
    model.save(spark, f"{base_dir}/kmeans_model")
    return assignments


def cluster_profile(
    spark: SparkSession,
    data_dir: str,
    k: int = 4,
    seed: int = 0,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the size and mean feature values of each engagement cluster."""
    assignments, _ = segments.kmeans_segments(
        engagement_features(spark, data_dir, as_of), k, seed
    )
    return segments.profile_clusters(assignments)


def cluster_names(
    spark: SparkSession,
    data_dir: str,
    k: int = 4,
    seed: int = 0,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the cluster profiles with a business name for each, without writing any tables."""
    return segments.cluster_names(cluster_profile(spark, data_dir, k, seed, as_of))


def engagement_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 4,
    seed: int = 0,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return named engagement segment profiles and write the model and ``user_clusters``."""
    base_dir = output_dir or create_scratch_dir(spark)
    assignments = kmeans_segments(spark, data_dir, base_dir, k, seed, as_of)
    assignments = replace_table(assignments, f"{base_dir}/user_clusters")
    return segments.cluster_names(segments.profile_clusters(assignments))


def rfm_cluster_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate RFM segments and clusters to validate both, and write ``memberships``."""
    base_dir = output_dir or create_scratch_dir(spark)
    rfm_segments, cluster_assignments = run_concurrently(
        spark,
        lambda: rfm.rfm_named_segments(read_events(spark, data_dir)),
        lambda: kmeans_segments(spark, data_dir, base_dir),
    )
    memberships = segments.join_segment_memberships(rfm_segments, cluster_assignments)
    return segments.rfm_cluster_overlap(
        replace_table(memberships, f"{base_dir}/memberships")
    )


def _save_models(
    spark: SparkSession, models: Mapping[int, KMeansModel], key: str, path: str
) -> None:
    rows = (
        (model_id, *row) for model_id, model in models.items() for row in model.rows()
    )
    replace_table(create_literal_df(spark, rows, f"{key} int, {MODEL_SCHEMA}"), path)


def kmeans_choose_k(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Compute elbow and silhouette metrics for k from 2 to 8 and write ``centres_by_k``."""
    base_dir = output_dir or create_scratch_dir(spark)
    metrics, models = segments.kmeans_choose_k(
        engagement_features(spark, data_dir), seed=seed
    )
    _save_models(spark, models, "k", f"{base_dir}/centres_by_k")
    return metrics


def kmeans_stability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Measure cluster stability across random initializations and write ``centres_by_run``."""
    base_dir = output_dir or create_scratch_dir(spark)
    metrics, models = segments.kmeans_stability(
        engagement_features(spark, data_dir), k, seed
    )
    _save_models(spark, models, "run_no", f"{base_dir}/centres_by_run")
    return metrics


def gaussian_mixture_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Soft-cluster users with a Gaussian mixture model, which suits heavy-tailed features.

    Writes ``mixture`` and ``mixture_scaling``.
    """
    base_dir = output_dir or create_scratch_dir(spark)
    assignments, model = mixture.gaussian_mixture_segments(
        engagement_features(spark, data_dir)
    )
    replace_table(model.to_frame(spark), f"{base_dir}/mixture")
    replace_table(model.scaling.to_frame(spark), f"{base_dir}/mixture_scaling")
    return assignments.select("user_id", "component", "probabilities")


def density_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users with density-based clustering, labelling the long tail as noise."""
    return density.density_segments(engagement_features(spark, data_dir))


def churn_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest 28-day churn predictions for active users.

    Writes ``churn_predictions`` and ``churn_by_cluster``.
    """
    base_dir = output_dir or create_scratch_dir(spark)
    predictions = churn.churn_prediction(
        read_events(spark, data_dir), read_users(spark, data_dir)
    )
    predictions = replace_table(predictions, f"{base_dir}/churn_predictions")
    replace_table(churn.churn_by_cluster(predictions), f"{base_dir}/churn_by_cluster")
    return predictions


def churn_target_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Split the recoverable cluster with the highest churn risk into experiment arms.

    Writes ``experiment_arms`` and ``cluster_risks``.
    """
    base_dir = output_dir or create_scratch_dir(spark)
    events = read_events(spark, data_dir)
    users = read_users(spark, data_dir)
    members, cluster_risks = audience.churn_target_audience(events, users, seed=seed)
    arm_assignments = members.dropna(subset="arm").select(
        "user_id", "arm", "active_days_28d"
    )
    replace_table(arm_assignments, f"{base_dir}/experiment_arms")
    replace_table(cluster_risks, f"{base_dir}/cluster_risks")
    return members


def segmentation_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 4,
    seed: int = 0,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write a segment release with IDs aligned to the previous one and return its profiles."""
    base_dir = output_dir or create_scratch_dir(spark)
    return create_segment_release(
        read_events(spark, data_dir), base_dir, k, seed, as_of
    ).profiles


def segmentation_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    seed: int = 1,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write segment releases as of 28 days ago and now, and compare their user assignments."""
    base_dir = output_dir or create_scratch_dir(spark)
    events = read_events(spark, data_dir, as_of)
    previous_as_of = (get_latest_event_time(events) or datetime.max) - timedelta(
        days=28
    )
    return compare_segment_assignments(
        *(
            create_segment_release(events, base_dir, k, seed, cutoff)
            for cutoff in (previous_as_of, as_of)
        )
    )
