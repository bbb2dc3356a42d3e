"""Versioned releases of the engagement segmentation, with stable cluster IDs across releases."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, get, lit

from eventlens.models.kmeans import MODEL_SCHEMA
from eventlens.models.matching import max_weight_matching
from eventlens.models.segments import cluster_names, profile_clusters, kmeans_segments
from eventlens.operators.engagement import engagement_features
from eventlens.operators.events import get_valid_events
from eventlens.session import materialize, run_concurrently
from eventlens.sources.files import HadoopFolder
from eventlens.sources.stored import StoredTable
from eventlens.sources.tables import read_table, replace_table, create_literal_df

_PARAMETERS_SCHEMA = "k int, seed bigint, as_of timestamp_ntz"


class SegmentRelease(NamedTuple):
    """A release's stored tables. ``model`` holds the centroids and feature scaling parameters."""

    assignments: DataFrame
    profiles: DataFrame
    model: DataFrame
    parameters: DataFrame


def get_latest_release(spark: SparkSession, folder: str) -> SegmentRelease | None:
    """Return the latest complete release, if any. Its ``parameters`` table is the commit marker."""
    for release_number in reversed(_started(spark, folder)):
        path = _path(folder, release_number)
        if StoredTable(spark, f"{path}/parameters").versions():
            return SegmentRelease(
                *(
                    read_table(spark, f"{path}/{name}")
                    for name in SegmentRelease._fields
                )
            )
    return None


def create_segment_release(
    events: DataFrame,
    folder: str,
    k: int = 4,
    seed: int = 0,
    as_of: datetime | None = None,
) -> SegmentRelease:
    """Cluster users on events up to ``as_of``, name the segments and write a new release.

    Cluster IDs from 0 to ``k`` - 1 are assigned so that as many users as possible keep their
    cluster ID from the previous release. Earlier releases are not modified.
    """
    spark = events.sparkSession
    assignments, model = kmeans_segments(
        engagement_features(get_valid_events(events, as_of)), k, seed
    )
    id_mapping = _align_cluster_ids(assignments, get_latest_release(spark, folder), k)
    aligned_id = get(lit(id_mapping), "cluster")
    assignments = assignments.withColumn("cluster", aligned_id)
    profiles = materialize(cluster_names(profile_clusters(assignments)))
    tables = {
        "assignments": assignments.join(
            broadcast(profiles.select("cluster", "segment")), "cluster"
        ),
        "profiles": profiles,
        "model": create_literal_df(spark, model.rows(), MODEL_SCHEMA).withColumn(
            "cluster", aligned_id
        ),
    }
    path = _path(folder, 1 + max(_started(spark, folder), default=0))
    write_tasks = (
        partial(replace_table, tables[name], f"{path}/{name}") for name in tables
    )
    run_concurrently(spark, *write_tasks)
    replace_table(
        create_literal_df(spark, [(k, seed, as_of)], _PARAMETERS_SCHEMA),
        f"{path}/parameters",
    )
    return get_latest_release(spark, folder)


def compare_segment_assignments(
    previous: SegmentRelease, current: SegmentRelease
) -> DataFrame:
    """Return each user's cluster and segment in both releases, null where the user is absent."""
    columns = ("user_id", "cluster", "segment")
    previous_df, current_df = (
        release.assignments.select(*columns) for release in (previous, current)
    )
    previous_df = previous_df.toDF("user_id", "previous_cluster", "previous_segment")
    return previous_df.join(current_df, "user_id", "full")


def _path(folder: str, release_number: int) -> str:
    return f"{folder}/release={release_number:06d}"


def _started(spark: SparkSession, folder: str) -> list[int]:
    name_parts = (name.partition("=") for name in HadoopFolder(spark, folder).names())
    return [int(value) for key, _, value in name_parts if key == "release"]


def _align_cluster_ids(
    assignments: DataFrame, previous: SegmentRelease | None, k: int
) -> list[int]:
    if previous is None:
        return list(range(k))
    previous_df = previous.assignments.select("user_id", col("cluster").alias("before"))
    joined = assignments.join(previous_df.filter(col("before") < k), "user_id")
    overlap = np.zeros((k, k), np.int64)
    for cluster_id, previous_id, user_count in (
        joined.groupBy("cluster", "before").count().collect()
    ):
        overlap[cluster_id, previous_id] = user_count
    return max_weight_matching(overlap).tolist()
