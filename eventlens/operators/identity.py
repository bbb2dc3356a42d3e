"""Cross-device identity resolution: map user ids to the person they belong to."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, pmod, xxhash64

from eventlens.operators.components import connected_components

# Number of salt buckets used to spread one person's ids during aggregation.
_NUM_SALTS = 1024


def resolve_linked_ids(links: DataFrame) -> DataFrame:
    """Return each linked id with the smallest id and the size of its connected component."""
    edges = links.select("user_id", "other_user_id")
    components = connected_components(
        edges.filter(col("user_id") != col("other_user_id"))
    )

    # Salt the key to avoid skew: a shared account can link a large fraction of all ids.
    salted = components.withColumn("salt", pmod(xxhash64("node"), lit(_NUM_SALTS)))
    component_window = Window.partitionBy("component")
    component_stats = salted.groupBy("component", "salt").agg(
        F.min(F.min("node")).over(component_window).alias("person_id"),
        F.sum(count("*")).over(component_window).alias("n_ids"),
    )
    resolved = salted.join(component_stats, ["component", "salt"])
    return resolved.select(col("node").alias("user_id"), "person_id", "n_ids")


def identity_resolution(links: DataFrame, users: DataFrame) -> DataFrame:
    """Map every id in ``users`` or ``links`` to its person, following links transitively."""
    linked_ids = links.select(explode(array("user_id", "other_user_id")))
    all_ids = users.select("user_id").union(linked_ids).dropna()
    singletons = all_ids.withColumns(
        {"person_id": col("user_id"), "n_ids": lit(1).cast("long")}
    )
    return (
        singletons.unionByName(resolve_linked_ids(links))
        .groupBy("user_id")
        .agg(F.min("person_id").alias("person_id"), F.max("n_ids").alias("n_ids"))
    )
