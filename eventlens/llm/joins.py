"""Broadcast and salted join helpers for handling skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, explode, lit, pmod

# Maximum number of rows to broadcast: about 25 MB for a few fixed-width columns.
BROADCAST_ROWS = 250_000


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame with narrow rows is small enough to broadcast."""
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small DataFrame; return a larger one as is for a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a table with few rows per key.

    Rows are salted with a hash of the ``salt_by`` column, and ``table`` rows are replicated only
    for the salt values that occur with their key. ``df`` is scanned twice.
    """
    salted = _add_salt(df, salt_by)
    replicated = salted.select(*keys, "salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row using a salted join.

    Unlike a window function, this does not shuffle an entire group into one partition. Only rows
    in groups that satisfy ``having`` are returned. ``df`` is scanned twice.
    """
    salted = _add_salt(df, salt_by)
    groups = salted.groupBy(*keys).agg(*aggregates, collect_set("salt").alias("salt"))
    if having is not None:
        groups = groups.filter(having)
    return salted.join(
        groups.withColumn("salt", explode("salt")), [*keys, "salt"]
    ).drop("salt")


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("salt", pmod(F.hash(salt_by), lit(num_salts)))
