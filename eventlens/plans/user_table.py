"""A user table maintained from CDC records that may be duplicated or arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from eventlens.operators.sieve import bloom_prefilter
from eventlens.session import run_concurrently
from eventlens.sources.schemas import TABLE_SCHEMAS, USERS_SCHEMA
from eventlens.sources.stored import StoredTable

CHANGE_TYPES = ("upsert", "delete")
_USER_UPDATES_SCHEMA = TABLE_SCHEMAS["user_updates"]


class UserTable:
    """The latest change per user, ordered by ``changed_at`` with ``update_id`` as the tiebreaker.

    Deletes are kept as tombstones, so that a late-arriving older change cannot restore the user.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.users = StoredTable(
            spark, f"{folder}/users", _USER_UPDATES_SCHEMA, ["user_id"]
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", _USER_UPDATES_SCHEMA, ["update_id"]
        )

    def start_from(self, users: DataFrame) -> None:
        """Overwrite the table with an initial load, whose rows are superseded by any change."""
        null_cdc_columns = {
            name: lit(None)
            for name in _USER_UPDATES_SCHEMA.names
            if name not in USERS_SCHEMA.names
        }
        self.users.replace(users.withColumns(null_cdc_columns))

    def merge(self, changes: DataFrame) -> None:
        """Upsert each user's latest change if newer than the stored row; quarantine invalid ones."""
        is_known_type = col("change_type").isin(*CHANGE_TYPES).eqNullSafe(True)
        is_valid = col("user_id").isNotNull() & is_known_type
        ordering_key = struct("changed_at", "update_id")
        payload = struct(*changes.drop("user_id").columns)
        existing = bloom_prefilter(self.users.read(), changes, ["user_id"])
        latest_changes = (
            changes.filter(is_valid)
            .groupBy("user_id")
            .agg(max_by(payload, ordering_key).alias("change"))
            .select("user_id", "change.*")
            .join(
                existing.select("user_id", ordering_key.alias("stored")),
                "user_id",
                "left",
            )
            .filter(col("stored.update_id").isNull() | (ordering_key > col("stored")))
        )
        run_concurrently(
            self.spark,
            partial(self.users.upsert, latest_changes),
            partial(self.quarantine.upsert, changes.filter(~is_valid).distinct()),
        )

    def read(self) -> DataFrame:
        """Read all non-deleted users. ``last_update_id`` is null for users with no changes."""
        current_users = self.users.read().filter(
            ~col("change_type").eqNullSafe("delete")
        )
        return current_users.select(
            *USERS_SCHEMA.names, col("update_id").alias("last_update_id")
        )
