"""Streaming detection of abandoned carts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventlens.functions.columns import explode_range
from eventlens.functions.dates import to_interval, moment, time_bucket, start_of_week
from eventlens.operators.events import (
    CART,
    MAX_DELAY,
    PURCHASE,
    has_event_name,
    is_late_arriving,
    is_valid_event,
)
from eventlens.session import materialize
from eventlens.sources.schemas import DATE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from eventlens.streaming.job import StreamJob

PURCHASE_WINDOW = timedelta(hours=24)
_CART_EVENTS_SCHEMA = build_schema(
    user_id=LONG, product_id=LONG, event_name=STRING, event_time=TIMESTAMP_NTZ
)


def find_abandoned_carts(
    carts_df: DataFrame, purchases_df: DataFrame, within: timedelta
) -> DataFrame:
    """Return carts whose user did not buy the product in the next ``within`` (bounds exclusive).

    Purchases are aggregated into time buckets of width ``within``. A cart converts if and only if
    the last purchase in its bucket is after it, or the first purchase in the next bucket is inside
    its window. Each cart therefore joins to at most two rows.
    """
    event_time = col("event_time")
    item_keys = ["user_id", "product_id"]
    bucket = time_bucket(event_time, within)
    purchase_buckets_df = (
        purchases_df.groupBy(*item_keys, bucket.alias("own_slot"))
        .agg(F.min(event_time).alias("first_at"), F.max(event_time).alias("last_at"))
        .withColumn("slot", explode_range(col("own_slot") - 1, col("own_slot")))
    )
    key_conditions = [
        col(f"cart.{name}") == col(f"bought.{name}") for name in (*item_keys, "slot")
    ]
    time_conditions = [
        col("last_at") > event_time,
        col("first_at") < event_time + to_interval(within),
    ]
    return (
        carts_df.withColumn("slot", bucket)
        .alias("cart")
        .join(
            purchase_buckets_df.alias("bought"),
            key_conditions + time_conditions,
            "left_anti",
        )
        .select(*item_keys, event_time.alias("carted_at"))
    )


class AbandonedCarts(StreamJob):
    """Append each abandoned cart to ``triggers`` once a matching purchase can no longer arrive.

    Events delayed by more than ``max_delay`` are dropped, so a cart is finalized once the latest
    arrival time is ``within + max_delay`` past its event time. ``open_items`` holds the cart and
    purchase events newer than that watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: timedelta = PURCHASE_WINDOW,
        max_delay: timedelta = MAX_DELAY,
        cart: str = CART,
        purchase: str = PURCHASE,
    ):
        super().__init__(spark, folder)
        self.within = within
        self.max_delay = max_delay
        self.cart = cart
        self.purchase = purchase
        self.open_items = self._table("open_items", _CART_EVENTS_SCHEMA)
        self.triggers = self._dated(
            "triggers",
            build_schema(
                user_id=LONG, product_id=LONG, carted_at=TIMESTAMP_NTZ, week=DATE
            ),
            "week",
        )

    def transform(self, events_df: DataFrame) -> DataFrame:
        return events_df.select(*_CART_EVENTS_SCHEMA.names, "received_at")

    def store(self, batch_df: DataFrame, label: str) -> None:
        max_received_at = batch_df.agg(F.max("received_at")).first()[0]
        if max_received_at is None:
            return
        new_events_df = (
            batch_df.filter(
                is_valid_event()
                & col("product_id").isNotNull()
                & ~is_late_arriving(self.max_delay)
            )
            .filter(col("event_name").isin(self.cart, self.purchase))
            .select(*_CART_EVENTS_SCHEMA.names)
        )
        state_df = materialize(self.open_items.read().union(new_events_df).distinct())
        is_expired = col("event_time") <= moment(max_received_at) - to_interval(
            self.within + self.max_delay
        )
        expired_carts_df = state_df.filter(has_event_name(self.cart) & is_expired)
        purchases_df = state_df.filter(has_event_name(self.purchase))
        abandoned_df = find_abandoned_carts(expired_carts_df, purchases_df, self.within)
        self.triggers.append(
            abandoned_df.withColumn("week", start_of_week("carted_at")), label
        )
        self.open_items.replace(state_df.filter(~is_expired), label)

    def result(self) -> DataFrame:
        return self.triggers.read().drop("week")
