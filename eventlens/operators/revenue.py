"""Revenue distribution across purchasers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from eventlens.functions.columns import total
from eventlens.functions.ratios import cents_to_dollars, rounded_percent
from eventlens.operators.events import PURCHASE, has_event_name, get_valid_events
from eventlens.operators.ranking import with_ntiles
from eventlens.session import materialize


def lifetime_spend(events: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Return each purchaser's total ``revenue_cents``, including negative amounts."""
    purchases = get_valid_events(events).filter(has_event_name(purchase))
    return purchases.groupBy("user_id").agg(
        total("revenue_cents").alias("revenue_cents")
    )


def revenue_deciles(
    events: DataFrame, tiles: int = 10, purchase: str = PURCHASE
) -> DataFrame:
    """Bucket purchasers into equal-sized tiles by descending spend, breaking ties by ``user_id``."""
    spend = materialize(lifetime_spend(events, purchase))
    return with_ntiles(spend, {"revenue_decile": -col("revenue_cents")}, tiles)


def revenue_concentration(
    events: DataFrame, tiles: int = 10, purchase: str = PURCHASE
) -> DataFrame:
    """Compute each spend decile's revenue, share of total revenue and cumulative share."""
    total_cents = F.sum("cents").over(Window.partitionBy())
    cumulative_cents = F.sum("cents").over(Window.orderBy("revenue_decile"))
    return (
        revenue_deciles(events, tiles, purchase)
        .groupBy("revenue_decile")
        .agg(count("*").alias("n_users"), F.sum("revenue_cents").alias("cents"))
        .select(
            "revenue_decile",
            "n_users",
            cents_to_dollars("cents").alias("decile_revenue_dollars"),
            rounded_percent("cents", total_cents).alias("pct_of_total_revenue"),
            rounded_percent(cumulative_cents, total_cents).alias("cumulative_pct"),
        )
        .orderBy("revenue_decile")
    )
