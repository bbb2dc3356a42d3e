"""Recency, frequency and monetary (RFM) scores of purchasers.

Scores are equal-sized tiles, so equal values can get different scores. Ties are broken by
ascending ``user_id``, which makes every score deterministic.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    datediff,
    desc,
    greatest,
    least,
    lit,
    max_by,
    percentile_approx,
    struct,
    to_date,
    unix_date,
    when,
)

from eventlens.functions.columns import alias_columns
from eventlens.operators.events import (
    PURCHASE,
    VIEW,
    buyer_id,
    days_ago,
    event_weight,
    has_event_name,
    purchase_cents,
    as_of_date,
    get_valid_events,
)
from eventlens.operators.ranking import with_ntiles
from eventlens.operators.sieve import bloom_prefilter
from eventlens.session import materialize

# Maps each score column to the measure it is computed from.
SCORES = {
    "r_score": "recency_days",
    "f_score": "frequency",
    "m_score": "monetary_cents",
}
MEASURES = tuple(SCORES.values())


def _purchase_aggregates(
    purchase: str, condition: Column, prefix: str = "", weight: Column | int = 1
) -> list[Column]:
    """Build aggregates over the events matching ``condition``; all are null if none match."""
    return [
        F.max(when(condition, col("event_time"))).alias(f"{prefix}last_purchase_at"),
        F.sum(when(condition, weight)).alias(f"{prefix}frequency"),
        F.sum(when(condition, purchase_cents(purchase))).alias(
            f"{prefix}monetary_cents"
        ),
    ]


def purchase_totals(
    events: DataFrame, as_of: datetime | None = None, purchase: str = PURCHASE
) -> DataFrame:
    """Return each purchaser's last purchase time, purchase count and spend. Supports streaming.

    An extra row with a null ``user_id`` holds the time of the latest non-purchase event.
    """
    aggregates = _purchase_aggregates(purchase, lit(True), weight=event_weight(events))
    return get_valid_events(events, as_of).groupBy(buyer_id(purchase)).agg(*aggregates)


def with_recency(totals: DataFrame, prefixes: Sequence[str] = ("",)) -> DataFrame:
    """Filter materialized :func:`purchase_totals` to purchasers and add their recency in days."""
    epoch_days = {
        f"{p}recency_days": unix_date(to_date(f"{p}last_purchase_at")) for p in prefixes
    }
    latest = totals.agg(
        *(F.max(day).alias(name) for name, day in epoch_days.items())
    ).first()
    recency_cols = {
        name: lit(latest[name]).cast("long") - day for name, day in epoch_days.items()
    }
    return totals.filter(col("user_id").isNotNull()).withColumns(recency_cols)


def rfm_base(
    events: DataFrame, as_of: datetime | None = None, purchase: str = PURCHASE
) -> DataFrame:
    """Return each purchaser's calendar days since last purchase, purchase count and spend."""
    totals = materialize(purchase_totals(events, as_of, purchase))
    if as_of is None:
        return with_recency(totals).select("user_id", *MEASURES)
    recency = datediff(as_of_date(events, as_of), to_date("last_purchase_at")).cast(
        "long"
    )
    purchasers = totals.filter(col("user_id").isNotNull())
    return purchasers.withColumn("recency_days", recency).select("user_id", *MEASURES)


def _with_rfm_scores(
    base: DataFrame, tiles: int, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    orderings = {
        p + score: col(p + SCORES[score]) for p in prefixes for score in SCORES
    }
    scored = with_ntiles(base, orderings, tiles)
    for prefix in prefixes:
        segment_code = concat(*(col(prefix + score).cast("string") for score in SCORES))
        scored = scored.withColumn(
            f"{prefix}r_score", tiles + 1 - col(f"{prefix}r_score")
        )
        scored = scored.withColumn(f"{prefix}rfm_segment", segment_code)
    return scored


def rfm_scores(
    events: DataFrame,
    tiles: int = 5,
    as_of: datetime | None = None,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Return :func:`rfm_base` with a score per measure (higher is better) and the segment code."""
    return _with_rfm_scores(rfm_base(events, as_of, purchase), tiles)


def rfm_top(
    events: DataFrame,
    n: int = 100,
    as_of: datetime | None = None,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Return the top ``n`` purchasers by recency, then frequency, then monetary score."""
    scores = rfm_scores(events, as_of=as_of, purchase=purchase)
    return scores.orderBy(*map(desc, SCORES), "user_id").limit(n)


def rfm_named_segments(
    events: DataFrame, as_of: datetime | None = None, purchase: str = PURCHASE
) -> DataFrame:
    """Label each purchaser ``champions`` (all quintiles 4 or 5), ``lost`` (all 1) or ``other``."""
    segment_name = (
        when(least(*SCORES) >= 4, "champions")
        .when(greatest(*SCORES) == 1, "lost")
        .otherwise("other")
    )
    scores = rfm_scores(events, as_of=as_of, purchase=purchase)
    return scores.select("user_id", "rfm_segment", segment_name.alias("rfm_name"))


def rfm_scores_approx(
    events: DataFrame,
    tiles: int = 5,
    accuracy: int = 10_000,
    as_of: datetime | None = None,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Compute RFM scores from approximate quantiles, without a sort. Equal values score equally."""
    base = rfm_base(events, as_of, purchase)
    score_inputs = {score: col(measure) for score, measure in SCORES.items()}
    score_inputs["r_score"] = -score_inputs["r_score"]
    probabilities = [tile / tiles for tile in range(1, tiles)]
    quantiles = {
        score: percentile_approx(score_inputs[score], probabilities, accuracy)
        for score in SCORES
    }
    thresholds = base.agg(*alias_columns(quantiles)).first()

    def compute_score(score: str) -> Column:
        exceeded = (
            (score_inputs[score] > threshold).cast("int")
            for threshold in thresholds[score] or ()
        )
        return sum(exceeded, lit(1)).cast("long")

    return base.withColumns({score: compute_score(score) for score in SCORES})


def rfm_segment_migration(
    events: DataFrame,
    days: int = 28,
    tiles: int = 5,
    as_of: datetime | None = None,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Count purchasers by their RFM segment ``days`` ago and now.

    The earlier segment is scored only on events up to that time, and is null for new purchasers.
    """
    totals = materialize(
        get_valid_events(events, as_of)
        .withColumn("is_earlier", col("event_time") <= days_ago(events, days, as_of))
        .groupBy(buyer_id(purchase))
        .agg(
            *_purchase_aggregates(purchase, col("is_earlier"), "from_"),
            *_purchase_aggregates(purchase, lit(True), "to_"),
        )
    )
    prefixes = ("from_", "to_")
    return (
        _with_rfm_scores(with_recency(totals, prefixes), tiles, prefixes)
        .groupBy(
            *(
                col(f"{prefix}rfm_segment").alias(f"{prefix}segment")
                for prefix in prefixes
            )
        )
        .agg(count("*").alias("n_users"))
    )


def rfm_tenure_trajectory(
    events: DataFrame,
    users: DataFrame,
    days: int = 28,
    tiles: int = 5,
    as_of: datetime | None = None,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Return each purchaser's tenure tile and their recency trend versus ``days`` ago.

    Tenure is measured from signup, falling back to the user's first event if signup is unknown.
    """
    last_date = as_of_date(events, as_of)
    age = col("age")
    is_purchase = has_event_name(purchase)
    tenure = coalesce(datediff(last_date, to_date("signup_date")), "first_event_age")
    purchasers = materialize(
        get_valid_events(events, as_of)
        .withColumn("age", datediff(last_date, "event_date").cast("long"))
        .groupBy("user_id")
        .agg(
            F.max(age).alias("first_event_age"),
            F.min(when(is_purchase, age)).alias("recency_days"),
            F.min(when(is_purchase & (age >= days), age - days)).alias(
                "earlier_recency_days"
            ),
        )
        .filter(col("recency_days").isNotNull())
        .join(users.select("user_id", "signup_date"), "user_id", "left")
        .select(
            "user_id",
            tenure.alias("tenure_days"),
            "recency_days",
            "earlier_recency_days",
        )
    )
    recency = col("recency_days")
    prev_recency = col("earlier_recency_days")
    trend = (
        when(prev_recency.isNull(), "new")
        .when(recency < prev_recency, "improving")
        .when(recency == prev_recency, "steady")
        .otherwise("worsening")
    )
    scored = with_ntiles(purchasers, {"t_score": col("tenure_days")}, tiles)
    return scored.select(
        "user_id", "tenure_days", "t_score", recency, prev_recency, trend.alias("trend")
    )


def reengagement_audience(
    events: DataFrame,
    users: DataFrame,
    min_m_score: int = 4,
    max_r_score: int = 2,
    as_of: datetime | None = None,
    view: str = VIEW,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Return lapsed high spenders present in ``users``, each with a product for retargeting.

    The product is the most recently viewed one they never bought; ties go to the smallest id.
    """
    lapsed = rfm_scores(events, as_of=as_of, purchase=purchase).filter(
        (col("m_score") >= min_m_score) & (col("r_score") <= max_r_score)
    )
    product = col("product_id")
    viewed_at = col("viewed_at")
    viewed_not_bought = (
        product.isNotNull() & viewed_at.isNotNull() & col("bought_on").isNull()
    )
    sort_key = when(viewed_not_bought, struct(viewed_at, bitwise_not(product)))
    user_activity = (
        bloom_prefilter(get_valid_events(events, as_of), lapsed, ["user_id"])
        .groupBy("user_id", product)
        .agg(
            F.max("event_date").alias("active_on"),
            F.max(when(has_event_name(purchase), col("event_date"))).alias("bought_on"),
            F.max(when(has_event_name(view), col("event_time"))).alias("viewed_at"),
        )
        .groupBy("user_id")
        .agg(
            datediff(F.max("active_on"), F.max("bought_on")).alias("days_lingered"),
            max_by(product, sort_key).alias("product_id"),
        )
    )
    days_inactive = (col("recency_days") - col("days_lingered")).alias("days_inactive")
    return (
        lapsed.join(user_activity, "user_id")
        .join(users.select("user_id", "country", "device"), "user_id")
        .select(
            "user_id",
            "country",
            "device",
            "recency_days",
            "monetary_cents",
            days_inactive,
            product,
        )
    )
