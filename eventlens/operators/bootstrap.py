"""Seeded bootstrap confidence intervals.

Users with the same outcome are interchangeable, so sampling users with replacement is exactly a
multinomial draw over the histogram of outcomes. Spark builds the histogram and tasks sample from
it, so a resample costs the same for a billion users as for a thousand.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    log2,
    pandas_udf,
    percentile,
    when,
    xxhash64,
)

from eventlens.functions.columns import named_struct, explode_structs
from eventlens.functions.ratios import safe_divide
from eventlens.operators.events import PURCHASE
from eventlens.operators.funnel import (
    STEPS,
    FunnelStep,
    funnel_user_stages,
    strict_step_conditions,
)
from eventlens.operators.revenue import lifetime_spend
from eventlens.session import materialize

# Spend is bucketed into this many bands per doubling, so 64-bit amounts give at most 1,009 bands.
_BANDS_PER_DOUBLING = 16
# Approximate number of bin counts (bins x resamples) that a task holds in memory at a time.
_DRAWS_PER_BATCH = 1_000_000


def _interval_quantiles(confidence: float) -> list[float]:
    return [(1 - confidence) / 2, (1 + confidence) / 2]


def funnel_bootstrap_intervals(
    events: DataFrame,
    users: DataFrame,
    by: str = "device",
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
    steps: Sequence[FunnelStep] = STEPS,
) -> DataFrame:
    """Return the share of each group's viewers who reach each strict funnel step, with its CI."""

    @pandas_udf("array<array<double>>")
    def compute_intervals(counts: pd.Series, group_seeds: pd.Series) -> pd.Series:
        def bootstrap_group(reached: np.ndarray, group_seed: int) -> list:
            n_viewers = reached[0]
            exit_counts = -np.diff(reached, append=0)
            rng = np.random.default_rng([seed, group_seed % 2**64])
            sampled_counts = rng.multinomial(
                n_viewers, exit_counts / n_viewers, size=resamples
            )
            conversion_rates = (n_viewers - sampled_counts.cumsum(axis=1)) / n_viewers
            return np.quantile(
                conversion_rates, _interval_quantiles(confidence), axis=0
            ).T.tolist()

        return pd.Series(map(bootstrap_group, counts, group_seeds))

    reached = col("reached")
    bounds = col("bounds")
    step_structs = (
        named_struct(
            step=lit(step.event),
            **{steps[0].reached: reached[0]},
            rate=safe_divide(reached[index + 1], reached[0]),
            ci_low=bounds[index][0],
            ci_high=bounds[index][1],
        )
        for index, step in enumerate(steps[1:])
    )
    return (
        funnel_user_stages(events, steps)
        .join(users.select("user_id", by), "user_id")
        .groupBy(by)
        .agg(array(*map(count_if, strict_step_conditions(steps))).alias("reached"))
        .withColumn("bounds", compute_intervals(reached, xxhash64(by)))
        .select(by, explode_structs(*step_structs))
    )


def revenue_share_bootstrap(
    events: DataFrame,
    top_pcts: Sequence[int] = (10, 30, 50),
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Return the revenue share of the top spenders, with its CI. Only positive spend counts.

    Every resample is re-ranked without a global sort. Draws are first allocated to spend bands.
    The number of draws ranked above each band is then known, so bands are processed independently.
    """
    band = floor(log2("revenue_cents") * _BANDS_PER_DOUBLING)
    histogram = materialize(
        lifetime_spend(events, purchase)
        .where(col("revenue_cents") > 0)
        .groupBy(band.alias("band"), "revenue_cents")
        .agg(count("*").alias("purchasers"))
    )
    band_sizes = dict(histogram.groupBy("band").sum("purchasers").collect())
    resampler = _BandResampler(band_sizes, top_pcts, resamples, seed)

    shares = (
        named_struct(
            top_pct=lit(pct),
            share=safe_divide(F.sum(col("top")[index]), F.sum("whole")),
        )
        for index, pct in enumerate(top_pcts)
    )
    is_observed = col("resample") == 0
    bounds = percentile(
        when(~is_observed, col("share")), _interval_quantiles(confidence)
    )
    return (
        histogram.repartition(
            events.sparkSession.sparkContext.defaultParallelism, "band"
        )
        .groupBy("band")
        .applyInPandas(
            lambda bins: resampler.spend_in_band(bins), _BandResampler.SCHEMA
        )
        .groupBy("resample")
        .agg(array(*shares).alias("shares"))
        .select("resample", inline("shares"))
        .groupBy("top_pct")
        .agg(
            F.max(when(is_observed, col("share"))).alias("revenue_share"),
            bounds[0].alias("ci_low"),
            bounds[1].alias("ci_high"),
        )
    )


class _BandResampler:
    """Allocates each resample's purchasers to spend bands. Resample 0 is the observed data."""

    SCHEMA = "resample int, top array<double>, whole double"

    def __init__(
        self,
        band_sizes: dict[int, int],
        top_pcts: Sequence[int],
        resamples: int,
        seed: int,
    ):
        self.seed = seed
        self.bands = sorted(band_sizes, reverse=True)
        observed_counts = np.array([band_sizes[band] for band in self.bands] or [1])
        n = observed_counts.sum()
        sampled_counts = np.random.default_rng(seed).multinomial(
            n, observed_counts / n, resamples
        )
        self.draws = np.vstack([observed_counts, sampled_counts])
        self.top_sizes = np.array([(n * pct + 99) // 100 for pct in top_pcts])

    def spend_in_band(self, bins: pd.DataFrame) -> pd.DataFrame:
        """Return one band's spend per resample, for each ``top`` group and in total (``whole``)."""
        bins = bins.sort_values("revenue_cents", ascending=False)
        spend = bins["revenue_cents"].to_numpy(float)
        purchasers = bins["purchasers"].to_numpy()
        band_index = self.bands.index(bins["band"].iloc[0])
        remaining_top_slots = self.top_sizes[:, None] - self.draws[:, :band_index].sum(
            axis=1
        )
        rng = np.random.default_rng([self.seed, band_index + 1])

        batches = []
        batch_size = max(1, _DRAWS_PER_BATCH // len(bins))
        for start in range(0, len(self.draws), batch_size):
            resample_ids = np.arange(start, min(start + batch_size, len(self.draws)))
            sampled_counts = rng.multinomial(
                self.draws[resample_ids, band_index], purchasers / purchasers.sum()
            )
            sampled_counts[resample_ids == 0] = purchasers
            n_ranked_above = sampled_counts.cumsum(axis=1) - sampled_counts
            top_counts = np.clip(
                remaining_top_slots[:, resample_ids, None] - n_ranked_above,
                0,
                sampled_counts,
            )
            top_spend = (top_counts * spend).sum(axis=2)
            total_spend = (sampled_counts * spend).sum(axis=1)
            batches.append(
                pd.DataFrame(
                    {
                        "resample": resample_ids,
                        "top": list(top_spend.T),
                        "whole": total_spend,
                    }
                )
            )
        return pd.concat(batches)
