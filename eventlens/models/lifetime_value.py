"""Forecasts of purchases and value from the BG/NBD model (Fader, Hardie and Lee, 2005).

While active, a purchaser buys at a constant rate drawn from Gamma(r, alpha). After each repeat
purchase they churn permanently with a probability drawn from Beta(a, b). Time is in days, and
purchases on the same date count as one transaction.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    exp,
    least,
    lit,
    log1p,
    pandas_udf,
    when,
)

from eventlens.functions.columns import total
from eventlens.functions.ratios import safe_divide
from eventlens.models.vectors import ConvergenceError, WeightedVectors, distinct_vectors
from eventlens.operators.events import PURCHASE
from eventlens.operators.north_star import compute_daily_spend
from eventlens.session import materialize

HISTORY_COLUMNS = ("repeats", "span_days", "age_days")
# An optimizer has converged once a step would improve the mean log-likelihood by less than this.
TOLERANCE = 1e-6
MAX_PASSES = 1000

# The optimum can lie at zero or infinity, so the log-parameters are bounded.
_LOG_PARAM_BOUND = 18.0
_MAX_TRUST_RADIUS = 3.0
_FINITE_DIFFERENCE_STEP = 1e-5
# Initial values of (r, alpha, a, b), ranging from heterogeneous to homogeneous purchasers.
_INITIAL_PARAMS = (
    (0.3, 5, 2, 10),
    (1, 30, 0.5, 2),
    (1, 30, 0.1, 20),
    (3, 30, 0.3, 0.3),
    (100, 300, 0.01, 0.05),
)


class BgNbdParameters(NamedTuple):
    r: float
    alpha: float
    a: float
    b: float


def build_purchase_histories(
    daily_spend: DataFrame, as_of_date: Column | None = None
) -> DataFrame:
    """Return each purchaser's repeat transaction count, purchase span, age and mean spend.

    Span and age are the days from the first transaction to the last one and to ``as_of_date``.
    ``daily_spend`` is the output of :func:`compute_daily_spend`, and its latest date is the
    default for ``as_of_date``.
    """
    user_totals = materialize(
        daily_spend.groupBy("user_id").agg(
            count("*").alias("transactions"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )
    as_of_date = (
        user_totals.agg(F.max("last_date")).scalar()
        if as_of_date is None
        else as_of_date
    )
    return user_totals.where(col("user_id").isNotNull()).select(
        "user_id",
        (col("transactions") - 1).alias("repeats"),
        datediff("last_date", "first_date").cast("long").alias("span_days"),
        datediff(as_of_date, "first_date").cast("long").alias("age_days"),
        safe_divide("revenue_cents", "transactions").alias("mean_cents"),
    )


def lifetime_value_forecast(
    events: DataFrame, horizon_days: int = 90, purchase: str = PURCHASE
) -> DataFrame:
    """Forecast each purchaser's probability of being active, expected transactions and value."""
    return forecast_from_histories(
        build_purchase_histories(compute_daily_spend(events, purchase)), horizon_days
    )


def lifetime_value_backtest(
    events: DataFrame,
    holdout_days: int = 28,
    pool_from: int = 7,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Fit without the last ``holdout_days`` dates, and compare the forecast with their actuals.

    Returns one row per repeat count in the training period. Counts of ``pool_from`` or more are
    pooled into one row.
    """
    daily_spend = materialize(compute_daily_spend(events, purchase))
    cutoff = daily_spend.agg(date_sub(F.max("event_date"), holdout_days)).scalar()
    is_training = col("event_date") <= cutoff
    holdout_totals = (
        daily_spend.where(~is_training)
        .groupBy("user_id")
        .agg(count("*").alias("transactions"), F.sum("revenue_cents").alias("cents"))
    )
    return (
        forecast_from_histories(
            build_purchase_histories(daily_spend.where(is_training), cutoff),
            holdout_days,
        )
        .join(holdout_totals, "user_id", "left")
        .groupBy(least("repeats", lit(pool_from)).alias("repeats"))
        .agg(
            count("*").alias("n_users"),
            F.sum("expected_transactions").alias("expected_transactions"),
            total("transactions").alias("actual_transactions"),
            F.sum("expected_value_cents").alias("expected_value_cents"),
            total("cents").alias("actual_value_cents"),
        )
    )


def forecast_from_histories(histories: DataFrame, horizon_days: int) -> DataFrame:
    """Fit the model to the output of :func:`build_purchase_histories`, and score each row."""
    with distinct_vectors(histories, HISTORY_COLUMNS) as vectors:
        r, alpha, a, b = params = fit_parameters(vectors)

    @pandas_udf("double")
    def predict_if_active(repeats: pd.Series, age: pd.Series) -> pd.Series:
        pairs = zip(repeats, age)
        return pd.Series(
            [
                expected_transactions_if_active(params, *pair, horizon_days)
                for pair in pairs
            ]
        )

    repeats, span, age = map(col, HISTORY_COLUMNS)
    distinct_inputs = histories.select(repeats, age).distinct()
    predictions = distinct_inputs.withColumn(
        "if_active", predict_if_active(repeats, age)
    )
    inactivity_term = (r + repeats) * log1p((age - span) / (alpha + span))
    churn_odds = safe_divide(lit(a), b + (repeats - 1)) * exp(inactivity_term)
    return (
        histories.join(predictions, distinct_inputs.columns)
        .select(*histories.columns, "if_active")
        .withColumns({name: lit(value) for name, value in params._asdict().items()})
        .withColumn("p_alive", when(repeats > 0, 1 / (1 + churn_odds)).otherwise(1.0))
        .withColumn("expected_transactions", col("p_alive") * col("if_active"))
        .withColumn(
            "expected_value_cents", col("expected_transactions") * col("mean_cents")
        )
        .drop("mean_cents", "if_active")
    )


def expected_transactions_if_active(
    params: BgNbdParameters, repeats: int, age: int, horizon: int
) -> float:
    """Return the expected number of transactions of an active purchaser over the horizon.

    Without churn the count is negative binomial. Each transaction happens only if the purchaser
    did not churn after an earlier one. Unlike the closed form, this sum of positive terms is
    numerically stable for all parameters.
    """
    shape = params.r + repeats
    odds = horizon / (params.alpha + age)
    n_terms = shape * odds + 12 * np.sqrt(shape * odds * (1 + odds)) + 30 * (1 + odds)
    n = np.arange(int(n_terms))
    log_pmf_ratios = np.log((shape + n) / (n + 1)) - np.log1p(1 / odds)
    pmf = np.exp(np.cumsum(log_pmf_ratios) - shape * np.log1p(odds))
    retention = (params.b + repeats + n[:-1]) / (params.a + params.b + repeats + n[:-1])
    return float((pmf * np.cumsum(np.append(1, np.cumprod(retention)))).sum())


def fit_parameters(vectors: WeightedVectors) -> BgNbdParameters:
    """Estimate the parameters by maximum likelihood over all histories.

    The likelihood can have several local maxima, so multiple optimizers run from different
    initial values and share each distributed pass.
    """
    optimizers = [_TrustRegionOptimizer(np.log(start)) for start in _INITIAL_PARAMS]
    for _ in range(MAX_PASSES):
        active = [optimizer for optimizer in optimizers if not optimizer.is_done]
        if not active:
            best = max(optimizers, key=lambda optimizer: optimizer.height)
            return BgNbdParameters(*np.exp(best.point).tolist())
        n_users, *sums = vectors.total(
            partial(_evaluate_gradients, [optimizer.trial for optimizer in active])
        )
        for optimizer, terms in zip(
            active, np.reshape(sums, (-1, 5, 5)) / max(n_users, 1)
        ):
            gradient = terms[0, 1:]
            perturbed_gradients = terms[1:, 1:]
            optimizer.advance(
                terms[0, 0],
                gradient,
                (perturbed_gradients - gradient) / _FINITE_DIFFERENCE_STEP,
            )
    raise ConvergenceError(f"the likelihood was still rising after {MAX_PASSES} passes")


class _TrustRegionOptimizer:
    """Trust-region Newton ascent on the log-parameters."""

    def __init__(self, start: np.ndarray):
        self.point = self.trial = start
        self.height = -np.inf
        self.gradient = np.zeros(len(start))
        self.hessian = np.eye(len(start))
        self.radius = 1.0
        self.is_done = False

    def advance(
        self, objective: float, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        """Accept ``trial`` if its ``objective`` is an improvement, then propose the next trial."""
        if objective > self.height:
            self.point, self.height = self.trial, objective
            self.gradient, self.hessian = gradient, (hessian + hessian.T) / 2
            self.radius = min(self.radius * 1.5, _MAX_TRUST_RADIUS)
        else:
            self.radius = np.linalg.norm(self.trial - self.point) / 4
        eigenvalues, eigenvectors = np.linalg.eigh(self.hessian)
        ascent_direction = self.gradient @ eigenvectors / (np.abs(eigenvalues) + 1e-9)
        step = eigenvectors @ np.clip(ascent_direction, -self.radius, self.radius)
        self.trial = np.clip(self.point + step, -_LOG_PARAM_BOUND, _LOG_PARAM_BOUND)
        self.is_done = self.gradient @ (self.trial - self.point) < TOLERANCE


def _evaluate_gradients(
    points: list[np.ndarray], rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the user count, followed by the summed log-likelihoods and their gradients.

    These are evaluated at each point and at a finite-difference offset from it along each axis.
    """
    offsets = np.vstack([np.zeros(4), _FINITE_DIFFERENCE_STEP * np.eye(4)])
    param_sets = (
        BgNbdParameters(*np.exp(point + offset))
        for point in points
        for offset in offsets
    )
    sums = [
        (log_likelihood(params, rows) * weights).sum(axis=1) for params in param_sets
    ]
    return np.append(weights.sum(), sums)


def log_likelihood(params: BgNbdParameters, histories: np.ndarray) -> np.ndarray:
    """Return five rows: each history's log-likelihood, then its gradient in the log-parameters."""
    r, alpha, a, b = params
    repeats, span, age = histories.T
    repeat_counts = repeats.astype(int)
    j = np.arange(repeat_counts.max(initial=0))

    def sum_over_repeats(terms: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(terms))[repeat_counts]

    # Either the purchaser is still active, or they churned right after their last transaction.
    age_term = np.log1p(age / alpha)
    span_term = np.log1p(span / alpha)
    last_b = b + np.maximum(repeats - 1, 0)
    log_active = -(r + repeats) * age_term
    log_churned = np.where(
        repeats > 0, np.log(a / last_b) - (r + repeats) * span_term, -np.inf
    )
    log_marginal = np.logaddexp(log_active, log_churned)
    p_churned = np.exp(log_churned - log_marginal)
    exposure = (1 - p_churned) * age / (alpha + age) + p_churned * span / (alpha + span)
    return np.array(
        [
            sum_over_repeats(np.log((r + j) / alpha * (b + j) / (a + b + j)))
            + log_marginal,
            sum_over_repeats(r / (r + j))
            - r * ((1 - p_churned) * age_term + p_churned * span_term),
            (r + repeats) * exposure - repeats,
            p_churned - sum_over_repeats(a / (a + b + j)),
            sum_over_repeats(b / (b + j) - b / (a + b + j)) - p_churned * b / last_b,
        ]
    )
