"""Mobile versus desktop conversion, adjusted by propensity score weighting."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    to_date,
    to_json,
    trunc,
    when,
)

from eventlens.functions.columns import named_struct
from eventlens.functions.ratios import safe_divide
from eventlens.operators.causal import build_device_subjects
from eventlens.operators.funnel import STEPS, FunnelStep
from eventlens.session import materialize

# Below this total weight, the device groups have no comparable users.
MIN_WEIGHT = 0.001
_NEAR_ZERO_TOLERANCE = 1e-6


def mobile_propensity_effect(
    events: DataFrame,
    users: DataFrame,
    by: Sequence[str] = ("country", "channel"),
    steps: Sequence[FunnelStep] = STEPS,
) -> DataFrame:
    """Return each device's first-session cart rate, raw and overlap-weighted (Li et al., 2018).

    An unpenalized logistic model predicts the device from the covariates ``by`` and the signup
    month. Each user is then weighted by their probability of being on the other device. Users with
    identical covariates are interchangeable, so the model is fitted to counts per stratum.
    """
    covariates = {name: col(name) for name in by}
    covariates["signup_month"] = trunc(to_date("signup_date"), "month")
    json_options = {"ignoreNullFields": "false"}
    levels = [
        to_json(named_struct(**{name: col(name)}), json_options) for name in covariates
    ]
    is_mobile = col("device") == "mobile"
    strata = materialize(
        build_device_subjects(events, users, steps)
        .withColumns(covariates)
        .groupBy("device", *covariates)
        .agg(count("*").alias("n_users"), count_if("carted").alias("n_carted"))
        .withColumns({"levels": array(*levels), "label": is_mobile.cast("double")})
    )

    weight_sum = F.sum(col("weight") * col("n_users"))
    adjusted_rate = safe_divide(F.sum(col("weight") * col("n_carted")), weight_sum)
    weighted_strata = _with_overlap_weights(strata)
    return weighted_strata.groupBy("device").agg(
        F.sum("n_users").alias("n_users"),
        safe_divide(F.sum("n_carted"), F.sum("n_users")).alias("cart_rate"),
        weight_sum.alias("weight_sum"),
        when(weight_sum >= MIN_WEIGHT, adjusted_rate).alias("adjusted_cart_rate"),
    )


def _with_overlap_weights(strata: DataFrame) -> DataFrame:
    """Add ``weight``, each row's fitted probability of the opposite label."""
    if strata.isEmpty():
        return strata.withColumn("weight", lit(0.0))
    encoder = CountVectorizer(
        inputCol="levels", outputCol="features", vocabSize=2**31 - 1
    )
    classifier = LogisticRegression(
        family="binomial", weightCol="n_users", maxIter=500, tol=1e-9
    )
    predictions = Pipeline(stages=[encoder, classifier]).fit(strata).transform(strata)
    weight = get(vector_to_array("probability"), 1 - col("label").cast("int"))

    # Under perfect separation the fit diverges, leaving the weight just above its limit of 0.
    has_one_device = count("*").over(Window.partitionBy("levels")) == 1
    is_separated = has_one_device & (weight < _NEAR_ZERO_TOLERANCE)
    return predictions.withColumn("weight", when(is_separated, 0.0).otherwise(weight))
