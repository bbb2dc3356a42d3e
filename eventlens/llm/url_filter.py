"""Allow or block URLs by rule, falling back to a trained model when no rule matches.

The model is a logistic regression on the hashed character n-grams of host and path.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    when,
    xxhash64,
)

from eventlens.functions.columns import named_struct
from eventlens.session import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlFeatures:
    """URL feature settings: the character n-gram lengths and the number of hash buckets.

    Disable ``top_level_domain`` if the labels cover only some TLDs, or it will dominate the model.
    """

    ngram_lengths: tuple[int, ...] = (3, 4, 5)
    buckets: int = 2**16
    top_level_domain: bool = True

    def add_to(self, parsed: DataFrame) -> DataFrame:
        """Add an L2-normalized ``features`` vector built from the ``host`` and ``path`` columns."""
        host = (
            col("host")
            if self.top_level_domain
            else regexp_replace("host", r"\.[^.]*$", "")
        )
        parts = {"host": host, "path": col("path")}
        ngrams = [
            _char_ngrams(*part, length)
            for part in parts.items()
            for length in self.ngram_lengths
        ]
        hashing_tf = HashingTF(
            numFeatures=self.buckets, binary=True, inputCol="grams", outputCol="tf"
        )
        hashed = hashing_tf.transform(parsed.withColumn("grams", concat(*ngrams)))
        return (
            Normalizer(inputCol="tf", outputCol="features")
            .transform(hashed)
            .drop("grams", "tf")
        )


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier.

    If the training data lacks either class, ``regression`` is None and all URLs score ``base_rate``.
    """

    regression: LogisticRegressionModel | None
    base_rate: float
    features: UrlFeatures = UrlFeatures()


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Build a training set of ``url`` and ``blocked`` from the pages that match a rule."""
    verdicts = _parse_urls(pages, "url").select(
        "url", _longest_matching_rule(rules)["verdict"].alias("verdict")
    )
    return verdicts.select("url", (col("verdict") == "block").alias("blocked")).dropna()


def fit_url_model(
    labelled: DataFrame,
    features: UrlFeatures = UrlFeatures(),
    max_examples: int = 20_000,
    reg_param: float = 1e-4,
) -> UrlModel:
    """Fit on at most ``max_examples`` distinct rows of ``url`` and ``blocked``, sampled by hash.

    Rows with a null are skipped. A model fitted on empty input allows every URL.
    """
    non_null = labelled.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna()
    sample = non_null.distinct().orderBy(xxhash64("url"), "label").limit(max_examples)
    examples = materialize(features.add_to(_parse_urls(sample, "label")))
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return UrlModel(None, base_rate)
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, tol=1e-4, maxIter=200
    )
    return UrlModel(estimator.fit(examples), base_rate, features)


def filter_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Classify each ``url`` as allowed or blocked.

    Returns one row per input row, with ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``block_score``. Other input columns are ignored.

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches,
    a score above 0.5 blocks the URL. A URL that is null or has no ``://`` is scored with an empty
    host and path.
    """
    parsed = _parse_urls(pages, "page_id")
    if model.regression:
        scored = model.regression.transform(model.features.add_to(parsed))
        scored = scored.withColumn(
            "block_score", vector_to_array(col("probability"))[1]
        )
    else:
        scored = parsed.withColumn("block_score", lit(model.base_rate))
    model_verdict = when(col("block_score") > 0.5, "block").otherwise("allow")
    return scored.withColumn("ruling", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", model_verdict).alias("verdict"),
        "block_score",
    )


def _parse_urls(urls: DataFrame, passthrough_column: str) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return urls.select(passthrough_column, host.alias("host"), path.alias("path"))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            named_struct(rule=lit(rule.host + rule.path), verdict=lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _char_ngrams(name: str, part: Column, length: int) -> Column:
    """Return a URL part's overlapping n-grams, with boundary markers and a ``name`` prefix."""
    padded = concat(lit("^"), part, lit("$"))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
    return transform(ngrams, lambda ngram: concat(lit(f"{name}:"), ngram))
