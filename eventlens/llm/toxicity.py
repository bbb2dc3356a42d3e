"""Score toxicity with a weighted lexicon.

Text is normalized, then a single Aho-Corasick pass matches all terms and exception phrases, as
whole words or stems. A text's density is the total weight of the terms outside exception phrases,
divided by its length. A lexicon can be written by hand or learned from labelled documents in any
language.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    lit,
    make_valid_utf8,
    median,
    substring,
    try_divide,
    when,
    xxhash64,
)

from eventlens.functions.columns import total
from eventlens.llm.documents import valid_utf8_text
from eventlens.llm.folding import (
    normalize_words,
    folding_table,
    generate_spelling_variants,
)
from eventlens.llm.text import hash_shingles, hash_words
from eventlens.session import materialize
from eventlens.sources.tables import create_literal_df

# Added to every word count so that a single match cannot inflate the density of a short text.
_SMOOTHING_WORDS = 100
# The prior assumes this many toxic terms in the vocabulary, capped at 1% of it.
_EXPECTED_TERMS = 200
_MAX_PRIOR = 0.01
# Factor by which a toxic term multiplies the odds that its document is toxic.
_LIFT = 200
_MIN_WEIGHT = 0.25
# Words below this weight are aggregated by stem if several of their forms occur in toxic documents.
_HIGH_CONFIDENCE_WEIGHT = 0.99
_STEM_LENGTH = 5
_MIN_STEM_FORMS = 3


@dataclass(frozen=True)
class Lexicon:
    """Term weights (at most 1), exception phrases, and the density threshold that scores 0.5.

    A term is a word or phrase, and a trailing ``*`` matches any suffix. If several terms start at
    the same word, only the highest weight counts.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    threshold: float = 0.005


# Common English insults, context-dependent insults, and benign phrases that contain them.
_INSULTS = (
    "asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scumbag"
)
_AMBIGUOUS_INSULTS = (
    "clown creep disgusting dumb filth fool freak garbage jerk loser losers pathetic scum stupid "
    "trash ugly vermin worthless"
)
_BENIGN_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "freak accident",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "scope creep",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "ugly duckling",
)
SEED_LEXICON = Lexicon(
    dict.fromkeys([*_INSULTS.split(), "kill yourself"], 0.9)
    | dict.fromkeys([*_AMBIGUOUS_INSULTS.split(), "shut up"], 0.4),
    _BENIGN_PHRASES,
)


def toxicity_score(text: Column | str, lexicon: Lexicon = SEED_LEXICON) -> Column:
    """Score a text from 0 to 1: 0.5 at the lexicon's threshold, and 0 if null or empty."""
    return 1 - lexicon.threshold / (
        _toxic_term_density(text, lexicon) + lexicon.threshold
    )


def score_documents(documents: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5) for each row.

    Scores depend only on ``text``, so duplicate rows get the same score. Empty input returns an
    empty DataFrame.
    """
    scored = documents.select("doc_id", toxicity_score("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Keep the documents that score below 0.5, with all their columns and without a shuffle."""
    return documents.filter(toxicity_score("text", lexicon) < 0.5)


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = SEED_LEXICON,
    max_examples_per_class: int = 20_000,
    max_terms: int = 10_000,
) -> Lexicon:
    """Extend and reweight ``seed_lexicon`` using documents with a ``toxic`` flag in ``labels``.

    A word's weight is the posterior probability that it is a toxic term, given the documents it
    occurs in. Word forms too rare to estimate individually are aggregated by stem.

    At most ``max_examples_per_class`` documents per label are sampled, by a hash of their id. Null
    labels and ids are skipped, and an id with conflicting labels is treated as toxic. If either
    class has no words, ``seed_lexicon`` is returned unchanged.
    """
    sample = broadcast(_sample_labels(labels, max_examples_per_class))
    examples = materialize(
        documents.select("doc_id", valid_utf8_text()).join(sample, "doc_id")
    )
    contexts = examples.mapInArrow(
        partial(_extract_word_contexts, folding_table()),
        "term string, context bigint, toxic boolean",
    )
    counts = materialize(
        contexts.distinct()
        .groupBy("term")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
    )
    n_toxic, n_clean, n_terms = counts.agg(
        total("toxic"), total("clean"), count("*")
    ).first()
    if not (n_toxic and n_clean):
        return seed_lexicon
    prior = min(_EXPECTED_TERMS / n_terms, _MAX_PRIOR)
    weights = _compute_posterior_weights(counts, n_toxic / n_clean, seed_lexicon, prior)
    ranked_terms = weights.filter(col("weight") >= _MIN_WEIGHT).orderBy(
        desc("weight"), "term"
    )
    learned = replace(
        seed_lexicon, weights=dict(ranked_terms.limit(max_terms).collect())
    )
    return replace(learned, threshold=_fit_threshold(examples, learned))


def _toxic_term_density(text: Column | str, lexicon: Lexicon) -> Column:
    table = folding_table()

    @arrow_udf("double")
    def density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(lexicon, table)
        for texts in batches:
            word_lists = (normalize_words(text.as_py(), table) for text in texts)
            yield pa.array(
                [_compute_weighted_density(automaton, words) for words in word_lists],
                pa.float64(),
            )

    return density(make_valid_utf8(text))


def _normalize_term(term: str, table: np.ndarray) -> str:
    return " ".join(normalize_words(term, table)) + "*" * term.endswith("*")


def _build_automaton(lexicon: Lexicon, table: np.ndarray) -> ahocorasick.Automaton:
    """Map each space-delimited pattern to its length and weight, which is None for exceptions."""
    automaton = ahocorasick.Automaton()
    for phrase, weight in {
        **lexicon.weights,
        **dict.fromkeys(lexicon.exceptions),
    }.items():
        for spelling in generate_spelling_variants(_normalize_term(phrase, table)):
            if (pattern := f" {spelling} ".removesuffix("* ")).strip():
                automaton.add_word(pattern, (len(pattern), weight))
    automaton.make_automaton()
    return automaton


def _compute_weighted_density(
    automaton: ahocorasick.Automaton, words: list[str]
) -> float:
    if not len(automaton):
        return 0.0
    matches = automaton.iter(f" {' '.join(words)} ")
    # Sort by start offset, longest first, so that an exception precedes the terms it contains.
    spans = sorted((end - length, -end, weight) for end, (length, weight) in matches)
    max_weights, exception_end = {}, -1
    for start, neg_end, weight in spans:
        if weight is None:
            exception_end = max(exception_end, -neg_end)
        elif -neg_end > exception_end:
            max_weights[start] = max(weight, max_weights.get(start, weight))
    return sum(max_weights.values()) / (len(words) + _SMOOTHING_WORDS)


def _sample_labels(labels: DataFrame, max_per_class: int) -> DataFrame:
    non_null = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    deduplicated = non_null.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic, clean = (
        deduplicated.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (True, False)
    )
    return materialize(toxic.union(clean))


def _extract_word_contexts(
    table: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct words with a hash of the context of their last occurrence.

    Counting distinct contexts instead of documents means duplicates and boilerplate count once.
    """
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = " ".join(normalize_words(text.as_py(), table)).encode().split()
            contexts = hash_shingles(hash_words([b"", *words, b""]), 3).view(np.int64)
            last_index = dict(zip(words, range(len(words)), strict=True))
            yield pa.record_batch(
                {
                    "term": pa.array(last_index.keys(), pa.string()),
                    "context": contexts[list(last_index.values())],
                    "toxic": pa.repeat(toxic, len(last_index)),
                }
            )


def _compute_posterior_weights(
    counts: DataFrame, base_odds: float, seed_lexicon: Lexicon, default_prior: float
) -> DataFrame:
    """Compute the posterior probability that each term is toxic, using Bayes' rule.

    A neutral term occurs in toxic documents at ``base_odds``, and a toxic term at ``_LIFT`` times
    those odds.
    """
    table = folding_table()
    priors = {
        _normalize_term(term, table): p for term, p in seed_lexicon.weights.items()
    }
    priors_df = create_literal_df(
        counts.sparkSession, priors.items(), "term string, prior double"
    )
    terms = counts.join(priors_df, "term", "full").fillna(
        {"toxic": 0, "clean": 0, "prior": default_prior}
    )
    clean_log_ratio = math.log((1 + base_odds) / (1 + _LIFT * base_odds))
    toxic_log_ratio = math.log(_LIFT) + clean_log_ratio
    log_likelihood_ratio = (
        col("toxic") * toxic_log_ratio + col("clean") * clean_log_ratio
    )
    prior = col("prior")
    posterior = try_divide(prior, prior + (1 - prior) * exp(-log_likelihood_ratio))
    weight = when(prior < 1, posterior).otherwise(prior)
    stems = _aggregate_by_stem(terms.filter(weight < _HIGH_CONFIDENCE_WEIGHT)).join(
        priors_df, "term", "anti"
    )
    candidates = terms.unionByName(stems.withColumn("prior", lit(default_prior)))
    return candidates.select("term", weight.alias("weight"))


def _aggregate_by_stem(word_counts: DataFrame) -> DataFrame:
    """Sum word counts by prefix, so that a frequent clean word lowers the weight of its stem."""
    stem = concat(substring("term", 1, _STEM_LENGTH), lit("*")).alias("term")
    stem_counts = word_counts.groupBy(stem).agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        count_if(col("toxic") > 0).alias("forms"),
    )
    return stem_counts.filter(col("forms") >= _MIN_STEM_FORMS).drop("forms")


def _fit_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the midpoint of the two classes' median densities.

    The midpoint is taken on the square-root scale, which stabilizes the variance of counts.
    """
    densities = examples.select(
        "toxic", _toxic_term_density("text", lexicon).alias("density")
    )
    is_toxic_match = col("toxic") & (col("density") > 0)
    toxic_median, clean_median = densities.agg(
        median(when(is_toxic_match, col("density"))),
        median(when(~col("toxic"), col("density"))),
    ).first()
    return (
        ((math.sqrt(toxic_median) + math.sqrt(clean_median)) / 2) ** 2
        if toxic_median
        else lexicon.threshold
    )
