"""Language identification by word-first backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary (OOV)
words back off to their longest known character n-grams. Each text is assigned the language with
the highest total score.

The model retains all counted features. If there are too many to send to each task, only the most
frequent words are kept in memory, and the rest are scored by joining to the full feature table.
"""

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    transform,
    when,
    zeroifnull,
)

from eventlens.llm.documents import valid_utf8_text
from eventlens.llm.joins import BROADCAST_ROWS, broadcast_if_small, salted_join
from eventlens.llm.text import build_translation_table, translate
from eventlens.session import materialize, session_settings

UNDETERMINED = "und"

# Feature order reserved for whole words; character n-grams use orders 1 and up.
_WORD = 0
# Maximum size of the in-memory score matrix (features x languages): 128 MB.
_MAX_CELLS = 32_000_000
# A feature unseen in a language scores this far below the rarest feature's log frequency.
_ABSENCE_PENALTY = 2.0
_TEXTS_AT_ONCE = 2000
_COUNTS = "lang string, order int, feature string, n bigint"
_GUESS = "struct<lang_pred: string, score: double>"
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log frequencies of words and character n-grams.

    ``log_frequency[rows[order][feature]]`` has one value for each of ``languages``. If the model
    is too large for memory, that matrix covers only frequent words, and ``table`` contains the
    ``scores`` for every ``order`` and ``feature``.
    """

    languages: list[str]
    rows: list[dict[str, int]]
    log_frequency: np.ndarray
    table: DataFrame | None = None

    def evidence(self, word: str) -> list[int]:
        """Return the row indices for a word, backing off to its longest known n-grams if OOV."""
        if word in self.rows[_WORD]:
            return [self.rows[_WORD][word]]
        for order in range(len(self.rows) - 1, 0, -1):
            vocab = self.rows[order]
            if row_indices := [
                vocab[ngram] for ngram in _iter_ngrams(word, order) if ngram in vocab
            ]:
                return row_indices
        return []

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Return a words x languages matrix of mean feature log frequencies (0 if none match)."""
        rows_per_word = [self.evidence(word) for word in words]
        counts = np.array([len(row_indices) for row_indices in rows_per_word], np.int64)
        row_indices = np.array(
            [row for row_indices in rows_per_word for row in row_indices], np.int64
        )
        word_indices = np.repeat(np.arange(len(words)), counts)
        sums = _sum_rows_by_group(
            self.log_frequency, row_indices, word_indices, len(words)
        )
        return sums / np.maximum(counts, 1)[:, None]


def fit_language_model(
    labelled_df: DataFrame, max_ngram_order: int = 4, max_features: int = 300_000
) -> LanguageModel:
    """Fit a model by counting the words and character n-grams in ``text`` for each ``lang``.

    Duplicate rows are counted; rows with a null text or language are ignored. The model retains
    all features. ``max_features`` limits how many are kept in memory and affects only
    performance.
    """
    texts = labelled_df.select("lang", valid_utf8_text()).dropna()
    word_counts = _materialize_and_release_shuffles(
        _sum_feature_counts(
            texts.mapInArrow(partial(_count_words, _build_letter_table()), _COUNTS)
        )
    )
    ngram_counts = _materialize_and_release_shuffles(
        _sum_feature_counts(
            word_counts.mapInArrow(partial(_count_ngrams, max_ngram_order), _COUNTS)
        )
    )
    counts = word_counts.union(ngram_counts)
    totals = _materialize_and_release_shuffles(
        counts.groupBy("lang", "order").agg(
            F.sum("n").alias("total"), F.min("n").alias("least")
        )
    )
    min_frequencies = dict(
        totals.groupBy("lang").agg(F.min(col("least") / col("total"))).collect()
    )
    languages = sorted(min_frequencies)
    unseen_score = (
        float(np.log(min(min_frequencies.values(), default=1))) - _ABSENCE_PENALTY
    )
    log_frequency = log(col("n") / col("total"))
    observed_scores = [
        F.max(when(col("lang") == lang, log_frequency)) for lang in languages
    ]
    scores = array(*(coalesce(score, lit(unseen_score)) for score in observed_scores))
    table = _materialize_and_release_shuffles(
        counts.join(broadcast_if_small(totals), ["lang", "order"])
        .groupBy("order", "feature")
        .agg(scores.cast("array<float>").alias("scores"))
    )
    limit = min(max_features, _MAX_CELLS // max(len(languages), 1))
    if table.count() <= limit:
        return LanguageModel(
            languages, *_collect_model_table(table, len(languages), max_ngram_order)
        )
    ranked_words = table.filter(col("order") == _WORD).orderBy(
        array_max("scores").desc(), "feature"
    )
    in_memory_features = _collect_model_table(
        ranked_words.limit(limit), len(languages), max_ngram_order
    )
    return LanguageModel(languages, *in_memory_features, table)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language as ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    model was fitted on empty data. Ties are broken by language name in ascending order. Returns
    one row per input row; the prediction depends only on ``text``.
    """
    if model.table is not None:
        return _identify_with_joins(documents, model)
    letters = _build_letter_table()

    @arrow_udf(_GUESS)
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_batch(model, letters, batch)
                for batch in _iter_text_slices(texts)
            ]
        )

    prediction = _undetermined_prediction()
    if model.languages:
        prediction = when(_has_letter(), predict(valid_utf8_text())).otherwise(
            prediction
        )
    return documents.select("doc_id", prediction.alias("guess")).select(
        "doc_id", "guess.*"
    )


def _identify_with_joins(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict languages by scoring in-memory words during the scan and the rest with joins."""
    letters = _build_letter_table()
    in_memory_model = replace(model, table=None)
    languages = model.languages
    num_languages = len(model.languages)

    @arrow_udf("struct<sums: array<double>, length: int, others: array<string>>")
    def score_in_memory(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _sum_in_memory_scores(in_memory_model, letters, batch)
                for batch in _iter_text_slices(texts)
            ]
        )

    @arrow_udf(_GUESS)
    def select_language(sums: pa.Array, word_counts: pa.Array) -> pa.Array:
        return _select_best_language(
            languages,
            sums.flatten().to_numpy().reshape(-1, num_languages),
            word_counts.to_numpy(),
        )

    partial_scores = _materialize_and_release_shuffles(
        documents.select(
            "doc_id",
            _has_letter().alias("lettered"),
            score_in_memory(valid_utf8_text()),
        )
        .toDF("doc_id", "lettered", "scan")
        .select(
            monotonically_increasing_id().alias("row"), "doc_id", "lettered", "scan.*"
        )
    )
    joined_scores = _sum_joined_scores(
        partial_scores.select("row", explode("others").alias("word")), model
    )
    sums = array(
        *(col("sums")[i] + zeroifnull(col("added")[i]) for i in range(num_languages))
    )
    prediction = when(col("lettered"), select_language(sums, "length")).otherwise(
        _undetermined_prediction()
    )
    predictions = partial_scores.join(joined_scores, "row", "left").select(
        "doc_id", prediction.alias("guess")
    )
    return predictions.select("doc_id", "guess.*")


def _sum_joined_scores(occurrences: DataFrame, model: LanguageModel) -> DataFrame:
    """Sum the scores of all ``word`` occurrences for each ``row`` into an ``added`` column.

    The occurrences are shuffled once, and adaptive query execution handles join skew from very
    frequent words. In-vocabulary words are aggregated directly after the join; only OOV words
    back off to n-grams.
    """
    sums = array(*(F.sum(col("scores")[i]) for i in range(len(model.languages))))
    partial_sums = _materialize_and_release_shuffles(
        occurrences.join(
            _select_ngram_order(model, _WORD).toDF("word", "scores"), "word", "left"
        )
        .groupBy("row", when(col("scores").isNull(), col("word")).alias("word"))
        .agg(sums.alias("scores"), count("*").alias("n"))
    )
    in_vocab = partial_sums.filter("word IS NULL")
    oov = partial_sums.filter("word IS NOT NULL").drop("scores")
    oov_scores = oov.join(
        _compute_ngram_scores(oov.select("word").distinct(), model), "word"
    )
    weighted_scores = transform("scores", lambda score: score.cast("double") * col("n"))
    scored = in_vocab.select("row", "scores").union(
        oov_scores.select("row", weighted_scores)
    )
    return _materialize_and_release_shuffles(
        scored.groupBy("row").agg(sums.alias("added"))
    )


def _compute_ngram_scores(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute backoff ``scores`` for each ``word`` with at least one n-gram in the model table."""
    means = array(*(avg(col("scores")[i]) for i in range(len(model.languages))))
    unscored = words.withColumn("scores", lit(None).cast("array<float>"))
    # Words can be very long, so key the exploded n-grams by a surrogate ID instead.
    backoff_steps = [
        _materialize_and_release_shuffles(
            unscored.withColumn("id", monotonically_increasing_id())
        )
    ]
    for order in range(len(model.rows) - 1, 0, -1):
        remaining = backoff_steps[-1].filter("scores IS NULL")
        if remaining.isEmpty():
            break
        padded = concat(lit(" "), "word", lit(" ")) if order > 1 else col("word")
        ngrams = regexp_extract_all(padded, lit(f"(?=(.{{{order}}}))."))
        word_ngrams = remaining.select("id", explode(ngrams).alias("feature"))
        ngram_scores = _select_ngram_order(model, order)
        if ngram_scores.count() * len(model.languages) <= BROADCAST_ROWS:
            matched = word_ngrams.join(broadcast(ngram_scores), "feature")
        else:
            matched = salted_join(word_ngrams, ngram_scores, ["feature"], "id")
        word_scores = matched.groupBy("id").agg(
            means.cast("array<float>").alias("scores")
        )
        backoff_steps.append(
            _materialize_and_release_shuffles(
                remaining.drop("scores").join(word_scores, "id", "left")
            )
        )
    return (
        reduce(DataFrame.unionByName, backoff_steps)
        .filter("scores IS NOT NULL")
        .drop("id")
    )


def _select_ngram_order(model: LanguageModel, order: int) -> DataFrame:
    return model.table.filter(col("order") == order).select("feature", "scores")


def _materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and let Spark clean up its shuffle files, which are not reused."""
    with session_settings(df.sparkSession, _RELEASE_SHUFFLES):
        return materialize(df)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _undetermined_prediction() -> Column:
    return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))


def _iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts.slice(start, _TEXTS_AT_ONCE)
        for start in range(0, len(texts), _TEXTS_AT_ONCE)
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a translation table that lowercases letters and marks and maps the rest to spaces."""
    return build_translation_table(
        lambda c: c.lower()[0] if unicodedata.category(c)[0] in "LM" else " "
    )


def _iter_ngrams(word: str, order: int) -> Iterator[str]:
    padded = f" {word} " if order > 1 else word
    return (padded[start : start + order] for start in range(len(padded) - order + 1))


def _sum_feature_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "order", "feature").agg(F.sum("n").alias("n"))


def _count_words(
    letters: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = defaultdict(Counter)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            counts[lang, _WORD].update(translate(text.as_py(), letters).split())
        yield from _counts_to_batches(counts)


def _count_ngrams(
    longest: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = defaultdict(Counter)
        for word in batch.to_pylist():
            for order in range(1, longest + 1):
                ngram_counts = counts[word["lang"], order]
                for ngram in _iter_ngrams(word["feature"], order):
                    ngram_counts[ngram] += word["n"]
        yield from _counts_to_batches(counts)


def _counts_to_batches(
    counts: dict[tuple[str, int], Counter],
) -> Iterator[pa.RecordBatch]:
    for (lang, order), features in counts.items():
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(features)),
                "order": np.full(len(features), order, np.int32),
                "feature": pa.array(features.keys(), pa.string()),
                "n": pa.array(features.values(), pa.int64()),
            }
        )


def _collect_model_table(
    table: DataFrame, num_languages: int, max_ngram_order: int
) -> tuple[list[dict], np.ndarray]:
    """Collect a size-bounded table to the driver as a model's ``rows`` and ``log_frequency``."""
    orders, features, scores = table.toArrow().columns
    rows = [{} for _ in range(max_ngram_order + 1)]
    entries = zip(orders.to_pylist(), features.to_pylist(), strict=True)
    for row, (order, feature) in enumerate(entries):
        rows[order][feature] = row
    return rows, pc.list_flatten(scores).to_numpy().reshape(len(scores), num_languages)


def _sum_rows_by_group(
    table: np.ndarray, row_indices: np.ndarray, group_ids: np.ndarray, size: int
) -> np.ndarray:
    """Sum the selected rows of ``table`` by group ID, returning one row for each of ``size`` groups."""
    return np.column_stack(
        [np.bincount(group_ids, column[row_indices], size) for column in table.T]
    )


def _tokenize_texts(letters: np.ndarray, texts: pa.Array) -> pa.ListArray:
    normalized = pa.array([translate(text.as_py(), letters).strip() for text in texts])
    return pc.ascii_split_whitespace(normalized)


def _predict_batch(
    model: LanguageModel, letters: np.ndarray, texts: pa.Array
) -> pa.Array:
    words = _tokenize_texts(letters, texts)
    encoded = words.flatten().dictionary_encode()
    scores = model.word_scores(encoded.dictionary.to_pylist())
    text_indices = pc.list_parent_indices(words).to_numpy()
    sums = _sum_rows_by_group(
        scores, encoded.indices.to_numpy(), text_indices, len(texts)
    )
    return _select_best_language(
        model.languages, sums, words.value_lengths().to_numpy()
    )


def _sum_in_memory_scores(
    model: LanguageModel, letters: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Return each text's score sums for in-memory words, its word count and its unscored words."""
    words = _tokenize_texts(letters, texts)
    vocab = model.rows[_WORD]
    encoded = words.flatten().dictionary_encode()
    text_indices = pc.list_parent_indices(words).to_numpy()
    row_indices = np.array(
        [vocab.get(word, -1) for word in encoded.dictionary.to_pylist()], np.int64
    )
    row_indices = row_indices[encoded.indices.to_numpy()]
    is_in_memory = row_indices >= 0
    sums = _sum_rows_by_group(
        model.log_frequency,
        row_indices[is_in_memory],
        text_indices[is_in_memory],
        len(texts),
    )
    offsets = np.searchsorted(
        text_indices[~is_in_memory], np.arange(len(texts) + 1)
    ).astype(np.int32)
    unscored_words = pa.ListArray.from_arrays(
        offsets, words.flatten().filter(~is_in_memory)
    )
    fields = [
        pa.array(sums.tolist(), pa.list_(pa.float64())),
        words.value_lengths(),
        unscored_words,
    ]
    return pa.StructArray.from_arrays(fields, ["sums", "length", "others"])


def _select_best_language(
    languages: list[str], sums: np.ndarray, word_counts: np.ndarray
) -> pa.Array:
    # Words in a text are not independent, so confidence grows with the square root of the word count.
    logits = (sums - sums.max(axis=1, keepdims=True)) / np.sqrt(word_counts)[:, None]
    best_language = pa.array(languages).take(sums.argmax(axis=1))
    confidence = pa.array(1 / np.exp(logits).sum(axis=1))
    return pa.StructArray.from_arrays(
        [best_language, confidence], ["lang_pred", "score"]
    )
