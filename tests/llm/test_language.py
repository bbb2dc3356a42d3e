"""Tests for language identification."""

import pytest

from eventlens.llm import language, queries
from eventlens.llm.tables import read
from eventlens.session import session_settings
from tests.llm.corpus import make_documents_df, random_words
from tests.support import FULL_SHUFFLE_SETTINGS, rows
from tests.test_scale import get_plan_nodes

SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic sentences.
TRAINING_ROWS = [
    (1, "the weather is nothing without the thinking", "en"),
    (2, "die Schule ist schön und die Zeitung ist schlecht", "de"),
    (3, "погода сегодня хорошая", "ru"),
    (4, "unlabelled words", None),
    (5, None, "fr"),
    (6, "123", "es"),
]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(make_documents_df(spark, TRAINING_ROWS, SCHEMA))


@pytest.fixture
def run_by_joins(spark, monkeypatch):
    """Check join-based scoring against an in-memory model and return the executed plan nodes."""

    def run(training_rows, texts) -> list:
        training_df = make_documents_df(spark, training_rows, SCHEMA)
        docs_df = make_documents_df(spark, enumerate(texts))
        in_memory_model = language.fit_language_model(training_df)
        expected = sorted(
            language.identify_languages(docs_df, in_memory_model).collect()
        )
        join_model = language.fit_language_model(training_df, max_features=4)
        captured_dfs = []
        original_materialize = language.materialize
        monkeypatch.setattr(
            language,
            "materialize",
            lambda df: captured_dfs.append(df) or original_materialize(df),
        )
        with session_settings(spark, FULL_SHUFFLE_SETTINGS):
            captured_dfs.append(language.identify_languages(docs_df, join_model))
            actual = sorted(captured_dfs[-1].collect())
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        assert [row.score for row in actual] == pytest.approx(
            [row.score for row in expected]
        )
        return [
            node
            for df in captured_dfs
            for node in get_plan_nodes(df._jdf.queryExecution().executedPlan())
        ]

    return run


def test_held_out_accuracy(spark, datasets):
    predictions_df = queries.language_id(spark, datasets["sf0.01"]).filter("held_out")
    results = predictions_df.join(
        read(spark, datasets["sf0.01"], "documents"), "doc_id"
    ).collect()
    assert len(results) > 200 and all(0 <= row.score <= 1 for row in results)
    assert sum(row.lang == row.lang_pred for row in results) / len(results) > 0.97


def test_backoff_prefers_whole_word_then_longest_known_ngrams(model):
    assert model.languages == ["de", "en", "ru"]
    assert model.evidence("weather") == [model.rows[0]["weather"]]
    assert model.evidence("xxschu") == [model.rows[4]["schu"]]
    assert model.evidence("xöx") == [model.rows[1]["ö"]]
    assert model.evidence("語") == []


def test_edge_case_rows(spark, model):
    cases = [
        ("THE weather", "en"),
        ("Schulzeitung", "de"),
        ("хорошо", "ru"),
        ("the " * 1000 + "die " * 200_000, "de"),
        ("語", "de"),
        *((text, "und") for text in (None, "", "12 + 3", "\u0301")),
    ]
    corpus = [
        *((doc_id, text) for doc_id, (text, _) in enumerate(cases)),
        (0, "THE weather"),
    ]
    actual = rows(language.identify_languages(make_documents_df(spark, corpus), model))
    assert len(actual) == len(corpus)
    for doc_id, lang, score in actual:
        assert lang == cases[doc_id][1] and (score == 0) == (lang == "und")


@pytest.mark.parametrize("max_features", [300_000, 2])
def test_rare_word_in_high_resource_language_stays_in_vocabulary(spark, max_features):
    training_rows = [(1, "the " * 400_000 + "zeitgeist", "en"), (2, "zeit geist", "de")]
    fitted_model = language.fit_language_model(
        make_documents_df(spark, training_rows, SCHEMA), max_features=max_features
    )
    predictions_df = language.identify_languages(
        make_documents_df(spark, [(1, "zeitgeist")]), fitted_model
    )
    assert predictions_df.first().lang_pred == "en"


def test_join_based_scores_match_in_memory_model(spark, model, monkeypatch):
    monkeypatch.setattr(language, "BROADCAST_ROWS", 150)
    texts = [
        "THE weather ist",
        "Schulzeitung xöx xthx",
        "хорошо 語 𠀀the𠀀",
        "語",
        "12",
        "",
        None,
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (1, texts[1]), (None, "die xschx " * 2)]
    )
    join_model = language.fit_language_model(
        make_documents_df(spark, TRAINING_ROWS, SCHEMA), max_features=4
    )
    assert model.table is None and len(join_model.log_frequency) == 4
    expected, actual = (
        language.identify_languages(docs_df, language_model).orderBy("doc_id").collect()
        for language_model in (model, join_model)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected]
    )


def test_each_known_word_occurrence_is_shuffled_once(run_by_joins):
    english, german = (" ".join(random_words(seed, 500)) for seed in (1, 2))
    nodes = run_by_joins(
        [(1, english, "en"), (2, german, "de")], [f"{english} {german}"] * 20
    )
    shuffle_metrics = (
        node.metrics() for node in nodes if node.nodeName() == "Exchange"
    )
    records_written = sum(
        metrics.apply("shuffleRecordsWritten").value() for metrics in shuffle_metrics
    )
    assert 20_000 < records_written < 25_000


def test_frequent_unknown_word_triggers_skew_join(spark, run_by_joins):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, skew_settings):
        nodes = run_by_joins(TRAINING_ROWS, ["the Schulzeitung Schulzeitung"] * 5000)
    assert [node.nodeName() for node in nodes].count("SortMergeJoin(skew=true)") == 2


def test_empty_input(spark, model):
    empty_df = make_documents_df(spark, [], SCHEMA)
    assert rows(language.identify_languages(empty_df, model)) == []
    empty_model = language.fit_language_model(empty_df)
    predictions_df = language.identify_languages(
        make_documents_df(spark, [(None, "text")]), empty_model
    )
    assert rows(predictions_df) == [(None, "und", 0.0)]
