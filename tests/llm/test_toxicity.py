"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic."""

import pytest

from eventlens.llm import queries, toxicity
from eventlens.llm.folding import normalize_words, folding_table
from eventlens.llm.tables import read
from eventlens.sources.tables import create_literal_df
from tests.llm.corpus import make_documents_df, random_words
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("M0R0N, $tup\u200bid!", "moron stupid"),
        ("mоrοn ｍｏｒｏｎ 𝐦𝐨𝐫𝐨𝐧", "moron moron moron"),
        ("ΜΟRΟΝ ТRАSΗ", "moron trash"),
        ("@name paid 455 in 2024!", "name paid 455 in 2024"),
        ("tr@sh id!ot café", "trash id1ot café"),
    ],
)
def test_normalizes_leetspeak_and_homoglyphs(text, folded):
    assert normalize_words(text, folding_table()) == folded.split()


def test_scores_are_length_normalized_and_skip_allowlisted_phrases(spark):
    lexicon = toxicity.Lexicon(
        {"Loser": 1.0, "trash": 0.5, "go away": 0.25}, ("trash can",), 0.01
    )
    # Each case is (text, total matched weight, word count).
    cases = [
        ("you 1o5er", 1.0, 2),
        ("closer losers", 0.0, 2),
        ("trash trash can, TRASH", 1.0, 4),
        ("go\n away loser", 1.25, 3),
        ("fine " * 300_000 + "loser", 1.0, 300_001),
        ("", 0.0, 0),
        (None, 0.0, 0),
    ]
    docs_df = make_documents_df(
        spark,
        [*((doc_id, case[0]) for doc_id, case in enumerate(cases)), (3, cases[3][0])],
    )
    actual = rows(toxicity.score_documents(docs_df, lexicon))
    assert len(actual) == len(cases) + 1
    for doc_id, score, predicted in actual:
        _, weight, word_count = cases[doc_id]
        density = weight / (word_count + 100)
        assert score == pytest.approx(density / (density + 0.01)) and predicted == (
            doc_id == 3
        )
    clean_df = toxicity.drop_toxic(docs_df, lexicon)
    assert clean_df.columns == docs_df.columns and clean_df.count() == len(cases) - 1


def test_fit_lexicon_learns_terms_and_ignores_duplicate_texts(spark):
    duplicate_text = " ".join([*random_words(999, 30), "grumbix"])
    toxic_texts = [
        " ".join([*random_words(i, 20), "grumbix", *random_words(-i, 20)])
        for i in range(1, 9)
    ]
    clean_texts = [
        " ".join([*random_words(i, 40), "clown", *random_words(i + 500, 5)])
        for i in range(100, 160)
    ]
    corpus = list(enumerate([*toxic_texts, *[duplicate_text] * 30, *clean_texts, None]))
    labels = [(doc_id, int(doc_id < 38)) for doc_id, _ in corpus] + [
        (0, 0),
        (None, 1),
        (50, None),
    ]
    lexicon = toxicity.fit_lexicon(
        make_documents_df(spark, corpus),
        create_literal_df(spark, labels, LABELS_SCHEMA),
    )
    assert lexicon.weights.keys() - toxicity.SEED_LEXICON.weights.keys() == {"grumbix"}
    assert "clown" not in lexicon.weights and lexicon.weights["idiot"] == pytest.approx(
        0.9
    )


def test_stem_matches_any_suffix_and_each_word_counts_once(spark):
    lexicon = toxicity.Lexicon(
        {"grumb*": 0.5, "grumbix": 1.0, "*": 1.0}, ("grumbl*",), 0.01
    )
    weights = {
        "grumb": 0.5,
        "GRUM8ERS": 0.5,
        "grumbix": 1.0,
        "grumbled": 0.0,
        "ungrumb": 0.0,
    }
    scored_df = toxicity.score_documents(
        make_documents_df(spark, list(enumerate(weights))), lexicon
    )
    expected = [weight / (weight + 0.01 * 101) for weight in weights.values()]
    assert [score for _, score, _ in sorted(rows(scored_df))] == pytest.approx(expected)


def test_fit_lexicon_learns_stem_of_rare_forms_unless_shared_with_clean_word(spark):
    suffixes = ["a", "en", "er", "ix", "os", "ung"]
    toxic_docs = [
        [*random_words(i, 20), f"grumb{suffix}", f"plain{suffix}"]
        for i, suffix in enumerate(suffixes)
    ]
    clean_docs = [[*random_words(i, 40), "plainly"] for i in range(100, 130)]
    corpus = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate([*toxic_docs, *clean_docs])
    ]
    labels_df = create_literal_df(
        spark,
        [(doc_id, int(doc_id < len(toxic_docs))) for doc_id, _ in corpus],
        LABELS_SCHEMA,
    )
    lexicon = toxicity.fit_lexicon(make_documents_df(spark, corpus), labels_df)
    assert {term for term in lexicon.weights if term.endswith("*")} == {"grumb*"}


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    results = scored_df.join(read(spark, data_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in results)
    assert true_positives / sum(row.toxic for row in results) > 0.9
    assert true_positives / sum(row.predicted for row in results) > 0.9


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        toxicity.fit_lexicon(empty_df, create_literal_df(spark, [], LABELS_SCHEMA))
        is toxicity.SEED_LEXICON
    )
    assert rows(toxicity.score_documents(empty_df)) == []
    scored_df = toxicity.score_documents(
        make_documents_df(spark, [(None, "idiot")]), toxicity.Lexicon({})
    )
    assert rows(scored_df) == [(None, 0.0, 0)]
