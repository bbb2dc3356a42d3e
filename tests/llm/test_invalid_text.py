"""Tests that operators tolerate invalid UTF-8, using synthetic corrupted text."""

from eventlens.llm import chat, language, toxicity
from eventlens.llm.substring_dedup import remove_repeated_passages
from tests.support import rows


def test_operators_decode_invalid_utf8_as_replacement_character(spark):
    invalid_text_expr = "concat('you ', cast(X'FF' AS STRING), ' idiot')"
    docs = spark.range(2).selectExpr(
        "id doc_id", f"{invalid_text_expr} text", "'en' lang", "int(id) toxic"
    )
    predicted = language.identify_languages(docs, language.fit_language_model(docs))
    assert rows(predicted) == [(0, "en", 1.0), (1, "en", 1.0)]
    assert toxicity.score_documents(docs, toxicity.fit_lexicon(docs, docs)).count() == 2
    assert toxicity.drop_toxic(docs).isEmpty()
    assert remove_repeated_passages(docs).first().text == "you � idiot"
    turns = docs.selectExpr("0L conv_id", "doc_id turn", "'assistant' role", "text")
    vocabulary = chat.load_vocabulary()
    audit = chat.audit_chats(chat.format_chats(turns, vocabulary), vocabulary)
    assert audit.first().loss_chars == 22
