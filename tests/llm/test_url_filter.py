"""Tests for rule-based and model-based URL filtering. All URLs are synthetic."""

from eventlens.llm import queries, url_filter
from eventlens.sources.tables import create_literal_df
from tests.llm.corpus import make_documents_df, random_words
from tests.support import assert_same_rows, rows

PAGES = "page_id bigint, url string"
LABELLED = "url string, blocked boolean"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/fr/" + "x" * 500_000
    cases = [
        (
            "http://A.Example.COM/en/X?q=/#",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "s://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?x=http://a.net/es/", "example.com", "", None, "block"),
        ("://É.net:80/es/a\nb#c", "É.net:80", "/es/a\nb", None, "block"),
        (f"http://net{long_path}", "net", long_path, "net/fr/", "block"),
        *((url, "", "", None, "block") for url in ("example.com/en/", "", None, None)),
    ]
    pages_df = make_documents_df(spark, [(None, case[0]) for case in cases], PAGES)
    verdicts_df = url_filter.filter_urls(
        pages_df, url_filter.UrlModel(None, 1.0), queries.URL_RULES
    )
    assert_same_rows(rows(verdicts_df), [(None, *case[1:], 1.0) for case in cases])


def test_held_out_accuracy(spark):
    def make_url(seed):
        host, page = random_words(seed, 2)
        variants = [f"{host}casino.org/{page}", f"{host}.org/{page}/crack"]
        variants += [f"{host}.org/casino/{page}", f"{host}.org/{page}"]
        return f"http://{variants[seed % 4]}"

    training_rows = [(make_url(i), i % 4 < 2) for i in range(300)] + [
        (None, True),
        ("x", None),
    ]
    model = url_filter.fit_url_model(create_literal_df(spark, training_rows, LABELLED))
    held_out_rows = [(i, make_url(i)) for i in range(300, 500)] + [
        (2, None),
        (3, "a://" + "b" * 99_999),
    ]
    results = url_filter.filter_urls(
        make_documents_df(spark, held_out_rows, PAGES), model
    ).collect()
    assert len(results) == len(held_out_rows)
    assert (
        sum((row.verdict == "block") == (row.page_id % 4 < 2) for row in results) >= 196
    )


def test_query_model_scores_agree_with_rule_verdicts(spark, datasets):
    results = queries.url_verdicts(spark, datasets["sf0.01"]).collect()
    rule_matches = [row for row in results if row.rule]
    assert {row.verdict for row in results if not row.rule} == {"allow", "block"}
    assert sum(
        (r.block_score > 0.5) == (r.verdict == "block") for r in rule_matches
    ) > 0.95 * len(rule_matches)


def test_empty_input(spark):
    model = url_filter.fit_url_model(create_literal_df(spark, [], LABELLED))
    assert model == url_filter.UrlModel(None, 0.0)
    assert (
        rows(url_filter.filter_urls(make_documents_df(spark, [], PAGES), model)) == []
    )
