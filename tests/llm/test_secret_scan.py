"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re

from eventlens.llm import queries
from eventlens.llm.secret_scan import scan_secrets
from eventlens.llm.tables import SCHEMAS, read
from tests.llm.corpus import make_documents_df
from tests.support import rows

SCHEMA = "doc_id bigint, text string, repository string, owner string"
ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FAKE_HEX_SECRET = hashlib.sha1(b"made up").hexdigest()


def reference_spans(text, whole_match=False):
    spans = [
        (*match.span(0 if whole_match else group), rule_index, kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [
        (kind, start, end)
        for start, end, _, kind in sorted(spans, key=lambda s: (s[0], s[2]))
    ]


def test_query_matches_reference_scan(spark, datasets):
    texts = dict(
        rows(read(spark, datasets["sf0.01"], "documents").select("doc_id", "text"))
    )
    actual = queries.secret_scan(spark, datasets["sf0.01"]).collect()
    assert len(actual) == len(texts) and any(row.live_spans for row in actual)
    for row in actual:
        spans = reference_spans(texts[row.doc_id], whole_match=True)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        )


def test_query_reports_full_assignment_spans_and_classifies_values(spark, tmp_path):
    corpus = [
        (1, f"😀 Token = '{FAKE_HEX_SECRET}' secret=short", "en", "a", 0),
        (2, "api_key:AKIAB2C3D4E5F6G7 ftp://me:hunter2x@host", "en", "a", 0),
        (3, "passwd=AKIAB2C3D4E5F6G7", "en", "b", 0),
    ]
    make_documents_df(spark, corpus, SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.secret_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    base_spans = [
        "assign:2:51,hex:11:51",
        "assign:0:24,access:8:24",
        "assign:0:23,access:7:23",
    ]
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in base_spans]
    assert [row[1:4] for row in actual] == [(1, 0, 1), (1, 1, 0), (1, 1, 0)]
    assert [row.base_sha256 for row in actual] == digests
    assert [row.spans for row in actual] == [
        base_spans[0],
        f"{base_spans[1]},url_password:34:42",
        base_spans[2],
    ]
    assert [row.live_spans for row in actual] == [
        base_spans[0],
        "url_password:34:42",
        "",
    ]


def test_spans_in_edge_case_rows(spark):
    texts = [
        None,
        "",
        f"😀é API_KEY\" :  '{FAKE_HEX_SECRET} 😀 {FAKE_HEX_SECRET}",
        "token=token = abcdefghij secret=short passwd:longenough",
        "password=password AKIAB2C3D4E5F6G AKIAB2C3D4E5F6G7\n" + "f" * 31,
        "ſecret=abcdefghij",
        f"{FAKE_HEX_SECRET} é " * 20_000,
    ]
    corpus = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    actual = scan_secrets(
        make_documents_df(spark, [*corpus, corpus[2]], SCHEMA)
    ).collect()
    assert len(actual) == len(texts) + 1
    for row in actual:
        assert [(f.kind, f.start, f.end) for f in row.findings] == reference_spans(
            texts[row.doc_id]
        )


def test_owner_count_separates_examples_from_live_secrets(spark):
    single_owner_token = "Zx9Qm2Lp7Rt4Vw8Yb3Nc6Hd1K"
    multi_owner_token = "Aa1Bb2Cc3Dd4Ee5Ff6Gg7Hh8I"
    corpus = [
        *(
            (i, f"AKIAB2C3D4E5F6G7 {multi_owner_token}", f"repo{i}", f"owner{i % 3}")
            for i in range(6)
        ),
        *(
            (
                10 + i,
                f"{FAKE_HEX_SECRET} {single_owner_token}",
                f"repo{i % 7}",
                "owner0",
            )
            for i in range(20)
        ),
        (40, "token=s3cr3tv4lue", "repo", "owner0"),
        (41, "token=s3cr3tv4lue", "repo", None),
        (None, "api_key=your_key_here ftp://me:hunter2x@host", "repo", "owner1"),
    ]
    findings_by_doc = {
        row.doc_id: [
            (f.kind, f.start, f.repositories, f.owners, f.verdict) for f in row.findings
        ]
        for row in scan_secrets(make_documents_df(spark, corpus, SCHEMA)).collect()
    }
    assert findings_by_doc[0] == [("access", 0, 6, 3, "example")]
    assert findings_by_doc[10] == [
        ("hex", 0, 7, 1, "live"),
        ("random", 41, 7, 1, "live"),
    ]
    assert findings_by_doc[41] == [("assign", 6, 2, 2, "shared")]
    assert findings_by_doc[None] == [
        ("assign", 8, 1, 1, "example"),
        ("url_password", 31, 1, 1, "live"),
    ]


def test_url_passwords_support_unicode(spark):
    passwords = ["hunter😀😀", "😀" * 6, "xXxXxX"]
    corpus = [
        (doc_id, f"ftp://me:{password}@host", "repo", "me")
        for doc_id, password in enumerate(passwords)
    ]
    actual = (
        scan_secrets(make_documents_df(spark, corpus, SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    spans = [[(f.start, f.end, f.verdict) for f in row.findings] for row in actual]
    assert spans == [[(9, 17, "live")], [], []]


def test_empty_input(spark):
    assert rows(scan_secrets(make_documents_df(spark, [], SCHEMA))) == []
