"""Tests for benchmark decontamination against a brute-force n-gram reference implementation."""

import hashlib
import math
import random
import re

import pytest

from eventlens.llm import queries
from eventlens.llm.decontamination import find_contamination
from eventlens.llm.tables import SCHEMAS, read
from tests.llm.corpus import make_documents_df, random_words
from tests.support import assert_same_rows, rows


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def build_ngram_index(items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    return ngram_index


def reference_overlap(text, ngram_index, containment=1.0):
    def find_matching_ngrams(span):
        if containment == 1:
            return [span] if span in ngram_index else []
        offsets = range(max(len(span) - 3, 1))
        min_shared = math.ceil(containment * len(offsets))
        candidates = (ngram for ngram in ngram_index if len(ngram) == len(span))
        shared_counts = {
            ngram: sum(ngram[i : i + 4] == span[i : i + 4] for i in offsets)
            for ngram in candidates
        }
        return [ngram for ngram in shared_counts if shared_counts[ngram] >= min_shared]

    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for size in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - size + 1):
            for ngram in find_matching_ngrams(words[start : start + size]):
                matched_positions.update(range(start, start + size))
                item_ids |= ngram_index[ngram]
    return (
        len(words),
        len(matched_positions),
        sorted(item_ids - {None}),
        bool(matched_positions),
    )


def test_query_matches_brute_force_reference(spark, datasets):
    folder = datasets["sf0.01"]
    ngram_index = build_ngram_index(rows(read(spark, folder, "benchmark")))
    expected = []
    for doc_id, text in rows(read(spark, folder, "documents").select("doc_id", "text")):
        num_words, num_matched, item_ids, is_contaminated = reference_overlap(
            text, ngram_index
        )
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, num_words, num_matched, len(item_ids), digest, is_contaminated)
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(rows(queries.benchmark_overlap(spark, folder)), expected)


@pytest.mark.parametrize("containment", [1.0, 0.4])
def test_edge_cases_with_small_vocabulary_match_reference(spark, containment):
    rng = random.Random(2)
    item_text = " ".join(random_words(1, 14))

    def generate_text(num_words):
        return " ".join(rng.choices(["x", "Y,", "é"], [6, 3, 1], k=num_words))

    items = [(n, generate_text(rng.randint(5, 14))) for n in range(8)]
    items += [(20, item_text), (20, item_text), (21, item_text), (22, "Solo")]
    items += [(None, "no id"), (23, "?"), (24, None)]
    corpus = [(n, generate_text(rng.randint(0, 60))) for n in range(40)]
    corpus += [
        (50, None),
        (51, "solo_SOLO solos"),
        (51, "solo_SOLO solos"),
        (None, "No-id"),
    ]
    corpus += [
        (52, item_text[: len(item_text) // 2]),
        (53, "pad " * 5000 + item_text.upper()),
    ]
    benchmark = make_documents_df(spark, items, SCHEMAS["benchmark"])
    actual = find_contamination(
        make_documents_df(spark, corpus), benchmark, min_containment=containment
    )
    expected = [
        (n, *reference_overlap(text, build_ngram_index(items), containment))
        for n, text in corpus
    ]
    assert_same_rows(rows(actual.drop("key")), expected)


def test_empty_benchmark_finds_no_contamination(spark):
    empty_benchmark = make_documents_df(spark, [], SCHEMAS["benchmark"])
    actual = find_contamination(
        make_documents_df(spark, [(1, "word " * 400_000)]), empty_benchmark
    )
    assert rows(actual.drop("key")) == [(1, 400_000, 0, [], False)]
