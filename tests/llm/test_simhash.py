"""Tests for SimHash fingerprints and the Gray-code index against a brute-force reference."""

import random
import re

import pytest
import xxhash

from eventlens.llm.gray_index import find_hamming_edges
from eventlens.llm.simhash import find_near_duplicates
from eventlens.sources.tables import create_literal_df
from tests.llm.corpus import components, make_documents_df, random_words
from tests.support import assert_same_rows, rows


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_clusters_match_brute_force(spark):
    base_words = random_words(0, 400)
    texts = [
        " ".join([*base_words[:i], "edit", *base_words[i + 1 :]])
        for i in range(0, 400, 10)
    ]
    texts += [None, "", " \t", "ONE two", "one\ntwo", "É\u00a0x", "é\u00a0x", "a b c d"]
    texts += [" ".join(random_words(1, 70_000))]
    corpus = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    fingerprints = {text: reference_fingerprint(text) for text in texts}
    cluster_ids = components(
        fingerprints.values(), lambda a, b: (a ^ b).bit_count() <= 2
    )
    assert len(set(cluster_ids.values())) < len(cluster_ids)
    expected = []
    for doc_id, text in corpus:
        member_ids = [
            i
            for i, other in corpus
            if cluster_ids[fingerprints[other]] == cluster_ids[fingerprints[text]]
        ]
        min_id = min(i for i in member_ids if i is not None)
        expected.append(
            (
                doc_id,
                f"{fingerprints[text]:016x}",
                min_id,
                len(member_ids),
                doc_id == min_id,
            )
        )
    assert_same_rows(
        rows(find_near_duplicates(make_documents_df(spark, corpus)).drop("key")),
        expected,
    )


@pytest.mark.parametrize(
    ("distance", "page_size"), [(0, 1000), (2, 1000), (3, 1000), (2, 25)]
)
def test_index_preserves_connected_components(spark, distance, page_size):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(100)] + [0, 2**64 - 1]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_rows = [(value - (value >> 63 << 64),) for value in set(fingerprints)]
    edges_df = find_hamming_edges(
        create_literal_df(spark, signed_rows, "fingerprint bigint"), distance, page_size
    )
    edges = {frozenset((a % 2**64, b % 2**64)) for a, b in rows(edges_df)}
    expected = components(fingerprints, lambda a, b: (a ^ b).bit_count() <= distance)
    assert components(fingerprints, lambda a, b: frozenset((a, b)) in edges) == expected


def test_empty_input(spark):
    assert rows(find_near_duplicates(make_documents_df(spark, []))) == []
