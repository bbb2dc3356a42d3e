"""Tests for substring deduplication and the paragraph clustering it relies on."""

import random

import pytest

from eventlens.llm.documents import select_keyed_texts
from eventlens.llm.paragraphs import LshConfig, cluster_paragraphs
from eventlens.llm.passages import find_repeated_passages
from eventlens.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import components, make_documents_df, random_words
from tests.support import rows


def test_lsh_bands_meet_target_recall():
    num_bands, rows_per_band = LshConfig().shape()
    assert (num_bands, rows_per_band) == (11, 4)
    assert 1 - (1 - 0.8**rows_per_band) ** num_bands >= 0.995
    with pytest.raises(ValueError):
        LshConfig(max_hashes=2).shape()


@pytest.mark.parametrize("block_words", [50_000, 100])
def test_clusters_match_brute_force(spark, block_words):
    rng, paragraphs = random.Random(1), []
    for seed in range(6):
        variants = [random_words(seed, 70)]
        for variant_index in range(60 if seed == 0 else 8):
            words = list(rng.choice(variants))
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                words[rng.randrange(70)] = f"edit{variant_index}"
            variants.append(words)
        paragraphs += variants
    shingles = [{tuple(words[i : i + 5]) for i in range(66)} for words in paragraphs]
    min_ids = components(
        range(len(shingles)),
        lambda a, b: len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        >= 0.8,
    )
    expected = {
        doc_id: min_id
        for doc_id, min_id in min_ids.items()
        if list(min_ids.values()).count(min_id) > 1
    }
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(paragraphs)]
    )
    clusters_df = cluster_paragraphs(
        select_keyed_texts(docs_df), 50, LshConfig(block_words=block_words)
    )
    assert 10 < len(expected) < len(paragraphs)
    assert dict(rows(clusters_df.select("key.doc_id", "keep_id"))) == expected


@pytest.mark.parametrize(
    ("size", "lot_rows"), [(50, 250_000), (50, 1), (50, 60), (12, 200)]
)
def test_passages_match_brute_force_sliding_windows(spark, size, lot_rows):
    rng, word_pool, corpus = (
        random.Random(size),
        random_words(0, 12 * size) + ["la", "di"] * size,
        [],
    )
    for i in range(90):
        words = []
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(word_pool))
            words += word_pool[start : start + rng.randint(size // 2, 2 * size)]
            words += random_words(1000 + i, rng.choice([0, 1, 9]))
        corpus.append((rng.randrange(-40, 40), tuple(words)))
    corpus += [
        corpus[0],
        (50, corpus[1][1]),
        (51, tuple(word_pool)),
        (52, tuple(word_pool[:size])),
    ]
    windows = [
        (row, offset)
        for row in sorted(corpus)
        for offset in range(len(row[1]) - size + 1)
    ]
    first_doc_ids, expected = {}, set()
    for (doc_id, words), offset in windows:
        if first_doc_ids.setdefault(words[offset : offset + size], doc_id) < doc_id:
            expected |= {
                (doc_id, " ".join(words), position)
                for position in range(offset, offset + size)
            }

    texts_df = select_keyed_texts(
        make_documents_df(
            spark, [(doc_id, " ".join(words)) for doc_id, words in corpus]
        )
    )
    spans = (
        find_repeated_passages(texts_df, size, 5, lot_rows)
        .join(texts_df, "key")
        .collect()
    )
    assert len(expected) > 20 * size
    assert expected == {
        (span.key.doc_id, span.text, position)
        for span in spans
        for position in range(max(span.start, 0), min(span.end, len(span.text.split())))
    }


def test_removes_repeated_passages_at_any_offset(spark):
    passage = random_words(100, 50)
    paragraph = random_words(101, 120)
    short_passage = random_words(102, 49)
    edited_paragraph = [
        *paragraph[:40],
        "é😀",
        *paragraph[41:80],
        "other",
        *paragraph[81:],
    ]
    texts = {
        i: " ".join(
            [
                *random_words(i, 7 * i),
                *passage,
                *random_words(50 + i, 20),
                *short_passage,
            ]
        )
        for i in range(1, 21)
    }
    texts |= {
        30: " ".join(paragraph),
        31: f"😀 before\n{' '.join(edited_paragraph).replace('a', 'A')}\nafter",
        32: "\n".join(" ".join(passage[i : i + 10]) for i in range(0, 50, 10)),
        33: " ".join([*random_words(33, 150_000), *passage]),
        34: "again " * 500,
        35: "",
        36: None,
        None: " ".join(paragraph),
    }
    corpus = [*texts.items(), (30, texts[30]), (31, texts[31])]
    actual = remove_repeated_passages(make_documents_df(spark, corpus)).collect()
    assert len(actual) == len(corpus)
    for row in actual:
        text = texts[row.doc_id] or ""
        removed_words = [
            word for start, end in row.removed_spans for word in text[start:end].split()
        ]
        assert (
            len(removed_words)
            == row.removed_words
            == len(text.split()) - len(row.text.split())
        )
        if row.doc_id in (1, 30, 34, 35, 36, None):
            assert row.text == text
        elif row.doc_id == 31:
            assert row.text == "😀 before\n\nafter"
        else:
            assert removed_words == passage


def remaining_lines(
    spark, corpus: dict[int, list[list[str]]]
) -> dict[int, list[list[str]]]:
    texts = [
        (doc_id, "\n".join(map(" ".join, lines))) for doc_id, lines in corpus.items()
    ]
    deduplicated_rows = remove_repeated_passages(
        make_documents_df(spark, texts)
    ).collect()
    return {
        row.doc_id: [line.split() for line in row.text.split("\n") if line]
        for row in deduplicated_rows
    }


def test_removes_short_lines_that_together_reach_passage_length(spark):
    original = [
        random_words(seed, size)
        for seed, size in enumerate([31, 2, 26, 10, 40, 6, 18, 19])
    ]
    edited = [[*line[:-1], "changed"] if len(line) > 10 else line for line in original]
    corpus = {
        1: original,
        2: [["heading"], *edited[:3], [], *edited[3:], ["footer"]],
        3: [edited[4], random_words(30, 12), edited[0], random_words(31, 3), edited[2]],
        4: [edited[6], edited[0]],
        5: [edited[7], edited[0]],
    }
    assert remaining_lines(spark, corpus) == corpus | {
        2: [["heading"], ["footer"]],
        5: [],
    }


def test_removes_line_wrapped_passage_despite_edits_within_lines(spark):
    original = [random_words(seed, 10) for seed in range(15)]
    edited = [list(line) for line in original]
    edited[2][5] = edited[7][4] = "changed"
    del edited[12][3]
    interrupted = [*original[:3], random_words(40, 10), *original[4:7]]
    corpus = {1: original, 2: edited, 3: interrupted}
    assert remaining_lines(spark, corpus) == corpus | {2: []}


def test_empty_input(spark):
    assert rows(remove_repeated_passages(make_documents_df(spark, []))) == []
