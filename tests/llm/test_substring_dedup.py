"""Tests for word-level substring deduplication."""

import random

from cohorta.llm.substring_dedup import find_repeats, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_empty_documents,
    make_edge_case_documents,
    make_overlapping_texts,
    make_text,
)
from tests.llm.plain import find_duplicate_positions

COLUMNS = ("n_words", "n_removed", "text")


def brute_force(texts, window=50):
    tokenized = {doc_id: tuple(text.encode().split()) for doc_id, text in texts.items()}
    duplicate_positions = find_duplicate_positions(tokenized, window)
    remaining_words = {
        doc_id: [
            word for i, word in enumerate(words) if i not in duplicate_positions[doc_id]
        ]
        for doc_id, words in tokenized.items()
    }
    return {
        doc_id: (
            len(tokenized[doc_id]),
            len(duplicate_positions[doc_id]),
            b" ".join(remaining_words[doc_id]).decode(),
        )
        for doc_id in texts
    }


def test_extends_match_in_both_directions_across_blocks(spark):
    passage = make_text(0, 700)
    texts = {
        1: f"a b c {passage} d",
        2: f"{make_text(1, 300)} {passage} e f",
        3: make_text(0, 49),
        4: f"{make_text(5, 60)} " * 2,
    }
    assert [
        tuple(row) for row in find_repeats(make_documents_df(spark, texts)).collect()
    ] == [(2, 300, 1000, 1, 3)]


def test_finds_duplicate_when_anchor_first_occurs_in_another_passage(spark):
    words = make_text(0, 50).split()
    texts = {
        1: f"{make_text(1, 60)} {' '.join(words[:49])} x {' '.join(words[1:])}",
        2: make_text(0, 50),
        3: make_text(0, 50),
    }
    assert collect_by_id(
        remove_repeats(make_documents_df(spark, texts)), "n_removed"
    ) == {1: 0, 2: 0, 3: 50}


def test_overlapping_passages_match_brute_force(spark, as_if_large):
    texts = make_overlapping_texts(
        1, 80, [make_text(seed, 400).split() for seed in range(4)] + [["la", "di"] * 60]
    )
    assert collect_by_id(
        remove_repeats(make_documents_df(spark, texts)), *COLUMNS
    ) == brute_force(texts)


def test_tiny_vocabulary_with_shared_anchors_matches_brute_force(spark):
    rng = random.Random(2)
    texts = {
        doc_id: make_text(doc_id, rng.randrange(60), vocabulary=2)
        for doc_id in range(40)
    }
    documents = make_documents_df(spark, texts)
    assert collect_by_id(
        remove_repeats(documents, min_words=11, seed_words=3), *COLUMNS
    ) == brute_force(texts, 11)
    for doc_id, start, stop, source_id, source_start in find_repeats(
        documents, min_words=11, seed_words=3
    ).collect():
        assert source_id < doc_id and stop - start >= 11
        assert (
            texts[doc_id].split()[start:stop]
            == texts[source_id].split()[source_start:][: stop - start]
        )


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_by_id(
        remove_repeats(make_edge_case_documents(spark)), *COLUMNS
    ) == brute_force(EDGE_CASE_TEXTS)
    assert remove_repeats(make_empty_documents(spark)).count() == 0
