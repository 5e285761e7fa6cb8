"""Tests for exact deduplication."""

import hashlib
import re

from cohorta.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_empty_documents,
    make_edge_case_documents,
)

COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def brute_force(texts):
    normalized = {
        doc_id: re.sub(rb"\s+", b" ", text.encode()) for doc_id, text in texts.items()
    }
    groups = {
        doc_id: [other_id for other_id in normalized if normalized[other_id] == content]
        for doc_id, content in normalized.items()
    }
    return {
        doc_id: (
            min(group),
            len(group),
            doc_id == min(group),
            hashlib.sha256(normalized[doc_id]).hexdigest(),
        )
        for doc_id, group in groups.items()
    }


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = {
        9: "a b",
        4: "a \t\n b",
        5: "a\x0bb",
        6: "a  b",
        1: " a b",
        2: "A b",
        3: "a b",
        7: "\na\rb",
    }
    actual = collect_by_id(
        find_exact_duplicates(make_documents_df(spark, texts)), "keep_id"
    )
    assert actual == {9: 4, 4: 4, 5: 4, 6: 4, 1: 1, 7: 1, 2: 2, 3: 3}


def test_hash_collisions_do_not_merge_distinct_texts_under_skew(spark, as_if_large):
    texts = {
        doc_id: "the same" if doc_id % 3 == 0 else f"text {doc_id % 700}"
        for doc_id in range(1200)
    }
    assert collect_by_id(
        find_exact_duplicates(make_documents_df(spark, texts), hash_bytes=1), *COLUMNS
    ) == brute_force(texts)


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_by_id(
        find_exact_duplicates(make_edge_case_documents(spark)), *COLUMNS
    ) == brute_force(EDGE_CASE_TEXTS)
    assert find_exact_duplicates(make_empty_documents(spark)).count() == 0
