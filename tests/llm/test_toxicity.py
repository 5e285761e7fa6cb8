"""Tests for toxic passage detection. The "toxic" words are synthetic placeholders."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohorta.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from cohorta.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_empty_documents,
    make_edge_case_documents,
    make_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ("blorg", "Zunk", "fleebish", "fleebous", "fleeber")


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = make_text(seed, 100, vocabulary=300).split()
    for _ in range(3):
        words.insert(rng.randrange(100), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        doc_id: (
            make_toxic_text(doc_id)
            if doc_id % 8 == 0
            else make_text(doc_id, 100, vocabulary=300)
        )
        for doc_id in range(600)
    }
    duplicates = dict.fromkeys(range(1000, 1400, 8), f"{make_toxic_text(1)} bystander")
    labels = create_small_df(
        spark,
        [(doc_id, int(doc_id % 8 == 0)) for doc_id in texts | duplicates],
        LABELS_SCHEMA,
    )
    return fit_toxicity(make_documents_df(spark, texts | duplicates), labels)


def brute_force_maximal_segments(scores, offset=0):
    """Find maximal segments by definition: take the top-scoring one (shortest on ties), then recurse on both sides."""
    spans = [
        (start, stop)
        for stop in range(len(scores) + 1)
        for start in range(stop)
        if sum(scores[start:stop]) > 0
    ]
    if not spans:
        return []
    start, stop = max(
        spans, key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1])
    )
    best = (offset + start, offset + stop, sum(scores[start:stop]))
    return [
        *brute_force_maximal_segments(scores[:start], offset),
        best,
        *brute_force_maximal_segments(scores[stop:], offset + stop),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == brute_force_maximal_segments(
        scores
    )


def test_classifies_unseen_documents(spark, model):
    texts = {
        doc_id: (
            make_toxic_text(doc_id)
            if doc_id % 2
            else make_text(doc_id, 100, vocabulary=300)
        )
        for doc_id in range(5000, 5100)
    }
    scores = collect_by_id(
        score_toxicity(make_documents_df(spark, texts), model), "score"
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.7} == set(
        range(5001, 5100, 2)
    )


def test_locates_all_significant_passages_in_long_text(spark, model):
    text = f"é {make_text(1, 4000, 300)} BLORG w1 zunk! {make_text(2, 4000, 300)} fleebling, blorg {make_text(3, 50, 300)}"
    passages = (
        score_toxicity(make_documents_df(spark, {1: text}), model).first().passages
    )
    assert [text[passage.start : passage.stop] for passage in passages] == [
        "BLORG w1 zunk",
        "fleebling, blorg",
    ]
    assert all(0 < passage.p_value <= 0.05 for passage in passages)


def test_same_toxic_word_scores_lower_in_longer_text(spark, model):
    texts = {
        num_words: f"{make_text(1, num_words, 300)} blorg"
        for num_words in (10, 1000, 20_000)
    }
    scores = collect_by_id(
        score_toxicity(make_documents_df(spark, texts), model), "score"
    )
    assert scores[10] > scores[1000] > scores[20_000]


def test_duplicate_toxic_documents_do_not_make_benign_words_toxic(model):
    assert model.lexicon.log_odds("bystander") < 0 < model.lexicon.log_odds("blorg")


def test_toxic_stem_requires_multiple_toxic_words(model):
    assert model.lexicon.log_odds("blorange") < 0 < model.lexicon.log_odds("fleebling")


def test_nearby_repeats_count_once_and_distant_repeats_count_separately(spark, model):
    line = "w1 blorg zunk "
    passages = collect_by_id(
        score_toxicity(
            make_documents_df(spark, {1: line, 2: line * 9 + "w2 " * 2000 + line}),
            model,
        ),
        "passages",
    )
    assert [passage.log_odds for passage in passages[2]] == pytest.approx(
        [passages[1][0].log_odds] * 2
    )


def test_sampled_training_learns_toxic_words_with_lower_log_odds(spark, model):
    texts = {
        doc_id: (
            make_toxic_text(doc_id)
            if doc_id % 8 == 0
            else make_text(doc_id, 100, vocabulary=300)
        )
        for doc_id in range(600)
    }
    labels = create_small_df(
        spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id in texts], LABELS_SCHEMA
    )
    sampled_model = fit_toxicity(
        make_documents_df(spark, texts), labels, ToxicitySettings(max_examples=200)
    )
    assert (
        0
        < sampled_model.lexicon.log_odds("blorg")
        < model.lexicon.log_odds("blorg") - 0.5
    )


def test_handles_edge_cases_and_empty_input(spark, model):
    scores = collect_by_id(
        score_toxicity(make_edge_case_documents(spark), model), "score", "passages"
    )
    assert (
        scores == dict.fromkeys(EDGE_CASE_TEXTS, scores[1]) and 0 < scores[1][0] < 0.1
    )
    assert score_toxicity(make_empty_documents(spark), model).count() == 0


@pytest.mark.parametrize(
    "labels",
    [[], [(None, 1), (1, 1), (1, 0), (2, None), (4, 0), (4, 0), (5, 7), (99, 1)]],
)
def test_uninformative_labels_give_constant_low_score(spark, as_if_large, labels):
    documents = make_edge_case_documents(spark)
    model = fit_toxicity(documents, create_small_df(spark, labels, LABELS_SCHEMA))
    (score,) = set(collect_by_id(score_toxicity(documents, model), "score").values())
    assert 0 < score < 0.5
