"""End-to-end pipeline tests on a synthetic corpus with known documents for each filter stage to drop."""

import pytest

import corpus_pipeline
from cohorta.runtime import create_small_df, materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_empty_documents,
    make_edge_case_documents,
    make_text,
)

TOXIC = set(range(0, 300, 6))
COPY = 301
NEAR_COPY = 302
LEAK = 303


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {doc_id: make_text(doc_id, 60, vocabulary=200) for doc_id in range(300)}
    texts |= {
        doc_id: f"{make_text(doc_id, 30, 200)} blorg {make_text(-doc_id, 3, 200)} zunk {make_text(doc_id + 1000, 30, 200)}"
        for doc_id in TOXIC
    }
    texts |= {
        1: make_text(1, 5000, 200),
        NEAR_COPY: f"{make_text(1, 5000, 200)} w1",
        COPY: texts[2].replace(" ", "\n"),
    }
    texts |= {LEAK: f"{make_text(7777, 40, 200)} {make_text(8888, 12, 200)}"}
    documents = [
        (doc_id, text, "en", f"src{doc_id % 4}", len(text))
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": create_small_df(
            spark,
            documents,
            f"{DOCUMENTS_SCHEMA}, lang string, source string, n_chars long",
        ),
        "labels": create_small_df(
            spark,
            [(doc_id, int(doc_id in TOXIC)) for doc_id in range(300)],
            "doc_id long, toxic int",
        ),
        "benchmark": create_small_df(
            spark, [(1, make_text(8888, 20, 200))], "item_id long, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def collect_doc_ids(docs):
    return sorted(row.doc_id for row in docs.select("doc_id").collect())


def test_each_filter_stage_drops_only_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, apply_stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, {COPY}, {NEAR_COPY}, {LEAK}]
    ):
        filtered_df = materialize(apply_stage(spark, docs, folder), name)
        assert filtered_df.dtypes == docs.dtypes
        assert sorted(filtered_df.collect()) == sorted(
            row for row in docs.collect() if row.doc_id not in dropped_ids
        )
        docs = filtered_df


def test_mix_excludes_dropped_documents_and_matches_source_weights(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert not {row.doc_id for row in rows} & {*TOXIC, COPY, NEAR_COPY, LEAK}
    assert len({(row.doc_id, row["copy"]) for row in rows}) == len(rows)
    word_counts = [
        sum(len(row.text.split()) for row in rows if row.source == f"src{i}")
        for i in (0, 2, 3)
    ]
    assert [count / word_counts[0] for count in word_counts] == pytest.approx(
        [1, 3, 1], rel=0.05
    )


@pytest.mark.parametrize(
    ("number", "dropped"),
    [(0, []), (1, [2, 4]), (2, [2, 3, 4]), (3, []), (4, [1, 2, 3])],
    ids=str,
)
def test_handles_edge_cases_and_empty_input(spark, folder, number, dropped):
    _, apply_stage = corpus_pipeline.STAGES[number]
    result_df = apply_stage(spark, make_edge_case_documents(spark), folder)
    assert sorted(result_df.columns) == sorted(make_edge_case_documents(spark).columns)
    assert collect_doc_ids(result_df) == sorted(EDGE_CASE_TEXTS.keys() - dropped)
    assert (
        collect_doc_ids(apply_stage(spark, make_empty_documents(spark), folder)) == []
    )
