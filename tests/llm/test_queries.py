"""Tests for the corpus queries on full datasets."""

import hashlib
import re
import zlib
from pathlib import Path

import duckdb
import pytest

from cohorta.llm import queries, queries_sql
from tests.support.tables import (
    assert_same_rows,
    get_explain_output,
    capture_write_plans,
)

SQL_BY_QUERY = {
    queries.exact_copies: queries_sql.EXACT_COPIES_SQL,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
    queries.archive_round_trip: queries_sql.ARCHIVED_PAGES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    actual = query(spark, data_dir)
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(name)
        expected = conn.sql(SQL_BY_QUERY[query])
        assert actual.columns == expected.columns
        assert_same_rows(actual.collect(), expected.fetchall())


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_dir):
    large_data_dir = str(Path(data_dir).with_name("sf0.1"))
    scored = queries.toxicity_scores(spark, large_data_dir).join(
        queries.read_table(spark, large_data_dir, "labels"), "doc_id"
    )
    rows = scored.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    toxic, flagged, high_quality = (
        {row.doc_id for row in rows if row.held_out and row[name]}
        for name in ("toxic", "predicted", "quality")
    )
    assert len(toxic & flagged) >= 0.95 * len(flagged)
    assert len(toxic & flagged & high_quality) >= 0.95 * len(toxic & high_quality)
    # Overall recall is lower because some low-quality documents are labelled toxic but no longer contain a toxic word.
    assert len(toxic & flagged) >= 0.9 * len(toxic)


def test_fingerprints_are_formatted_as_16_hex_digits(spark, small_data_dir):
    rows = queries.simhash_components(spark, small_data_dir).collect()
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint) and row.component_id <= row.doc_id
        for row in rows
    )
    assert {row.fingerprint[0] for row in rows} >= {"0", "f"}


def test_language_model_training_excludes_only_held_out_documents(
    spark, small_data_dir
):
    rows = queries.language_model_scores(spark, small_data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) and row.score < 0
        for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert {row.held_out for row in rows if row.n_known < row.n_tokens} == {True}


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_overlap, queries.source_mix],
    ids=lambda query: query.__name__,
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, small_data_dir, monkeypatch, query
):
    plans = capture_write_plans(monkeypatch)
    plans.append(get_explain_output(query(spark, small_data_dir)))
    assert len(plans) > 3
    assert (
        re.findall(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
        )
        == []
    )
