"""Fixtures for the corpus operators."""

import pytest

from cohorta.llm import joins


@pytest.fixture
def as_if_large(monkeypatch, spark_settings):
    """Force large-corpus query plans: disable broadcast joins and salt keys that have only a few rows."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
