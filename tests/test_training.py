"""Tests for the training jobs and the runs they persist."""

import json
from dataclasses import replace

import numpy as np
import pytest

from cohorta.errors import NotEnoughDataError
from cohorta.queries import training
from cohorta.schema import FEATURES, KEY
from tests.support import plain, rows
from tests.support.tables import collect_sorted_rows, run_sql


def test_requests_are_scored_with_newly_trained_model(spark, small_data_dir, tmp_path):
    result_rows = training.train_then_score(
        spark, small_data_dir, str(tmp_path)
    ).collect()
    clusters = {(row.kind, row.record_id): row.cluster for row in result_rows}
    keys, points = plain.customers(small_data_dir)
    centroids = plain.cluster_means(
        plain.standardize(points), np.array([clusters["customer", key] for key in keys])
    )

    request_rows = run_sql(
        "SELECT DISTINCT request_id, body FROM scoring_requests", small_data_dir
    ).to_pylist()
    request_vectors = {
        row["request_id"]: [
            plain.parse_request_value(row["body"], name) for name in FEATURES
        ]
        for row in request_rows
    }
    valid_vectors = {
        request_id: vector
        for request_id, vector in request_vectors.items()
        if None not in vector
    }
    nearest_clusters = plain.squared_distances(
        plain.standardize(np.array([*valid_vectors.values()]), by=points), centroids
    ).argmin(axis=1)
    assert len(result_rows) == len(keys) + len(valid_vectors)
    assert (
        np.mean(
            nearest_clusters
            == [clusters["request", request_id] for request_id in valid_vectors]
        )
        >= 0.99
    )
    assert spark.read.parquet(str(tmp_path / "refused")).count() == len(
        request_vectors
    ) - len(valid_vectors)


def test_nothing_is_scored_if_training_fails(spark, tmp_path):
    input_dir = rows.write_tables(
        tmp_path,
        **rows.sources(range(7)),
        scoring_requests=[rows.make_request(1, rows.make_request_body())]
    )
    with pytest.raises(NotEnoughDataError):
        training.train_then_score(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out/scored").exists()


@pytest.mark.parametrize("customers", [7, 20])
def test_plan_with_fewer_than_eight_customers_is_not_segmented(
    spark, tmp_path, customers
):
    plans = ["Basico"] * 7 + ["Premium"] * 13
    tables = rows.sources(range(customers)) | {
        "customer_usage": [
            rows.usage(key, gasto_mensual=key**2) for key in range(customers)
        ],
        "customer_commercial": [
            rows.commercial(key, plan_streaming=plan) for key, plan in enumerate(plans)
        ],
    }
    result_rows = collect_sorted_rows(
        training.segments_per_plan(spark, rows.write_tables(tmp_path, **tables))
    )
    assert [(k is None, cluster is None) for *_, k, cluster in result_rows] == [
        (key < 7,) * 2 for key in range(customers)
    ]
