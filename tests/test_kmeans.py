"""Tests for k-means against a NumPy reference implementation."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from cohorta.model import Scaler
from cohorta.queries import training
from cohorta.schema import FEATURES
from cohorta.sources.model_store import ModelStore
from cohorta.sources.tables import Tables
from tests.support import plain
from tests.support.rows import model_row, sources, make_spend_model, write_tables


def make_identity_scaler(features):
    return Scaler(np.zeros(len(features)), np.ones(len(features)), features)


def assert_cluster_stats_match(points, centroids, sizes, inertias):
    sq_distances = plain.squared_distances(points, centroids)
    labels = sq_distances.argmin(axis=1)
    assert list(sizes) == np.bincount(labels, minlength=len(centroids)).tolist()
    assert_allclose(
        inertias,
        np.bincount(labels, sq_distances.min(axis=1), len(centroids)),
        rtol=1e-9,
        atol=1e-9,
    )
    return labels


def collect_centroids(df):
    """Return the centroid matrix and one row per cluster from a DataFrame keyed by (cluster, feature)."""
    row_by_key = {(row.cluster, row.feature): row for row in df.collect()}
    rows_by_cluster = [
        [row_by_key[cluster, name] for name in FEATURES]
        for cluster in range(len(row_by_key) // len(FEATURES))
    ]
    return np.array(
        [[row.center for row in cluster_rows] for cluster_rows in rows_by_cluster]
    ), [cluster_rows[0] for cluster_rows in rows_by_cluster]


def test_warm_start_on_empty_input_leaves_centroids_unchanged(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, **sources([]), saved_models=[model_row(make_spend_model(0, 10))]
    )
    centroids, clusters = collect_centroids(
        training.kmeans_warm_start(spark, input_dir)
    )
    assert centroids.tolist() == make_spend_model(0, 10).centroids.tolist()
    assert [row[-2:] for row in clusters] == [(0, 1), (0, 1)]


@pytest.mark.parametrize(
    ("query", "options", "slack"),
    [
        (training.kmeans_fit, {}, 0.01),
        (training.kmeans_fit_approx, {"sample_points": 500}, 0.03),
    ],
)
def test_three_cluster_fit_is_reproducible_and_close_to_reference_inertia(
    spark, data_dir, query, options, slack
):
    points = plain.standardize(plain.customers(data_dir)[1])
    centroids, clusters = collect_centroids(query(spark, data_dir, **options))
    assert_cluster_stats_match(
        points,
        centroids,
        [row.customers for row in clusters],
        [row.inertia for row in clusters],
    )
    assert sum(row.inertia for row in clusters) <= (1 + slack) * plain.best_inertia(
        points, 3
    )
    assert_allclose(
        collect_centroids(query(spark, data_dir, **options))[0], centroids, atol=1e-12
    )


def test_inertia_curve_and_elbow_match_reference(spark, data_dir):
    points = plain.standardize(plain.customers(data_dir)[1])
    curve = training.inertia_curve(spark, data_dir).collect()
    assert [(row.k, len(row.centroids)) for row in curve] == [
        (k, k) for k in range(2, 9)
    ]
    for row in curve:
        assert row.inertia == pytest.approx(
            plain.squared_distances(points, row.centroids).min(axis=1).sum(), rel=1e-9
        )
        assert row.inertia <= 1.02 * plain.best_inertia(points, row.k)
    elbow = plain.find_elbow([row.k for row in curve], [row.inertia for row in curve])
    assert [row.k for row in curve if row.chosen] == [elbow or 4]


def test_warm_start_matches_reference_centroids_and_iteration_count(
    spark, data_dir, tmp_path
):
    saved_model = Tables(spark, data_dir).models().newest()
    points = (
        plain.customers(data_dir)[1] - saved_model.scaler.means
    ) / saved_model.scaler.scales
    expected, iterations = plain.run_lloyd(points, saved_model.centroids)
    sizes = np.bincount(
        plain.squared_distances(points, expected).argmin(axis=1),
        minlength=len(expected),
    )

    centroids, clusters = collect_centroids(
        training.kmeans_warm_start(spark, data_dir, str(tmp_path))
    )
    assert_allclose(
        centroids,
        expected * saved_model.scaler.scales + saved_model.scaler.means,
        rtol=1e-10,
    )
    assert [tuple(row[-2:]) for row in clusters] == [
        (size, iterations) for size in sizes
    ]
    assert_allclose(
        ModelStore(spark, str(tmp_path)).load(saved_model.model_id + 1).centroids,
        expected,
        atol=1e-10,
    )
