"""Tests for feature scaling and PCA against NumPy reference results."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from cohorta.errors import NotEnoughDataError
from cohorta.operators import pca, scaling
from cohorta.queries.features import pca_fit, pca_project, pca_variance
from cohorta.schema import FEATURES
from tests.support import plain
from tests.support.rows import make_points_df
from tests.support.tables import collect_sorted_rows

SIX_POINTS = np.array(
    [(0, 0, 0.7), (1, 0, 0.7), (0, 2, 0.7), (5, 5, 0.7), (6, 4, 0.7), (7, 8, 0.7)]
)


def moments_of(spark, points):
    return scaling.compute_moments(*make_points_df(spark, points), correlations=True)


def test_scaling_uses_population_stddev_or_one_and_is_invertible(spark):
    points_df, features = make_points_df(spark, SIX_POINTS)
    scaler = scaling.compute_moments(points_df, features).scaler
    scaled_df = scaling.standardize(points_df, scaler)
    assert (scaler.means[2], scaler.scales[2]) == (0.7, 1.0)
    assert collect_sorted_rows(scaled_df)[0][1:] == pytest.approx(
        (-1.087937, -1.109992, 0), abs=1e-6
    )
    assert_allclose(
        np.array(collect_sorted_rows(scaling.unstandardize(scaled_df, scaler)))[:, 1:],
        SIX_POINTS,
        atol=1e-12,
    )


@pytest.mark.parametrize("dimensions", [2, 5, 6])
def test_moments_are_numerically_stable_with_large_offset(spark, dimensions):
    rng = np.random.default_rng(0)
    points = 1e7 + rng.normal(size=(500, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )
    moments = moments_of(spark, points)
    assert_allclose(moments.scaler.scales, points.std(axis=0), rtol=1e-7)
    assert_allclose(moments.correlations, np.corrcoef(points.T), atol=1e-7)


def test_constant_feature_has_zero_loading_and_first_tied_loading_is_positive(spark):
    axes = pca.principal_axes(moments_of(spark, SIX_POINTS))
    assert_allclose(
        axes.loadings, np.array([[1, 1, 0], [1, -1, 0]]) / np.sqrt(2), atol=1e-12
    )
    assert axes.variance_shares == pytest.approx((0.9499, 0.0501), abs=1e-4)
    assert axes.total_share <= 1


def test_second_axis_excludes_constant_features_with_two_customers(spark):
    axes = pca.principal_axes(moments_of(spark, [(5, 0, 5, 0, 5), (5, 1, 5, 2, 5)]))
    assert_allclose(
        axes.loadings,
        np.array([[0, 1, 0, 1, 0], [0, 1, 0, -1, 0]]) / np.sqrt(2),
        atol=1e-12,
    )


def test_explained_variance_is_none_when_all_features_are_constant(spark):
    axes = pca.principal_axes(moments_of(spark, [(0.1, 0.2, 0.3)] * 7))
    assert (axes.variance_shares, axes.total_share) == ((None, None), None)
    assert_allclose(axes.loadings @ axes.loadings.T, np.eye(2))


@pytest.mark.parametrize("customers", [0, 1])
def test_pca_requires_at_least_two_customers(spark, customers):
    with pytest.raises(NotEnoughDataError):
        pca.principal_axes(moments_of(spark, SIX_POINTS[:customers]))


def test_pca_loadings_variance_and_projections_match_svd(spark, data_dir):
    keys, points = plain.customers(data_dir)
    axes, variance_ratios = plain.principal_axes(points)

    loadings = {row[:2]: row.loading for row in pca_fit(spark, data_dir).collect()}
    assert_allclose(
        [[loadings[component, name] for name in FEATURES] for component in (1, 2)],
        axes,
        rtol=0,
        atol=1e-10,
    )
    assert_allclose(
        pca_variance(spark, data_dir).first(),
        [*variance_ratios, variance_ratios.sum()],
        rtol=1e-10,
    )
    expected_projections = np.column_stack([keys, plain.standardize(points) @ axes.T])
    assert_allclose(
        collect_sorted_rows(pca_project(spark, data_dir)),
        expected_projections,
        rtol=0,
        atol=1e-10,
    )
