"""PCA of the standardised features. Used only for visualisation; it never affects the segments.

A single aggregation computes the covariance matrix, which has one row and one column per feature. Only that matrix
is decomposed on the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cohorta.errors import NotEnoughDataError
from cohorta.functions import sql, vectors
from cohorta.model import Scaler
from cohorta.operators.scaling import Moments
from cohorta.schema import FEATURES

# Loadings within this tolerance are treated as tied when choosing the sign of an axis.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class PrincipalAxes:
    """One row of ``loadings`` per axis, and each axis's explained variance ratio (None if total variance is zero)."""

    loadings: np.ndarray
    variance_shares: tuple[float | None, ...]

    @property
    def total_share(self) -> float | None:
        """The cumulative explained variance ratio of all axes."""
        return (
            None
            if None in self.variance_shares
            else min(sum(self.variance_shares), 1.0)
        )


def principal_axes(moments: Moments, num_components: int = 2) -> PrincipalAxes:
    """Return the leading unit eigenvectors, each signed so its largest loading (the first, on a tie) is positive."""
    if moments.customers < 2:
        raise NotEnoughDataError("principal axes need at least 2 customers")
    # Give constant features a negative eigenvalue to exclude them from the axes, even with very few customers.
    is_constant = np.diag(moments.correlations) == 0
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.correlations - np.diag(is_constant)
    )
    variances = np.maximum(eigenvalues[::-1], 0.0)
    loadings = eigenvectors.T[::-1][:num_components]
    magnitudes = np.abs(loadings)
    max_indices = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - _TIE_TOLERANCE, axis=1
    )
    signs = np.sign(loadings[np.arange(num_components), max_indices])
    total_variance = variances.sum()
    shares = tuple(
        float(variance / total_variance) if total_variance > 0 else None
        for variance in variances[:num_components]
    )
    return PrincipalAxes(loadings * signs[:, None], shares)


def project(df: DataFrame, scaler: Scaler, axes: np.ndarray) -> DataFrame:
    """Append ``pc1``, ``pc2`` and so on: the dot products of the scaled features with each axis."""
    scaled_features = vectors.scale_features(scaler)
    return df.selectExpr(
        "*",
        *(
            f"{vectors.dot(scaled_features, map(sql.double, axis))} AS pc{i}"
            for i, axis in enumerate(axes, 1)
        ),
    )


def reconstruct(
    projected_df: DataFrame, axes: np.ndarray, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Append the scaled features reconstructed from ``pc1``, ``pc2`` and so on (the inverse PCA transform)."""
    pc_columns = [f"pc{i}" for i in range(1, len(axes) + 1)]
    feature_exprs = (
        vectors.dot(pc_columns, map(sql.double, loadings)) for loadings in axes.T
    )
    return projected_df.selectExpr(
        "*",
        *(
            f"{expr} AS {sql.column(name)}"
            for name, expr in zip(features, feature_exprs)
        ),
    )
