"""Standardize features to zero mean and unit variance, so that no feature dominates because of its units."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row

from cohorta.errors import NotEnoughDataError
from cohorta.functions import sql, vectors
from cohorta.model import Scaler
from cohorta.schema import FEATURES, KEY


def feature_vectors(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return the key and an array of the unscaled ``features``, in feature order."""
    return df.selectExpr(KEY, f"{vectors.feature_array(features)} AS features")


def unpivot_features(
    df: DataFrame, id_exprs: Iterable[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per input row and feature, with ``id_exprs``, the zero-based ``position`` and the ``value``.

    Aggregate the result immediately. The long-format rows then exist only inside one whole-stage codegen loop, and
    a single small aggregation covers all features.
    """
    return df.selectExpr(
        *id_exprs, f"posexplode({vectors.feature_array(features)}) AS (position, value)"
    )


def feature_name(position: str = "position", features: Sequence[str] = FEATURES) -> str:
    """Return a SQL expression for the name of the feature at a zero-based position."""
    return f"{sql.string_array(features)}[{position}]"


@dataclass(frozen=True, eq=False)
class Moments:
    """Single-pass statistics for a set of customers. ``correlations`` holds the standardized features' covariances."""

    customers: int
    scaler: Scaler
    correlations: np.ndarray | None


def compute_moments_by(
    df: DataFrame,
    group_expr: str,
    features: Sequence[str] = FEATURES,
    correlations: bool = False,
) -> dict[int, Moments]:
    """Compute the moments for each value of ``group_expr``, a low-cardinality integer expression, in one pass.

    Each scale is the population standard deviation, or 1 for a constant feature. Constant features are detected by
    comparing min and max, which floating-point summation error cannot affect. The input must have no missing values.
    """
    # Covariance is symmetric, so pairing each feature with the next n // 2 (wrapping around) covers every pair.
    num_features = len(features)
    offsets = range(1, num_features // 2 + 1) if correlations else ()
    agg_exprs = sql.aliased_columns(
        customers="count(*)",
        mean="IF(min(value) = max(value), min(value), avg(value))",
        deviation="IF(min(value) = max(value), 0D, stddev_pop(value))",
        covariances=sql.array(
            f"covar_pop(value, get(vector, (position + {offset}) % {num_features}))"
            for offset in offsets
        ),
    )
    stats_df = (
        df.selectExpr(
            f"{group_expr} AS population",
            f"{vectors.feature_array(features)} AS vector",
        )
        .selectExpr("*", "posexplode_outer(vector) AS (position, value)")
        .groupBy("population", "position")
        .agg(*agg_exprs)
    )
    grouped = groupby(sorted(stats_df.collect()), key=lambda row: row.population)
    return {
        group_id: _build_moments(list(rows), features, correlations)
        for group_id, rows in grouped
    }


def _build_moments(
    feature_stats: Sequence[Row], features: Sequence[str], correlations: bool
) -> Moments:
    means, stddevs = np.array([(row.mean, row.deviation) for row in feature_stats]).T
    scaler = Scaler(means, np.where(stddevs > 0, stddevs, 1), tuple(features))
    if not correlations:
        return Moments(feature_stats[0].customers, scaler, None)
    covariances = np.diag(stddevs**2)
    for row in feature_stats:
        pair_indices = (row.position + 1 + np.arange(len(row.covariances))) % len(
            features
        )
        covariances[row.position, pair_indices] = covariances[
            pair_indices, row.position
        ] = row.covariances
    inverse_scales = (stddevs > 0) / scaler.scales
    return Moments(
        feature_stats[0].customers,
        scaler,
        covariances * np.outer(inverse_scales, inverse_scales),
    )


def compute_moments(
    df: DataFrame, features: Sequence[str] = FEATURES, correlations: bool = False
) -> Moments:
    """Compute the moments over all rows."""
    moments = compute_moments_by(df, "0", features, correlations)
    if not moments:
        raise NotEnoughDataError("there are no customers")
    return moments[0]


def standardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each feature with ``(value - mean) / scale``."""
    return df.selectExpr(
        *sql.select_list_with_overrides(
            df.columns, dict(zip(scaler.features, vectors.scale_features(scaler)))
        )
    )


def unstandardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Invert ``standardize``, restoring the original units."""
    return df.selectExpr(
        *sql.select_list_with_overrides(
            df.columns, dict(zip(scaler.features, vectors.unscale_features(scaler)))
        )
    )
