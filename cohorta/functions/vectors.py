"""Vector arithmetic, unrolled term by term so that, unlike higher-order array functions, it supports codegen."""

from collections.abc import Iterable

from cohorta.functions import sql
from cohorta.model import Scaler


def feature_array(features: Iterable[str]) -> str:
    """Assemble the feature columns into an array of doubles."""
    return sql.array(f"double({sql.column(feature)})" for feature in features)


def scale_features(scaler: Scaler) -> list[str]:
    """Standardize each feature column using the scaler's means and scales."""
    return [
        f"({sql.column(feature)} - {sql.double(mean)}) / {sql.double(scale)}"
        for feature, mean, scale in zip(
            scaler.features, scaler.means, scaler.scales, strict=True
        )
    ]


def scale_features_per_row(
    features: Iterable[str], means: str, scales: str
) -> list[str]:
    """Like ``scale_features``, but read ``means`` and ``scales`` from array columns in each row."""
    return [
        f"({sql.column(name)} - get({means}, {i})) / get({scales}, {i})"
        for i, name in enumerate(features)
    ]


def unscale_features(scaler: Scaler) -> list[str]:
    """Convert each scaled feature column back to its original units."""
    return [
        f"{sql.column(feature)} * {sql.double(scale)} + {sql.double(mean)}"
        for feature, mean, scale in zip(
            scaler.features, scaler.means, scaler.scales, strict=True
        )
    ]


def squared_distance(left: Iterable[str], right: Iterable[str]) -> str:
    """Compute the squared Euclidean distance between two lists of coordinates."""
    return " + ".join(f"pow({a} - {b}, 2D)" for a, b in zip(left, right, strict=True))


def dot(left: Iterable[str], right: Iterable[str]) -> str:
    """Compute the dot product of two lists of coordinates."""
    return " + ".join(f"({a}) * ({b})" for a, b in zip(left, right, strict=True))
