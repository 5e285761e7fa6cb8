"""Fitted parameters of a segmentation model. They take a few kilobytes, regardless of the number of customers."""

from dataclasses import dataclass, field
from datetime import UTC, datetime

import numpy as np

from cohorta.schema import FEATURES


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True, eq=False)
class Scaler:
    """Feature standardization parameters. A scaled value is ``(value - mean) / scale``."""

    means: np.ndarray
    scales: np.ndarray
    features: tuple[str, ...] = FEATURES


@dataclass(frozen=True, eq=False)
class SegmentModel:
    """A scaler, one scaled centroid per segment and the PCA loadings used for visualization.

    A segment's id is its row index in ``centroids``.
    """

    scaler: Scaler
    centroids: np.ndarray
    axes: np.ndarray
    model_id: int = 0
    saved_at: datetime = field(default_factory=utc_now)
