"""Plain Python and NumPy reference implementations of the library's logic, used as test oracles."""

import json
import math
import re
from fractions import Fraction

import numpy as np

from cohorta.queries.features_sql import FEATURE_VECTORS_SQL
from tests.support.tables import run_sql


def number(text):
    if text is None or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def whole(text):
    exact = None if number(text) is None else Fraction(text)
    return (
        int(exact)
        if exact is not None and exact.denominator == 1 and -(2**63) <= exact < 2**63
        else None
    )


class JsonNumber(str):
    """An unquoted JSON number that preserves its original text."""


def parse_json_object(text):
    """Parse a strictly valid JSON object into a dict, or return None for any other input."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def parse_request_value(text, feature):
    value = (parse_json_object(text) or {}).get(feature)
    return (
        float(value)
        if isinstance(value, bool)
        else number(value) if isinstance(value, str) else None
    )


def find_elbow(ks, inertias):
    """Return the k at the first elbow of the inertia curve, or None if there is no elbow."""
    if (
        not ks
        or not inertias
        or len(ks) != len(inertias)
        or None in ks
        or None in inertias
    ):
        return None
    if (
        len(set(ks)) < len(ks)
        or not all(map(math.isfinite, inertias))
        or min(inertias) == max(inertias)
    ):
        return None
    ks, inertias = map(np.array, zip(*sorted(zip(ks, inertias))))
    differences = (1 - (inertias - inertias.min()) / np.ptp(inertias)) - (
        ks - ks.min()
    ) / np.ptp(ks)
    candidate = threshold = None
    for i in range(len(ks) - 1):
        window = differences[max(i - 1, 0) : i + 2]
        if differences[i] == window.max():
            candidate = int(ks[i])
            threshold = differences[i] - 1 / (len(ks) - 1)
        if differences[i] == window.min():
            threshold = 0
        if candidate is not None and differences[i + 1] < threshold:
            return candidate
    return None


def customers(data_dir):
    """Return the keys and feature matrix of the integrated customers, in ascending key order."""
    table = run_sql(f"{FEATURE_VECTORS_SQL} ORDER BY id_cliente", data_dir).to_pydict()
    return table["id_cliente"], np.array(table["features"])


def standardize(points, by=None):
    by = points if by is None else by
    return (points - by.mean(axis=0)) / np.where(
        np.ptp(by, axis=0) > 0, by.std(axis=0), 1
    )


def squared_distances(points, centroids):
    return np.stack(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids], axis=1
    )


def cluster_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def run_lloyd(points, centroids, tolerance=1e-4):
    """Run Lloyd's algorithm and return the final centroids and the iteration count."""
    for iteration in range(1, 301):
        labels = squared_distances(points, centroids).argmin(axis=1)
        updated = np.array(
            [
                points[labels == c].mean(axis=0) if c in labels else old
                for c, old in enumerate(centroids)
            ]
        )
        if np.square(updated - centroids).sum() <= tolerance:
            return updated, iteration
        centroids = updated
    return centroids, 300


def best_inertia(points, k, n_init=10, seed=7):
    """Return the lowest inertia across ``n_init`` runs with k-means++ initialisation."""
    rng, inertias = np.random.default_rng(seed), []
    for _ in range(n_init):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids.append(rng.choice(points, p=sq_distances / sq_distances.sum()))
        inertias.append(
            squared_distances(points, run_lloyd(points, np.array(centroids))[0])
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def assert_clustering_quality(points, labels, k, rtol):
    """Assert that no cluster is empty, at least 99% of points are nearest their own cluster mean,
    and inertia exceeds the best reference fit by at most the relative tolerance ``rtol``.
    """
    assert sorted(set(labels)) == list(range(k))
    sq_distances = squared_distances(points, cluster_means(points, labels))
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert sq_distances[np.arange(len(points)), labels].sum() <= (
        1 + rtol
    ) * best_inertia(points, k)


def silhouette_scores(points, labels):
    scores = []
    for point, label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        peer_count = (labels == label).sum() - 1
        a = distances[labels == label].sum() / max(peer_count, 1)
        b = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append((b - a) / max(a, b) if peer_count and max(a, b) > 0 else 0.0)
    return np.array(scores)


def principal_axes(points):
    """Return the first two principal axes of the standardised points and their explained variance ratios."""
    _, singular_values, axes = np.linalg.svd(standardize(points), full_matrices=False)
    oriented_axes = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
    return (
        np.array(oriented_axes),
        (singular_values**2 / np.sum(singular_values**2))[:2],
    )
