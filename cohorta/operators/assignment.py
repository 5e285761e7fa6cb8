"""Nearest-centroid segment assignment. Runs entirely in generated JVM code, without a shuffle."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorta.functions import sql, vectors
from cohorta.model import SegmentModel
from cohorta.operators.pca import project
from cohorta.runtime import create_small_df

# Maximum number of models to broadcast, at about 2 KB each. Above this, Spark chooses the join strategy.
BROADCAST_MODELS = 5_000


def _with_nearest_centroid(
    df: DataFrame, scaled_features: Sequence[str], centroids: Iterable[Iterable[str]]
) -> DataFrame:
    """Append ``cluster`` and ``squared_distance``, given SQL expressions for the scaled features and each centroid.

    Two details keep the generated methods under the JVM's JIT size limit, above which this step is many times slower.
    Null coordinates are replaced with NaN, which avoids a null check per term. Each distance expression also appears
    twice, so that Spark extracts it into its own method.
    """
    coordinates = {
        f"_z{position}": f"coalesce({value}, double('NaN'))"
        for position, value in enumerate(scaled_features)
    }
    distances = ", ".join(
        vectors.squared_distance(coordinates, centroid) for centroid in centroids
    )
    min_distance = "nanvl(_least, NULL)"
    return (
        df.selectExpr("*", *sql.select_list_with_overrides(coordinates, coordinates))
        .selectExpr(
            "*",
            f"array({distances}) AS _distances",
            f"least({distances}, double('NaN')) AS _least",
        )
        .selectExpr(
            f"* EXCEPT ({', '.join(coordinates)}, _distances, _least)",
            sql.evaluate_once(
                cluster=f"int(array_position(_distances, {min_distance}) - 1)",
                squared_distance=min_distance,
            ),
        )
    )


def assign(df: DataFrame, model: SegmentModel) -> DataFrame:
    """Append the ``cluster`` of the nearest centroid and the ``squared_distance`` to it in scaled feature space.

    Ties go to the lowest cluster id. Rows with a missing feature get nulls. ``df`` may be a streaming DataFrame.
    """
    return _with_nearest_centroid(
        df,
        vectors.scale_features(model.scaler),
        (map(sql.double, centroid) for centroid in model.centroids),
    )


def label(df: DataFrame, model: SegmentModel) -> DataFrame:
    """Append ``cluster`` and the PCA coordinates ``pc1`` and ``pc2``, replacing those columns if they exist."""
    assigned_df = assign(df.drop("cluster", "pc1", "pc2"), model)
    return project(assigned_df.drop("squared_distance"), model.scaler, model.axes)


def _model_parameters(model: SegmentModel, features: Sequence[str]) -> tuple:
    """Return a model's id, means, scales and flattened centroids, aligned to ``features``.

    Features that the model doesn't use get an infinite scale, so they contribute nothing to the distance.
    """
    feature_indices = [features.index(feature) for feature in model.scaler.features]
    parameters = np.zeros((2 + len(model.centroids), len(features)))
    parameters[1] = np.inf
    parameters[:, feature_indices] = [
        model.scaler.means,
        model.scaler.scales,
        *model.centroids,
    ]
    return model.model_id, parameters[0], parameters[1], parameters[2:].ravel()


def assign_by_model(df: DataFrame, models: Sequence[SegmentModel]) -> DataFrame:
    """Like ``assign``, but score each row with the model matching its ``model_id``. Unmatched rows get nulls.

    Model parameters are joined in as data, so the query plan doesn't grow with the number of models. Models may use
    different features.
    """
    features = list(
        dict.fromkeys(feature for model in models for feature in model.scaler.features)
    )
    parameters_df = create_small_df(
        df.sparkSession,
        (_model_parameters(model, features) for model in models),
        "model_id BIGINT, _means ARRAY<DOUBLE>, _scales ARRAY<DOUBLE>, _centroids ARRAY<DOUBLE>",
    )
    joined_df = df.join(
        (
            F.broadcast(parameters_df)
            if len(models) <= BROADCAST_MODELS
            else parameters_df
        ),
        "model_id",
        "left",
    )

    scaled_features = vectors.scale_features_per_row(features, "_means", "_scales")
    # For models with fewer clusters, out-of-range coordinates are null. Their distance is null too, so `least` skips it.
    centroids = [
        [
            f"get(_centroids, {cluster * len(features) + feature_idx})"
            for feature_idx in range(len(features))
        ]
        for cluster in range(max(len(model.centroids) for model in models))
    ]
    return _with_nearest_centroid(joined_df, scaled_features, centroids).drop(
        "_means", "_scales", "_centroids"
    )


def assign_with_all_models(df: DataFrame, models: Sequence[SegmentModel]) -> DataFrame:
    """Apply ``assign_by_model`` with every model in a single scan of ``df``, returning one row per input row and model."""
    model_ids = sql.array(f"{model.model_id}L" for model in models)
    return assign_by_model(
        df.selectExpr("*", f"explode({model_ids}) AS model_id"), models
    )
