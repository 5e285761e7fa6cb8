"""Tabular views of saved models, and model comparisons on current customers. Each comparison scans customers once."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohorta.functions import sql
from cohorta.model import SegmentModel
from cohorta.operators.assignment import assign, assign_with_all_models
from cohorta.operators.scaling import feature_name
from cohorta.runtime import create_small_df, union_all
from cohorta.schema import FEATURES, KEY, STORED_MODELS


def _model_row(model: SegmentModel) -> tuple:
    vectors = (model.scaler.means, model.scaler.scales, model.centroids, model.axes)
    return (
        model.model_id,
        model.saved_at,
        *(vector.tolist() for vector in vectors),
        model.scaler.features,
    )


def models_table(spark: SparkSession, models: Iterable[SegmentModel]) -> DataFrame:
    """Return one row per model, using the ``STORED_MODELS`` schema."""
    return create_small_df(spark, map(_model_row, models), STORED_MODELS)


def centroid_table(
    models_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per model and centroid, with an unrounded column per feature in its original unit."""
    return models_df.selectExpr(
        "model_id", "means", "scales", "posexplode(centroids) AS (cluster, centroid)"
    ).selectExpr(
        "model_id",
        *(
            f"centroid[{i}] * scales[{i}] + means[{i}] AS {sql.column(name)}"
            for i, name in enumerate(features)
        ),
        "cluster",
    )


def model_parameters(
    models_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return model parameters in long format, one value per row. ``item`` is a centroid's cluster or an axis number."""
    vectors_expr = """concat(
        array(named_struct('piece', 'mean', 'item', 0, 'amounts', means)),
        array(named_struct('piece', 'scale', 'item', 0, 'amounts', scales)),
        transform(centroids, (amounts, at) -> named_struct('piece', 'centroid', 'item', at, 'amounts', amounts)),
        transform(axes, (amounts, at) -> named_struct('piece', 'axis', 'item', at + 1, 'amounts', amounts)))"""
    return (
        models_df.selectExpr("model_id", f"inline({vectors_expr})")
        .selectExpr("* EXCEPT (amounts)", "posexplode(amounts) AS (position, amount)")
        .selectExpr(
            "model_id",
            "piece",
            "item",
            f"{feature_name(features=features)} AS feature",
            "amount",
        )
    )


def cluster_usage(customers_df: DataFrame, models: Sequence[SegmentModel]) -> DataFrame:
    """Return the ``customers`` count and sum of squared distances (``inertia``) per model and non-empty cluster."""
    aggs = sql.aliased_columns(customers="count(*)", inertia="sum(squared_distance)")
    return (
        assign_with_all_models(customers_df, models)
        .groupBy("model_id", "cluster")
        .agg(*aggs)
    )


def model_inertias(
    customers_df: DataFrame, models: Sequence[SegmentModel]
) -> DataFrame:
    """Return each model's ``k``, ``customers`` and total ``inertia`` on its own scale, even with no customers."""
    placeholders_df = create_small_df(
        customers_df.sparkSession,
        ((model.model_id, len(model.centroids), 0, 0.0) for model in models),
        "model_id BIGINT, k INT, customers BIGINT, inertia DOUBLE",
    )
    aggs = sql.aliased_columns(
        k="max(k)", customers="sum(customers)", inertia="sum(inertia)"
    )
    return (
        union_all([placeholders_df, cluster_usage(customers_df, models)])
        .groupBy("model_id")
        .agg(*aggs)
    )


def _assign_cluster_as(
    df: DataFrame, model: SegmentModel, output_column: str
) -> DataFrame:
    return assign(df, model).selectExpr(
        "* EXCEPT (cluster, squared_distance)", f"cluster AS {output_column}"
    )


def assign_old_and_new(
    customers_df: DataFrame, old_model: SegmentModel, new_model: SegmentModel
) -> DataFrame:
    """Append each customer's ``old_cluster`` and ``new_cluster``, as assigned by the two models."""
    return _assign_cluster_as(
        _assign_cluster_as(customers_df, old_model, "old_cluster"),
        new_model,
        "new_cluster",
    )


def segment_migration(
    customers_df: DataFrame, old_model: SegmentModel, new_model: SegmentModel
) -> DataFrame:
    """Count customers per (old, new) cluster pair, with their ``share`` of the old cluster and its ``best_match``."""
    return (
        assign_old_and_new(customers_df, old_model, new_model)
        .groupBy("old_cluster", "new_cluster")
        .agg(*sql.aliased_columns(customers="count(*)"))
        .selectExpr(
            "*",
            "customers / sum(customers) OVER (PARTITION BY old_cluster) AS share",
            "row_number() OVER (PARTITION BY old_cluster ORDER BY customers DESC, new_cluster) = 1 AS best_match",
        )
    )


def segment_movements(
    current_df: DataFrame, delivered_df: DataFrame, model: SegmentModel
) -> DataFrame:
    """Return each delivered customer's cluster for their current and delivered values, and the ``movement`` type."""
    old_df = _assign_cluster_as(current_df, model, "old_cluster").select(
        KEY, "old_cluster"
    )
    new_df = _assign_cluster_as(delivered_df, model, "new_cluster").select(
        KEY, "delivery_id", "new_cluster"
    )
    movement = "CASE WHEN old_cluster IS NULL THEN 'new' WHEN old_cluster = new_cluster THEN 'same' ELSE 'moved' END"
    return new_df.join(old_df, KEY, "left").selectExpr(
        KEY, "delivery_id", "old_cluster", "new_cluster", f"{movement} AS movement"
    )
