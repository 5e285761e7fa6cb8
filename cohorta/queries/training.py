"""Queries that train segmentation models and select the number of clusters."""

from pyspark.sql import DataFrame, SparkSession

from cohorta.operators import elbow, stability
from cohorta.operators.kmeans import Clustering, KMeansSettings
from cohorta.operators.segmentation import (
    TrainingSettings,
    fit_curve,
    fit_segmentation,
    inertias_of,
    refit,
)
from cohorta.plans import training
from cohorta.plans.deliveries import merge_deliveries
from cohorta.plans.retraining import run_retraining
from cohorta.runtime import new_temp_path, create_small_df
from cohorta.schema import FEATURES, INTEGRATED, KEY
from cohorta.sources.model_store import ModelStore
from cohorta.sources.tables import CUSTOMER_TABLES, Tables


def train_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    strict: bool = False,
) -> DataFrame:
    """Run the training pipeline, save the model and results, and return customers with cluster and PCA coordinates."""
    sources = Tables(spark, data_dir).sources_as_stored()
    run = training.run_training(
        sources, output_dir or new_temp_path(spark, "training"), settings, strict
    )
    return run.read("customers")


def train_then_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train and save a model, load it to score the requests, and return the clusters of customers and requests."""
    tables = Tables(spark, data_dir)
    base_dir = output_dir or new_temp_path(spark, "training")
    assigned_df, scored_df = training.run_training_then_scoring(
        tables.sources_as_stored(), tables.read("scoring_requests"), base_dir, settings
    )
    customers_df = assigned_df.selectExpr(
        "'customer' AS kind", f"{KEY} AS record_id", "cluster"
    )
    return customers_df.unionByName(
        scored_df.selectExpr("'request' AS kind", "request_id AS record_id", "cluster")
    )


def model_metrics(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train a model and return one metrics row: silhouette, k, customer count, explained variance and inertia curve."""
    customers_df = Tables(spark, data_dir).stored_features()
    segmentation = fit_segmentation(customers_df, settings)
    silhouette = training.estimate_silhouette(customers_df, segmentation, settings)
    return training.training_metrics(
        spark, segmentation, silhouette, len(CUSTOMER_TABLES)
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Merge the deliveries, retrain, and promote the new model only if its silhouette score beats the current model's.

    Writes the merged ``customers`` table, the ``runs`` and the ``models`` store under ``output_dir``. Scoring loads from
    that store, which contains the previously saved models plus the new one if it was promoted.
    """
    tables = Tables(spark, data_dir)
    base_dir = output_dir or new_temp_path(spark, "retraining")
    saved_models = tables.models().load_all()
    store = ModelStore(spark, f"{base_dir}/models")
    store.add_missing(saved_models)
    merged_table = merge_deliveries(
        tables.customers(), *tables.deliveries(), f"{base_dir}/customers"
    )
    customers_df = merged_table.read().select(*INTEGRATED.names)
    return run_retraining(
        tables.sources(),
        customers_df,
        saved_models[-1],
        store,
        f"{base_dir}/runs",
        settings,
    )


def _build_centroids_df(spark: SparkSession, fit: Clustering) -> DataFrame:
    return create_small_df(
        spark,
        (
            (cluster, feature, center, fit.sizes[cluster], fit.inertias[cluster])
            for cluster, centroid in enumerate(fit.centroids)
            for feature, center in zip(FEATURES, centroid)
        ),
        "cluster INT, feature STRING, center DOUBLE, customers BIGINT, inertia DOUBLE",
    )


def kmeans_fit(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    search: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Fit k-means (best of ten initializations) and return each cluster's standardized centroid, size and inertia."""
    settings = TrainingSettings(ks=[k], fallback_k=k, kmeans=search)
    return _build_centroids_df(
        spark, fit_curve(Tables(spark, data_dir).stored_features(), settings)[k]
    )


def kmeans_fit_approx(
    spark: SparkSession, data_dir: str, k: int = 3, sample_points: int = 5_000
) -> DataFrame:
    """Like ``kmeans_fit``, but fit on small weighted samples, then evaluate in one full scan and select the best fit."""
    settings = TrainingSettings(ks=[k], fallback_k=k)
    return _build_centroids_df(
        spark,
        fit_curve(Tables(spark, data_dir).stored_features(), settings, sample_points)[
            k
        ],
    )


def inertia_curve(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Fit k-means for each k from 2 to 8, return the best inertia and centroids per k, and flag the elbow."""
    fits_by_k = fit_curve(Tables(spark, data_dir).stored_features(), settings)
    chosen_k = elbow.choose_k(spark, {0: inertias_of(fits_by_k)}, settings.fallback_k)[
        0
    ]
    return create_small_df(
        spark,
        (
            (k, fit.inertia, k == chosen_k, fit.centroids.tolist())
            for k, fit in sorted(fits_by_k.items())
        ),
        "k INT, inertia DOUBLE, chosen BOOLEAN, centroids ARRAY<ARRAY<DOUBLE>>",
    )


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the latest model on current customers, preserving its cluster IDs, and save it under the next model ID."""
    tables = Tables(spark, data_dir)
    latest_model = tables.models().newest()
    model, fit = refit(tables.stored_features(), latest_model)
    ModelStore(spark, output_dir or new_temp_path(spark, "models")).save(model)
    return create_small_df(
        spark,
        (
            (cluster, feature, center, fit.sizes[cluster], fit.iterations)
            for cluster, centroid in enumerate(
                fit.centroids * model.scaler.scales + model.scaler.means
            )
            for feature, center in zip(FEATURES, centroid)
        ),
        "cluster INT, feature STRING, center DOUBLE, customers BIGINT, rounds INT",
    )


def segments_per_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train and save a separate segmentation model per plan, and return each customer's k and cluster."""
    plan_col = "plan_streaming"
    customers_df = Tables(spark, data_dir).stored_features(plan_col)
    base_dir = output_dir or new_temp_path(spark, "plan-models")
    return training.run_training_per_category(
        customers_df, plan_col, base_dir, settings
    ).select(KEY, plan_col, "k", "cluster")


def segment_stability(
    spark: SparkSession,
    data_dir: str,
    trials: int = 5,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train, refit on 50% subsamples with different seeds, and measure how often each segment's customers co-cluster."""
    customers_df = Tables(spark, data_dir).stored_features()
    model = fit_segmentation(customers_df, settings).model
    return stability.segment_stability(customers_df, model, trials, settings=settings)


def select_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k at the first elbow of each recorded inertia curve, falling back to 4 if there is no elbow."""
    return elbow.select_elbow(Tables(spark, data_dir).read("run_curves")).select(
        "run_id", "chosen_k", "fallback"
    )


def curve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each recorded inertia curve's parallel arrays into rows for the elbow plot."""
    return elbow.curve_points(Tables(spark, data_dir).read("run_curves"))
