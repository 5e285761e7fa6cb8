"""Feature engineering queries: feature vectors, standardization and PCA."""

from pyspark.sql import DataFrame, SparkSession

from cohorta.operators import pca, scaling
from cohorta.runtime import create_small_df
from cohorta.schema import FEATURES, KEY
from cohorta.sources.tables import Tables


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's vector of the 19 unscaled features in their fixed order."""
    return scaling.feature_vectors(Tables(spark, data_dir).customers())


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and scale: the population standard deviation, or 1 if the feature is constant."""
    moments = scaling.compute_moments(Tables(spark, data_dir).customers())
    scaler_params = zip(FEATURES, moments.scaler.means, moments.scaler.scales)
    return create_small_df(
        spark,
        (
            (name, i, moments.customers, mean, scale)
            for i, (name, mean, scale) in enumerate(scaler_params, 1)
        ),
        "feature STRING, feature_no INT, customers BIGINT, mean DOUBLE, scale DOUBLE",
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the customer features to zero mean and unit variance."""
    customers_df = Tables(spark, data_dir).stored_features()
    return scaling.standardize(
        customers_df, scaling.compute_moments(customers_df).scaler
    )


def unstandardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each customer's features in original units from the latest model's two principal components.

    The difference from the actual values is the reconstruction error, i.e. the information lost in the 2D plot.
    """
    tables = Tables(spark, data_dir)
    model = tables.models().newest()
    projected_df = pca.project(tables.customers(), model.scaler, model.axes).select(
        KEY, "pc1", "pc2"
    )
    return scaling.unstandardize(
        pca.reconstruct(projected_df, model.axes), model.scaler
    ).drop("pc1", "pc2")


def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component PCA and return the loadings, which show the features that drive the most variance."""
    axes = pca.principal_axes(
        scaling.compute_moments(Tables(spark, data_dir).customers(), correlations=True)
    )
    return create_small_df(
        spark,
        (
            (component, *entry)
            for component, axis in enumerate(axes.loadings, 1)
            for entry in zip(FEATURES, axis)
        ),
        "component INT, feature STRING, loading DOUBLE",
    )


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component PCA and project every customer onto the components."""
    customers_df = Tables(spark, data_dir).stored_features()
    moments = scaling.compute_moments(customers_df, correlations=True)
    return pca.project(
        customers_df, moments.scaler, pca.principal_axes(moments).loadings
    ).select(KEY, "pc1", "pc2")


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance ratio of each of the two principal components, and their total."""
    axes = pca.principal_axes(
        scaling.compute_moments(Tables(spark, data_dir).customers(), correlations=True)
    )
    schema = "varianza_pc1 DOUBLE, varianza_pc2 DOUBLE, varianza_total_pca DOUBLE"
    return create_small_df(spark, [(*axes.variance_shares, axes.total_share)], schema)
