"""Reporting and visualization queries over current customers, segmented with the latest model."""

from pyspark.sql import DataFrame, SparkSession

from cohorta.functions import numbers
from cohorta.operators import segments
from cohorta.operators.assignment import assign, label
from cohorta.operators.models import centroid_table, models_table
from cohorta.runtime import output_path, create_small_df, write_table
from cohorta.schema import KEY, PROFILE_MEANS, SEGMENT_PROFILE
from cohorta.sources.csv_files import write_summary_csv
from cohorta.sources.tables import Tables


def _assign_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return assign(tables.customers(), tables.models().newest())


def _load_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return label(tables.customers(), tables.models().newest())


def assign_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's nearest cluster and the Euclidean distance to its centroid."""
    return _assign_customers(spark, data_dir).selectExpr(
        KEY, "cluster", "sqrt(squared_distance) AS distance"
    )


def label_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return ``labelled``: the full customer table with each customer's segment and PCA coordinates."""
    return write_table(
        _load_labelled_customers(spark, data_dir),
        output_path(spark, output_dir, "labelled"),
    )


def segment_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each segment's size and seven feature means, and write them to ``profile`` as CSV, ordered by segment."""
    profile_df = create_small_df(
        spark,
        segments.segment_profile(_assign_customers(spark, data_dir)).collect(),
        SEGMENT_PROFILE,
    )
    write_summary_csv(profile_df, output_path(spark, output_dir, "profile"))
    return profile_df


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's seven profile measures, rounded half to even like the segment profile for comparison."""
    rounded_exprs = (
        f"{numbers.round_half_even(measure)} AS {measure}"
        for measure in PROFILE_MEANS.values()
    )
    return _assign_customers(spark, data_dir).selectExpr(KEY, "cluster", *rounded_exprs)


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's customer count and share of the total, ordered by segment."""
    return segments.segment_sizes(_assign_customers(spark, data_dir))


def segment_points(spark: SparkSession, data_dir: str, cluster: int = 0) -> DataFrame:
    """Return all customers in one segment with their two PCA coordinates."""
    return segments.segment_points(_load_labelled_customers(spark, data_dir), cluster)


def feature_plane(
    spark: SparkSession,
    data_dir: str,
    x: str = "horas_consumo_mensual",
    y: str = "gasto_mensual",
) -> DataFrame:
    """Return customers and centroids as points over two features in original units, by default hours and spend."""
    tables = Tables(spark, data_dir)
    model = tables.models().newest()
    return segments.feature_plane(
        assign(tables.customers(), model),
        centroid_table(models_table(spark, [model])),
        x,
        y,
    )


def pca_density(
    spark: SparkSession, data_dir: str, cell_width: float = 0.25
) -> DataFrame:
    """Bin the PCA coordinates into a grid and count customers per segment and cell, small enough to plot."""
    return segments.density_grid(_load_labelled_customers(spark, data_dir), cell_width)


def segment_sample(spark: SparkSession, data_dir: str, size: int = 200) -> DataFrame:
    """Draw a reproducible random sample of up to ``size`` customers per segment, for charts and spot checks."""
    return segments.segment_sample(
        _load_labelled_customers(spark, data_dir), size
    ).select("cluster", "draw_no", KEY, "pc1", "pc2")


def segment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each segment's features by effect size relative to all customers, to help name the segments."""
    return segments.segment_effect_sizes(_assign_customers(spark, data_dir))


def segment_plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers and spend by segment, plan and primary device, since mean ordinal codes are uninformative."""
    return segments.category_breakdown(_assign_customers(spark, data_dir))


def segment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and approximate percentiles of every feature within each segment."""
    return segments.segment_quantiles(_assign_customers(spark, data_dir))


def segment_outliers(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return each segment's ``count`` customers farthest from the centroid, with the feature that deviates most."""
    tables = Tables(spark, data_dir)
    return segments.segment_outliers(
        tables.customers(), tables.models().newest(), count
    )
