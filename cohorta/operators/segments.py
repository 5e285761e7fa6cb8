"""Segment reports. The input is customers with a ``cluster`` column and, where noted, ``pc1`` and ``pc2``.

``cluster`` has low cardinality and may be heavily skewed, so no report shuffles a whole cluster to one task. Each
aggregates or limits the rows first, so window functions and collected lists only process a few rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohorta.functions import draws, numbers, sql, vectors
from cohorta.model import SegmentModel
from cohorta.operators.assignment import assign
from cohorta.operators.ranking import top_n_per_group
from cohorta.operators.scaling import feature_name, unpivot_features
from cohorta.schema import CATEGORY_CODES, FEATURES, KEY, PROFILE_MEANS

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def segment_profile(
    clustered_df: DataFrame, mean_columns: Mapping[str, str] = PROFILE_MEANS
) -> DataFrame:
    """Return each cluster's size (``usuarios``) and column means rounded to two decimals, ordered by cluster."""
    mean_exprs = {
        alias: numbers.round_half_even(f"avg({sql.column(column)})")
        for alias, column in mean_columns.items()
    }
    return (
        clustered_df.groupBy("cluster")
        .agg(*sql.aliased_columns(usuarios="count(*)", **mean_exprs))
        .orderBy("cluster")
    )


def segment_sizes(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's ``customers`` count and ``share`` of the total, ordered by cluster."""
    return (
        clustered_df.groupBy("cluster")
        .agg(*sql.aliased_columns(customers="count(*)"))
        .agg(
            *sql.aliased_columns(
                everyone="sum(customers)",
                sizes="collect_list(struct(cluster, customers))",
            )
        )
        .selectExpr("inline(sizes)", "everyone")
        .selectExpr("cluster", "customers", "customers / everyone AS share")
        .orderBy("cluster")
    )


def segment_points(clustered_df: DataFrame, cluster: int) -> DataFrame:
    """Return the key, ``pc1`` and ``pc2`` of every customer in the given cluster."""
    return clustered_df.filter(clustered_df["cluster"] == cluster).select(
        KEY, "pc1", "pc2"
    )


def feature_plane(
    clustered_df: DataFrame, centroids: DataFrame, x: str, y: str
) -> DataFrame:
    """Union customers and centroids on two features in original units, with ``kind`` identifying the row type."""
    columns = ("cluster", sql.column(x), sql.column(y))
    return clustered_df.selectExpr(
        "'customer' AS kind", f"{KEY} AS point_id", *columns
    ).unionByName(
        centroids.selectExpr(
            "'centroid' AS kind", "bigint(cluster) AS point_id", *columns
        )
    )


def density_grid(clustered_df: DataFrame, cell_width: float) -> DataFrame:
    """Count customers per cluster and square grid cell of the ``pc1``, ``pc2`` plane. Lower bounds are inclusive."""
    width = sql.double(cell_width)
    binned_df = clustered_df.selectExpr(
        "cluster", f"floor(pc1 / {width}) AS cell_x", f"floor(pc2 / {width}) AS cell_y"
    )
    return binned_df.groupBy("cluster", "cell_x", "cell_y").agg(
        *sql.aliased_columns(customers="count(*)")
    )


def segment_sample(clustered_df: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Return a deterministic uniform sample of up to ``size`` customers per cluster, numbered by ``draw_no``."""
    randomized_df = clustered_df.selectExpr("*", f"{draws.uniform(seed, KEY)} AS _draw")
    return top_n_per_group(
        randomized_df, "cluster", f"_draw, {KEY}", size, "draw_no"
    ).drop("_draw")


def segment_effect_sizes(
    clustered_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Rank each cluster's features by absolute ``effect``: cluster mean minus overall mean, in standard deviations.

    The overall mean and variance are derived from the per-cluster aggregates, so the input is scanned only once.
    """
    agg_exprs = sql.aliased_columns(
        members="count(*)",
        total="sum(value)",
        variance="var_pop(value)",
        lowest="min(value)",
        highest="max(value)",
    )
    feature_window = "OVER (PARTITION BY position)"
    overall_mean = f"sum(total) {feature_window} / sum(members) {feature_window}"
    sum_of_squares = "members * (variance + pow(segment_mean - overall_mean, 2))"
    overall_stddev = (
        f"sqrt(sum({sum_of_squares}) {feature_window} / sum(members) {feature_window})"
    )
    is_constant = f"min(lowest) {feature_window} = max(highest) {feature_window}"
    # Round so that effects differing only by floating-point error are treated as ties.
    rank_expr = "row_number() OVER (PARTITION BY cluster ORDER BY round(abs(effect), 12) DESC, position)"
    return (
        unpivot_features(clustered_df, ["cluster"], features)
        .groupBy("cluster", "position")
        .agg(*agg_exprs)
        .selectExpr(
            "*", "total / members AS segment_mean", f"{overall_mean} AS overall_mean"
        )
        .selectExpr(
            "*",
            f"IF({is_constant}, 0D, try_divide(segment_mean - overall_mean, {overall_stddev})) AS effect",
        )
        .selectExpr(
            "cluster",
            f"{feature_name(features=features)} AS feature",
            "segment_mean",
            "overall_mean",
            "effect",
            f"{rank_expr} AS place",
        )
    )


def category_breakdown(
    clustered_df: DataFrame, categories: Sequence[str] = tuple(CATEGORY_CODES)
) -> DataFrame:
    """Return ``customers``, their ``share`` of the cluster and ``total_spend`` per cluster and category combination."""
    share_expr = "customers / sum(customers) OVER (PARTITION BY cluster)"
    return (
        clustered_df.groupBy("cluster", *categories)
        .agg(
            *sql.aliased_columns(customers="count(*)", total_spend="sum(gasto_mensual)")
        )
        .selectExpr("* EXCEPT (total_spend)", f"{share_expr} AS share", "total_spend")
    )


def segment_quantiles(
    clustered_df: DataFrame,
    percents: Sequence[int] = (10, 50, 90),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return the exact count, min and max per cluster and feature, and approximate percentiles (mergeable sketches)."""
    probabilities = sql.double_array(percent / 100 for percent in percents)

    def build_stats_expr(feature: str) -> str:
        value = f"double({sql.column(feature)})"
        return f"""named_struct(
            'feature', {sql.string(feature)}, 'lowest', min({value}), 'highest', max({value}),
            'percentiles', percentile_approx({value}, {probabilities}, {_PERCENTILE_ACCURACY}))"""

    percentile_exprs = (
        f"percentiles[{index}] AS p{percent}" for index, percent in enumerate(percents)
    )
    return (
        clustered_df.groupBy("cluster")
        .agg(
            *sql.aliased_columns(
                customers="count(*)", spreads=sql.array(map(build_stats_expr, features))
            )
        )
        .selectExpr("cluster", "customers", "inline(spreads)")
        .selectExpr(
            "cluster", "feature", "customers", "lowest", *percentile_exprs, "highest"
        )
    )


def segment_outliers(
    customers: DataFrame, model: SegmentModel, count: int
) -> DataFrame:
    """Return the ``count`` customers per cluster farthest from its centroid, with the top contributing feature."""
    scaled_vector = sql.array(vectors.scale_features(model.scaler))
    centroids = sql.array(sql.double_array(centroid) for centroid in model.centroids)
    top_feature = feature_name(
        "array_position(gaps, array_max(gaps)) - 1", model.scaler.features
    )
    distances_df = assign(customers, model).selectExpr(
        "*", "sqrt(squared_distance) AS distance"
    )
    return (
        top_n_per_group(
            distances_df, "cluster", f"distance DESC, {KEY}", count, "place"
        )
        .selectExpr(
            "*",
            f"zip_with({scaled_vector}, {centroids}[cluster], (own, center) -> abs(own - center)) AS gaps",
        )
        .selectExpr("cluster", "place", KEY, "distance", f"{top_feature} AS feature")
    )
