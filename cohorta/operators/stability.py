"""Measure cluster stability under resampling and different random seeds."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from cohorta.errors import NotEnoughDataError
from cohorta.functions import draws, sql
from cohorta.model import SegmentModel
from cohorta.operators.assignment import assign, assign_with_all_models
from cohorta.operators.segmentation import TrainingSettings, fit_segmentations
from cohorta.schema import KEY

# Minimum mean Jaccard similarity for a cluster to be considered stable (Hennig, 2007).
STABLE_JACCARD_THRESHOLD = 0.75


def segment_stability(
    customers: DataFrame,
    model: SegmentModel,
    num_trials: int = 5,
    sample_fraction: float = 0.5,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Retrain ``num_trials`` times with the same number of clusters, and compare each result with ``model``.

    Each trial trains on a random ``sample_fraction`` of the customers with its own scaler and seeds, then assigns all
    customers. Two metrics are averaged over the trials for each original cluster: ``together``, the fraction of its
    member pairs that still share a cluster, and ``jaccard``, its Jaccard similarity to the best-matching new cluster.
    Pair counts are derived from the contingency table, so the pairs are never materialized.
    """
    k = len(model.centroids)
    resampled_df = customers.selectExpr(
        "*", f"explode(sequence(1, {num_trials})) AS trial"
    ).filter(
        f"{draws.uniform(sql.string('resample'), settings.kmeans.seed, 'trial', KEY)} < {sql.double(sample_fraction)}"
    )
    trial_fits = fit_segmentations(
        resampled_df, "trial", replace(settings, ks=[k], fallback_k=k)
    )
    if not trial_fits:
        raise NotEnoughDataError(
            f"no resample has the {k} customers that retraining needs"
        )

    agg_exprs = sql.aliased_columns(
        trials="int(count(*))",
        together="avg(together)",
        worst_together="min(together)",
        jaccard="avg(jaccard)",
    )
    return (
        _cluster_agreement(
            customers, model, [fitted.model for fitted in trial_fits.values()]
        )
        .groupBy("original", "customers")
        .agg(*agg_exprs)
        .selectExpr(
            "original AS cluster",
            "* EXCEPT (original)",
            f"jaccard >= {STABLE_JACCARD_THRESHOLD} AS stable",
        )
    )


def _cluster_agreement(
    customers: DataFrame, model: SegmentModel, trial_models: Sequence[SegmentModel]
) -> DataFrame:
    """Compute ``together`` and ``jaccard`` for each trial model and each ``original`` cluster of ``model``."""
    clustered_df = assign(customers, model).selectExpr(
        "* EXCEPT (cluster, squared_distance)", "cluster AS original"
    )
    contingency_df = (
        assign_with_all_models(clustered_df, trial_models)
        .groupBy("model_id", "original", "cluster")
        .agg(*sql.aliased_columns(shared="count(*)"))
        .selectExpr(
            "*",
            "sum(shared) OVER (PARTITION BY model_id, original) AS customers",
            "sum(shared) OVER (PARTITION BY model_id, cluster) AS new_customers",
        )
    )
    return contingency_df.groupBy("model_id", "original", "customers").agg(
        *sql.aliased_columns(
            together="try_divide(sum(shared * (shared - 1D)), customers * (customers - 1D))",
            jaccard="max(shared / (customers + new_customers - shared))",
        )
    )
