"""Retrain the model and promote the candidate only if it improves the silhouette score."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorta.model import SegmentModel, utc_now
from cohorta.operators.integration import CustomerSources, etl_report
from cohorta.operators.models import assign_old_and_new
from cohorta.operators.segmentation import TrainingSettings, fit_segmentation
from cohorta.operators.silhouette import estimate_silhouettes
from cohorta.plans.results import store_results
from cohorta.plans.training import record_silhouette, training_metrics
from cohorta.runtime import run_concurrently, create_small_df
from cohorta.schema import KEY
from cohorta.sources.csv_files import write_summary_csv
from cohorta.sources.model_store import ModelStore
from cohorta.sources.runs import Run

_log = logging.getLogger(__name__)

_DECISION_SCHEMA = (
    "old_silhouette DOUBLE, new_silhouette DOUBLE, promoted BOOLEAN, model_id BIGINT"
)


def run_retraining(
    sources: CustomerSources,
    customers: DataFrame,
    current_model: SegmentModel,
    store: ModelStore,
    output_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on the stored ``customers`` table and return each customer's old and new cluster, plus the decision.

    Both clusterings are scored with the candidate's scaler on the same sampled anchor points. The run and its
    ``decision`` table are written whether or not the candidate is promoted. A promoted model is saved to ``store``
    only after the run completes, so a failure at any point leaves the current model active.
    """
    spark = customers.sparkSession
    fitted = fit_segmentation(customers, settings)
    candidate = replace(fitted.model, model_id=current_model.model_id + 1)
    old_estimate, new_estimate = estimate_silhouettes(
        customers,
        [current_model, candidate],
        settings.silhouette_error,
        candidate.scaler,
    )
    scores = (old_estimate.silhouette_score, new_estimate.silhouette_score)
    promoted = _is_better(*scores)
    decision_df = create_small_df(
        spark,
        [(*scores, promoted, (candidate if promoted else current_model).model_id)],
        _DECISION_SCHEMA,
    )
    metrics = training_metrics(spark, fitted, new_estimate, len(sources))

    with Run.begin(spark, output_dir) as run:
        run_concurrently(
            spark,
            lambda: store_results(run, customers, candidate, lambda: metrics),
            lambda: write_summary_csv(
                etl_report(sources, customers), run.path_of("etl_report")
            ),
            lambda: record_silhouette(run, new_estimate, settings),
            lambda: decision_df.write.parquet(run.path_of("decision")),
        )
    if promoted:
        store.save(replace(candidate, saved_at=utc_now()))
    _log.info(
        "silhouette %s in service and %s retrained; promoted: %s", *scores, promoted
    )

    decision_columns = (
        F.lit(value).cast(dtype).alias(name)
        for (name, dtype), value in zip(decision_df.dtypes, decision_df.first())
    )
    return assign_old_and_new(customers, current_model, candidate).select(
        KEY, "old_cluster", "new_cluster", *decision_columns
    )


def _is_better(old_score: float | None, new_score: float | None) -> bool:
    """Return whether the new score is higher. A single-cluster result has no score (None) and ranks lowest."""
    return new_score is not None and (old_score is None or new_score > old_score)
