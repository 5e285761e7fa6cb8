"""Streaming k-means: update a saved model's centroids from the request stream between training runs."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from cohorta.functions import sql, vectors
from cohorta.model import SegmentModel
from cohorta.operators.assignment import assign_with_all_models
from cohorta.operators.requests import accepted_requests
from cohorta.runtime import create_small_df
from cohorta.streaming.job import DeduplicatedRequestJob, RunningTotals, get_model_dir

# Event-time windows are aligned to this Monday.
_WINDOW_ORIGIN = datetime(1970, 1, 5)


@dataclass(frozen=True)
class StreamingKMeansSettings:
    """Settings that control how quickly the centroids adapt.

    A request's weight decays exponentially, halving every ``half_life``. Each saved centroid counts as ``prior_weight``
    requests sent when the model was saved. The centroids used for assignment are updated once per ``step``.
    """

    half_life: timedelta = timedelta(days=14)
    prior_weight: float = 100.0
    step: timedelta = timedelta(days=7)


class StreamingKMeansJob(DeduplicatedRequestJob):
    """Mini-batch k-means with time decay: each centroid is the weighted mean of its saved position and its requests.

    Mini-batches are tumbling event-time windows (steps), not the stream's micro-batches. Requests in step ``n`` are
    assigned to the centroids as of the end of step ``n - 2``, which allows one full step of lateness. Within that
    bound, the result is independent of arrival order and batch boundaries. Later requests still count, weighted by
    their age. Only aggregates per step and cluster are stored. The model's scaler and cluster IDs stay fixed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: SegmentModel,
        settings: StreamingKMeansSettings = StreamingKMeansSettings(),
    ) -> None:
        super().__init__(spark, get_model_dir(folder, model))
        self._saved, self._settings = model, settings
        weighted_sum_ddl = ", ".join(
            f"pull_{i} DOUBLE" for i in range(len(model.scaler.features))
        )
        self._columns = f"step BIGINT, cluster INT, requests BIGINT, weight DOUBLE, {weighted_sum_ddl}"
        self._totals = RunningTotals(
            spark, f"{self.folder}/sums", self._columns, ["step", "cluster"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        features = self._saved.scaler.features
        # Cap event time at logged_at so that a client clock running ahead cannot decay all other weights.
        event_micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '{_WINDOW_ORIGIN}', least(requested_at, logged_at))"
        time_in_steps = f"{event_micros} / {sql.double(self._settings.step / timedelta(microseconds=1))}"
        columns = (
            "request_id",
            "requested_at",
            f"{time_in_steps} AS time",
            f"floor({time_in_steps}) AS step",
        )
        return accepted_requests(stream, features).selectExpr(
            *columns, *map(sql.column, features)
        )

    def store_fresh(self, requests: DataFrame, batch_id: int) -> None:
        stored_rows = self._totals.read().collect()
        new_rows = []
        for (step,) in sorted(requests.select("step").distinct().collect()):
            centroids, _ = self._centroids(
                self._by_step([*stored_rows, *new_rows]), step - 2
            )
            new_rows += self._sums(
                requests.filter(f"step = {step}"), centroids
            ).collect()
        self._totals.add(create_small_df(self.spark, new_rows, self._columns), batch_id)

    def model(self) -> SegmentModel:
        """Return a copy of the saved model with the current centroids."""
        sums = self._by_step(self._totals.read().collect())
        return replace(
            self._saved, centroids=self._centroids(sums, max(sums, default=-np.inf))[0]
        )

    def result(self) -> DataFrame:
        """Return the ``center`` in original units and its ``shift`` in standard deviations, per cluster and feature.

        ``weight`` is the cluster's weight at the end of the last step that has requests.
        """
        sums = self._by_step(self._totals.read().collect())
        scaler = self._saved.scaler
        centroids, weights = self._centroids(sums, max(sums, default=-np.inf))
        centers = centroids * scaler.scales + scaler.means
        shifts = centroids - self._saved.centroids
        return create_small_df(
            self.spark,
            (
                (
                    cluster,
                    *feature_stats,
                    sum(int(step_sums[cluster, 0]) for step_sums in sums.values()),
                    weight,
                )
                for cluster, weight in enumerate(weights)
                for feature_stats in zip(
                    scaler.features, centers[cluster], shifts[cluster]
                )
            ),
            "cluster INT, feature STRING, center DOUBLE, shift DOUBLE, requests BIGINT, weight DOUBLE",
        )

    def _by_step(self, rows: Iterable[Row]) -> dict[int, np.ndarray]:
        """Map each step to a matrix with one row per cluster: request count, total weight and weighted feature sums."""
        k, num_features = self._saved.centroids.shape
        sums = defaultdict(lambda: np.zeros((k, num_features + 2)))
        for step, cluster, *aggregates in sorted(rows):
            sums[step][cluster] += aggregates
        return sums

    def _centroids(
        self, sums: Mapping[int, np.ndarray], last_step: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the centroids and their weights as of the end of ``last_step``."""
        saved_centroids = self._saved.centroids
        decay = self._fading()
        prior_age = max(
            last_step
            + 1
            - (self._saved.saved_at - _WINDOW_ORIGIN) / self._settings.step,
            0,
        )
        total = (
            self._settings.prior_weight
            * decay**prior_age
            * np.column_stack([np.ones(len(saved_centroids)), saved_centroids])
        )
        total += sum(
            decay ** (last_step - step) * step_sums[:, 1:]
            for step, step_sums in sums.items()
            if step <= last_step
        )
        weights = total[:, :1]
        return (
            np.divide(
                total[:, 1:],
                weights,
                out=saved_centroids.copy(),
                where=weights > 1e-200,
            ),
            weights.ravel(),
        )

    def _fading(self) -> float:
        """Return the decay factor: the fraction of its weight that a request retains after one step."""
        return 0.5 ** (self._settings.step / self._settings.half_life)

    def _sums(self, requests: DataFrame, centroids: np.ndarray) -> DataFrame:
        """Aggregate request count, end-of-step weight and weighted feature sums by step and nearest centroid."""
        weighted_sums = {
            f"pull_{i}": f"sum(weight * {value})"
            for i, value in enumerate(vectors.scale_features(self._saved.scaler))
        }
        return (
            assign_with_all_models(
                requests, [replace(self._saved, centroids=centroids)]
            )
            .selectExpr(
                "*", f"pow({sql.double(self._fading())}, step + 1 - time) AS weight"
            )
            .groupBy("step", "cluster")
            .agg(
                *sql.aliased_columns(
                    requests="count(*)", weight="sum(weight)", **weighted_sums
                )
            )
        )
