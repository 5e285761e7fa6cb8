"""Streaming jobs for scoring requests. Results are independent of arrival order, batch boundaries and restarts."""

from pyspark.sql import DataFrame, SparkSession

from cohorta.functions import sql
from cohorta.model import SegmentModel
from cohorta.operators.assignment import assign
from cohorta.operators.monitoring import daily_reject_counts, hourly_segment_counts
from cohorta.operators.requests import (
    accepted_requests,
    validate_requests,
    score,
    score_as_of,
)
from cohorta.runtime import run_concurrently
from cohorta.schema import SCORING_RESPONSES, FEATURES, KEY, REJECTED, SCORED
from cohorta.sources.model_store import ModelStore
from cohorta.sources.stored_tables import UpsertTable
from cohorta.streaming.job import (
    BatchOutputSink,
    DeduplicatedRequestJob,
    RunningTotals,
    StreamJob,
    get_model_dir,
)


class RequestScoringJob(DeduplicatedRequestJob):
    """Append valid requests to ``scored`` with their cluster, and invalid requests to ``refused``, exactly once."""

    def __init__(self, spark: SparkSession, folder: str, model: SegmentModel) -> None:
        super().__init__(spark, get_model_dir(folder, model))
        self._model = model
        self._scored = BatchOutputSink(spark, f"{self.folder}/scored", SCORED)
        self._refused = BatchOutputSink(spark, f"{self.folder}/refused", REJECTED)

    def prepare(self, stream: DataFrame) -> DataFrame:
        scored = score(
            validate_requests(stream, self._model.scaler.features), self._model
        )
        return scored.select(
            "accepted", *dict.fromkeys([*SCORED.names, *REJECTED.names])
        )

    def store_fresh(self, requests: DataFrame, batch_id: int) -> None:
        run_concurrently(
            requests.sparkSession,
            lambda: self._scored.append(
                requests.filter("accepted").select(*SCORED.names), batch_id
            ),
            lambda: self._refused.append(
                requests.filter("NOT accepted").select(*REJECTED.names), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self._scored.read()

    def refused(self) -> DataFrame:
        """Return the rejected requests with their bodies and invalid fields."""
        return self._refused.read()


class ReloadingScoringJob(DeduplicatedRequestJob):
    """Score each request with the model that was active when it arrived, and append the response to ``answers``.

    The model store is reloaded for each batch, so a model takes effect as soon as it is published. Invalid requests
    and missing or corrupt models do not fail the job: the ``outcome`` is 'refused', 'no_model' or 'scored'.
    """

    def __init__(self, spark: SparkSession, folder: str, models: ModelStore) -> None:
        super().__init__(spark, folder)
        self._models = models
        self._answers = BatchOutputSink(spark, f"{folder}/answers", SCORING_RESPONSES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        accepted_at = "IF(accepted, logged_at, NULL) AS accepted_at"
        return validate_requests(stream).selectExpr(
            "request_id", KEY, "requested_at", "accepted", accepted_at, *FEATURES
        )

    def store_fresh(self, requests: DataFrame, batch_id: int) -> None:
        models = [
            model
            for model in self._models.usable()
            if set(model.scaler.features) <= set(FEATURES)
        ]
        outcome = "CASE WHEN NOT accepted THEN 'refused' WHEN model_id IS NULL THEN 'no_model' ELSE 'scored' END"
        scored = score_as_of(requests, models, at="accepted_at")
        self._answers.append(
            scored.selectExpr(
                *sql.select_list_with_overrides(
                    SCORING_RESPONSES.names, {"outcome": outcome}
                )
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._answers.read()


class SegmentCountsJob(DeduplicatedRequestJob):
    """Maintain running counts of valid requests per hour and cluster."""

    def __init__(self, spark: SparkSession, folder: str, model: SegmentModel) -> None:
        super().__init__(spark, get_model_dir(folder, model))
        self._model = model
        schema = "hour_start TIMESTAMP_NTZ, cluster INT, requests BIGINT"
        self._counts = RunningTotals(
            spark, f"{self.folder}/counts", schema, ["hour_start", "cluster"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        scored = score(
            accepted_requests(stream, self._model.scaler.features), self._model
        )
        return scored.select("request_id", "requested_at", "cluster")

    def store_fresh(self, requests: DataFrame, batch_id: int) -> None:
        self._counts.add(hourly_segment_counts(requests), batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class RejectCountsJob(DeduplicatedRequestJob):
    """Maintain running counts of total, rejected and unparseable requests per day and channel."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "request_day DATE, channel STRING, requests BIGINT, refused BIGINT, unreadable BIGINT"
        self._counts = RunningTotals(
            spark, f"{folder}/counts", schema, ["request_day", "channel"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_requests(stream).select(
            "request_id", "requested_at", "channel", "bad_count"
        )

    def store_fresh(self, requests: DataFrame, batch_id: int) -> None:
        self._counts.add(daily_reject_counts(requests), batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class CustomerSegmentsJob(StreamJob):
    """Upsert each customer's cluster from their latest valid request. Customers without one keep their initial cluster.

    The upsert is idempotent, so this job needs no request deduplication state.
    """

    def __init__(self, spark: SparkSession, folder: str, model: SegmentModel) -> None:
        super().__init__(spark, get_model_dir(folder, model))
        self._model = model
        schema = (
            f"{KEY} BIGINT, cluster INT, request_id BIGINT, requested_at TIMESTAMP_NTZ"
        )
        self._table = UpsertTable(
            spark,
            f"{self.folder}/segments",
            schema,
            [KEY],
            ["requested_at", "request_id"],
        )

    def begin_with(self, customers: DataFrame) -> None:
        """Initialize the table with the integrated customers' cluster assignments, unless it already exists."""
        if not self._table.exists():
            self._table.merge(assign(customers, self._model))

    def prepare(self, stream: DataFrame) -> DataFrame:
        keyed_requests = accepted_requests(
            stream.filter(f"{KEY} IS NOT NULL"), self._model.scaler.features
        )
        return score(keyed_requests, self._model).select(
            KEY, "cluster", "request_id", "requested_at"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(batch)

    def result(self) -> DataFrame:
        return self._table.read()
