"""Batch and streaming queries that score the request log and monitor incoming requests.

All queries deduplicate redelivered requests. A request is valid if its body has all 19 features as finite numbers.
Streams that score with the latest model reprocess from scratch when it changes, so their output never mixes models.
"""

from pyspark.sql import DataFrame, SparkSession

from cohorta.operators import monitoring
from cohorta.operators.requests import (
    accepted_requests,
    score,
    score_as_of,
    deduplicate_requests,
)
from cohorta.plans.scoring import run_request_validation, run_scoring
from cohorta.runtime import new_temp_path
from cohorta.schema import KEY, SCORED
from cohorta.sources.tables import Tables
from cohorta.streaming.kmeans import StreamingKMeansJob, StreamingKMeansSettings
from cohorta.streaming.requests import (
    CustomerSegmentsJob,
    RejectCountsJob,
    ReloadingScoringJob,
    RequestScoringJob,
    SegmentCountsJob,
)

_REQUESTS_TABLE = "scoring_requests"


def _scored(tables: Tables) -> DataFrame:
    scored_df = score(
        accepted_requests(tables.read(_REQUESTS_TABLE)), tables.models().newest()
    )
    return deduplicate_requests(
        scored_df.select("request_id", KEY, "requested_at", "cluster")
    )


def validate_scoring_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each request's 19 features, list invalid fields, and write accepted and rejected requests separately."""
    requests_df = Tables(spark, data_dir).read(_REQUESTS_TABLE)
    accepted_df, rejected_df = run_request_validation(
        requests_df, output_dir or new_temp_path(spark, "requests")
    )
    return accepted_df.selectExpr(
        "request_id", "true AS accepted", "0 AS bad_count", "'' AS bad_fields"
    ).unionByName(
        rejected_df.selectExpr(
            "request_id", "false AS accepted", "bad_count", "bad_fields"
        )
    )


def score_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score valid requests with the latest model and quarantine the invalid ones."""
    tables = Tables(spark, data_dir)
    model = tables.models().newest()
    scored_df, _ = run_scoring(
        tables.read(_REQUESTS_TABLE),
        model,
        output_dir or new_temp_path(spark, "scoring"),
    )
    return scored_df


def score_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with the model that was active at request time."""
    tables = Tables(spark, data_dir)
    scored_df = score_as_of(
        accepted_requests(tables.read(_REQUESTS_TABLE)), tables.models().load_all()
    )
    return deduplicate_requests(scored_df.select(*SCORED.names))


def segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect segment changes between each customer's consecutive valid requests."""
    return monitoring.segment_changes(_scored(Tables(spark, data_dir)))


def scored_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers scored per week and segment, a metric that high-volume accounts cannot skew."""
    return monitoring.weekly_distinct_customers(_scored(Tables(spark, data_dir)))


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly feature drift in requests relative to the latest model's scaler, to signal when to retrain."""
    tables = Tables(spark, data_dir)
    accepted_df = deduplicate_requests(
        accepted_requests(tables.read(_REQUESTS_TABLE)).drop("channel")
    )
    return monitoring.weekly_drift(accepted_df, tables.models().newest().scaler)


def scoring_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request values outside the customer table's min/max range, to detect callers sending the wrong units."""
    tables = Tables(spark, data_dir)
    return monitoring.count_out_of_range(
        accepted_requests(tables.read(_REQUESTS_TABLE)), tables.customers()
    )


def score_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the request stream exactly once across restarts, and return all requests scored so far."""
    tables = Tables(spark, data_dir)
    job = RequestScoringJob(
        spark,
        output_dir or new_temp_path(spark, "stream-scoring"),
        tables.models().newest(),
    )
    return job.catch_up(tables.stream(_REQUESTS_TABLE))


def stream_model_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Respond to each streamed request using the model active at its arrival time, hot-reloading new models."""
    tables = Tables(spark, data_dir)
    job = ReloadingScoringJob(
        spark, output_dir or new_temp_path(spark, "answers"), tables.models()
    )
    return job.catch_up(tables.stream(_REQUESTS_TABLE))


def stream_segment_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts of valid requests per hour and segment; late requests count toward their event-time hour."""
    tables = Tables(spark, data_dir)
    job = SegmentCountsJob(
        spark,
        output_dir or new_temp_path(spark, "segment-counts"),
        tables.models().newest(),
    )
    return job.catch_up(tables.stream(_REQUESTS_TABLE))


def stream_reject_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of rejected requests per channel, to detect callers sending invalid bodies."""
    job = RejectCountsJob(spark, output_dir or new_temp_path(spark, "reject-counts"))
    return job.catch_up(Tables(spark, data_dir).stream(_REQUESTS_TABLE))


def upsert_customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each customer's current segment, upserting from their latest valid request."""
    tables = Tables(spark, data_dir)
    job = CustomerSegmentsJob(
        spark,
        output_dir or new_temp_path(spark, "customer-segments"),
        tables.models().newest(),
    )
    job.begin_with(tables.customers())
    return job.catch_up(tables.stream(_REQUESTS_TABLE)).drop("requested_at")


def stream_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamingKMeansSettings = StreamingKMeansSettings(),
) -> DataFrame:
    """Update the latest model's centroids with streaming k-means, decaying the weight of older requests."""
    tables = Tables(spark, data_dir)
    job = StreamingKMeansJob(
        spark,
        output_dir or new_temp_path(spark, "centroids"),
        tables.models().newest(),
        settings,
    )
    return job.catch_up(tables.stream(_REQUESTS_TABLE))
