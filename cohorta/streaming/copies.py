"""Deduplicate redelivered requests in a stream without using the streaming state store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohorta.folders import HadoopPath
from cohorta.functions import periods
from cohorta.operators.requests import deduplicate_requests
from cohorta.runtime import run_concurrently, scratch_tables, materialize

_DAY_EXPR = f"{periods.day('requested_at')} AS day"


class RequestDeduplicator:
    """Deduplicates requests across micro-batches using a table of seen ids, partitioned by request date.

    Duplicates are exact, so they have the same request date as the original. Each batch therefore reads only the
    partitions for its own dates, and still detects duplicates however late they arrive. Partitions that receive no
    more requests are never read again.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def admit(
        self, batch: DataFrame, batch_no: int, write_fn: Callable[[DataFrame], None]
    ) -> None:
        """Call ``write_fn`` with one row per request not seen in earlier batches. A replay yields the same rows."""
        with scratch_tables():
            new_requests_df = materialize(deduplicate_requests(batch), "batch")
            if (
                seen_ids_df := self._earlier_ids(new_requests_df, batch_no)
            ) is not None:
                new_requests_df = materialize(
                    new_requests_df.join(seen_ids_df, "request_id", "left_anti"),
                    "fresh-requests",
                )
            run_concurrently(
                batch.sparkSession,
                lambda: write_fn(new_requests_df),
                lambda: self._remember(new_requests_df, batch_no),
            )

    def _earlier_ids(self, requests_df: DataFrame, batch_no: int) -> DataFrame | None:
        """Return the ids seen in earlier batches for these requests' dates, or None if no such partition exists."""
        existing_partitions = set(HadoopPath(self._spark, self._path).names())
        batch_partitions = (
            requests_df.selectExpr(_DAY_EXPR)
            .distinct()
            .selectExpr("'day=' || string(day)")
            .collect()
            if existing_partitions
            else []
        )
        paths = [
            f"{self._path}/{name}"
            for (name,) in batch_partitions
            if name in existing_partitions
        ]
        if not paths:
            return None
        reader = requests_df.sparkSession.read.schema(
            "request_id BIGINT, batch_no BIGINT"
        )
        return reader.parquet(*paths).filter(f"batch_no < {batch_no}")

    def _remember(self, requests_df: DataFrame, batch_no: int) -> None:
        """Append the request ids to the table of seen ids.

        A replayed batch appends its ids twice, which is harmless. The rebalance hint splits skewed days across tasks.
        """
        ids_df = requests_df.selectExpr(
            "request_id", _DAY_EXPR, f"{batch_no}L AS batch_no"
        ).hint("rebalance", "day")
        ids_df.write.parquet(self._path, mode="append", partitionBy="day")
