"""Base classes and sinks shared by the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohorta.folders import HadoopPath
from cohorta.functions import sql
from cohorta.model import SegmentModel
from cohorta.runtime import create_small_df, union_all, write_table
from cohorta.sources.stored_tables import UpsertTable
from cohorta.streaming.copies import RequestDeduplicator

# Totals have one row per period and segment or channel, so the table size is independent of cluster size and traffic.
_TOTALS_NUM_BUCKETS = 4


def get_model_dir(base_dir: str, model: SegmentModel) -> str:
    """Return the checkpoint and output directory for a job that depends on a specific model.

    Cluster ids are not comparable across models, so a job reprocesses the log from the start for each new model.
    """
    return f"{base_dir}/model-{model.model_id}"


class StreamJob(ABC):
    """Base class for jobs that transform a stream and write each micro-batch.

    On restart, Spark replays the in-flight batch with the same rows and batch number. ``store`` must therefore be
    idempotent to guarantee exactly-once output.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark, self.folder = spark, job_dir

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as '1 minute', or process all available data and stop."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.store)
        triggered_writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last checkpoint and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class DeduplicatedRequestJob(StreamJob):
    """A job that processes each request once. The prepared stream must have ``request_id`` and ``requested_at``."""

    @abstractmethod
    def store_fresh(self, requests_df: DataFrame, batch_no: int) -> None:
        """Write the previously unseen requests of a micro-batch."""

    def store(self, batch: DataFrame, batch_no: int) -> None:
        deduplicator = RequestDeduplicator(self.spark, f"{self.folder}/seen")
        deduplicator.admit(
            batch, batch_no, lambda requests_df: self.store_fresh(requests_df, batch_no)
        )


class BatchOutputSink:
    """A sink that writes one partition per micro-batch. A replayed batch overwrites its own partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write one micro-batch and return a DataFrame that reads it back."""
        return write_table(df, f"{self._path}/batch_no={batch_no}")

    def read(self) -> DataFrame:
        """Read the output of all batches."""
        if not HadoopPath(self._spark, self._path).names():
            return create_small_df(self._spark, [], self._schema)
        return (
            self._spark.read.schema(self._schema).parquet(self._path).drop("batch_no")
        )


class RunningTotals:
    """Running sums per ``key`` across micro-batches. Each row records its last batch number, so replays are no-ops."""

    def __init__(
        self, spark: SparkSession, path: str, schema_ddl: str, key: Sequence[str]
    ) -> None:
        self._table = UpsertTable(
            spark,
            path,
            f"{schema_ddl}, batch_no BIGINT",
            key,
            ["batch_no"],
            _TOTALS_NUM_BUCKETS,
        )
        self._key = key

    def add(self, increments_df: DataFrame, batch_no: int) -> None:
        """Add one micro-batch to the totals. ``increments_df`` contains the key columns and the columns to sum."""
        sum_cols = sql.aliased_columns(
            **{
                name: f"sum({sql.column(name)})"
                for name in increments_df.columns
                if name not in self._key
            }
        )
        needs_update = sql.aliased_columns(
            _is_news=f"bool_or(batch_no IS NULL) AND coalesce(max(batch_no), -1) < {batch_no}"
        )
        totals_df = (
            union_all([self._table.read(), increments_df])
            .groupBy(*self._key)
            .agg(*sum_cols, *needs_update)
        )
        self._table.merge(
            totals_df.filter("_is_news").selectExpr("*", f"{batch_no}L AS batch_no")
        )

    def read(self) -> DataFrame:
        """Read the totals as of the last committed batch."""
        return self._table.read().drop("batch_no")
