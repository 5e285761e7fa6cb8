"""Streaming job that ingests delivered usage files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohorta.operators.delivered_files import line_verdicts, usage_lines
from cohorta.runtime import cached
from cohorta.schema import KEY, SOURCE_FILES, USAGE
from cohorta.sources.stored_tables import UpsertTable
from cohorta.streaming.job import BatchOutputSink, StreamJob

_LATEST_USAGE_SCHEMA = StructType(
    [USAGE[KEY], SOURCE_FILES["file_id"], *USAGE[1:], SOURCE_FILES["exported_at"]]
)


class LatestUsageJob(StreamJob):
    """Upsert each customer's record from the most recently exported usage file that passes source validation.

    Invalid files go to ``quarantine`` with their verdict. Late files are merged, but never overwrite newer values.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = UpsertTable(
            spark,
            f"{folder}/usage",
            _LATEST_USAGE_SCHEMA,
            [KEY],
            ["exported_at", "file_id"],
        )
        self._quarantine = BatchOutputSink(
            spark,
            f"{folder}/quarantine",
            "file_id BIGINT, source_name STRING, row_count BIGINT, verdict STRING",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return usage_lines(stream).select(
            *_LATEST_USAGE_SCHEMA.names, "source_name", "is_row", "missing_columns"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            rejected_files = self._quarantine.append(
                line_verdicts(batch).filter("verdict != 'ok'"), batch_id
            )
            self._table.merge(batch.join(rejected_files, "file_id", "left_anti"))

    def result(self) -> DataFrame:
        return self._table.read()

    def quarantined(self) -> DataFrame:
        """Return the quarantined files with their validation verdicts."""
        return self._quarantine.read()
