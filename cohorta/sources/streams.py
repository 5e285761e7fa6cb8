"""Read Parquet tables as streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohorta.folders import HadoopPath
from cohorta.runtime import repartition_if_small

# Approximate micro-batch size per core when processing a backlog. A restart reprocesses at most one such batch.
BATCH_BYTES_PER_CORE = 256 * 2**20


def read_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet file or directory at ``path``, including files added to the directory later."""
    max_bytes_per_trigger = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # The file stream source rejects a single file path, but accepts a glob that matches only that file.
    source_path = (
        f"{path[:-1]}[{path[-1]}]" if HadoopPath(spark, path).is_file() else path
    )
    stream_df = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(source_path)
    )
    return repartition_if_small(stream_df, like=spark.read.schema(schema).parquet(path))
