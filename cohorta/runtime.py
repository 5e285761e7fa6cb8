"""Shared job utilities: working directories, staging tables, small local DataFrames and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohorta.folders import HadoopPath

# A scan of fewer bytes per core than this has fewer partitions than there are cores.
SMALL_INPUT_BYTES_PER_CORE = 4 * 2**20

_staging_dirs: ContextVar[list[HadoopPath]] = ContextVar("scratch")


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every machine of the cluster sees, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_session(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohorta-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/cohorta-{prefix}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of the output ``name``. Overwriting it does not affect anything else in ``output_dir``."""
    return f"{output_dir or new_temp_path(spark, 'output')}/{name}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a new staging table in the shared directory and read it back.

    This truncates the lineage: later passes read only the columns they need, and a lost executor costs only a re-read.
    The table is deleted when the enclosing ``scratch_tables`` block exits or, without one, when the application ends.
    """
    return materialize_with_cleanup(rows.sparkSession, lambda: rows, prefix)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate staging tables it created."""
    staging_dir = HadoopPath(spark, new_temp_path(spark, prefix))
    staging_dir.create_temporary()
    _staging_dirs.get([]).append(staging_dir)
    with scratch_tables():
        df = build_df()
        df.write.parquet(staging_dir.path, mode="append")
    return spark.read.schema(df.schema).parquet(staging_dir.path)


@contextmanager
def scratch_tables() -> Iterator[None]:
    """Delete staging tables created inside the block on exit. DataFrames that read them must not be used afterwards."""
    staging_dirs: list[HadoopPath] = []
    token = _staging_dirs.set(staging_dirs)
    try:
        yield
    finally:
        _staging_dirs.reset(token)
        for staging_dir in staging_dirs:
            staging_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed from the lineage."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


def scanned_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's input size in bytes. Inputs of unknown size, such as streams, count as very large."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


def repartition_if_small(
    rows: DataFrame,
    *,
    like: DataFrame | None = None,
    max_bytes_per_core: int = SMALL_INPUT_BYTES_PER_CORE,
) -> DataFrame:
    """Repartition across all cores before expensive work if the input size is within ``max_bytes_per_core``.

    Large inputs already have enough parallelism and are not shuffled. Streams have no size statistics, so pass an
    equivalent batch DataFrame as ``like`` to use its size instead.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if scanned_bytes(rows if like is None else like)
        <= max_bytes_per_core * num_cores
        else rows
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from small driver-side data. Using Arrow embeds it in the plan, so Spark knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
