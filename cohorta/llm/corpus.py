"""Input normalization and materialization of intermediate tables, shared by all corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohorta.runtime import repartition_if_small, materialize_with_cleanup

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` value for each id.

    The duplicate check reads only the id column, so full rows are not shuffled when all ids are unique.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    if not non_null_df.groupBy(id_col).count().filter("count > 1").count():
        return non_null_df
    packed_df = non_null_df.select(id_col, content_col, F.struct("*").alias("row"))
    return (
        packed_df.groupBy(id_col)
        .agg(F.max_by("row", F.struct(content_col, F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def prepare_corpus(documents: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return one row per document, with ``doc_id``, a non-null ``text`` and any ``extra_columns``."""
    columns = {
        "doc_id": F.col("doc_id").cast("long"),
        "text": F.coalesce(F.col("text").cast("string"), F.lit("")),
        **extra_columns,
    }
    return repartition_if_small(
        deduplicate_by_id(
            documents.select(*(column.alias(name) for name, column in columns.items()))
        )
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a table in the shared directory and let Spark delete the upstream shuffle files.

    Those files are as large as the corpus and would otherwise remain until the next garbage collection.
    """
    return materialize_result(df.sparkSession, lambda: df, label)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate tables it wrote."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_with_cleanup(spark, compute, label)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
