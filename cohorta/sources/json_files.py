"""Read and write JSON Lines files with one object per row, including null fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohorta.operators.cleaning import nullify_non_finite


def write_json_records(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines. NaN and infinity are not valid JSON, so they are written as null."""
    nullify_non_finite(df).write.json(path, mode="overwrite", ignoreNullFields=False)


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse the JSON Lines under ``path`` with ``schema``, keeping each raw line in the ``record`` column."""
    lines_df = spark.read.text(path, lineSep="\n")
    parsed_col = F.from_json("value", schema, {"mode": "FAILFAST"})
    return lines_df.select(parsed_col.alias("fields"), "value").selectExpr(
        "fields.*", "value AS record"
    )
