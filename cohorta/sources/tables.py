"""Input tables stored in one directory, each as a file or subdirectory named ``<name>.parquet``."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohorta import schema
from cohorta.operators.integration import CustomerSources, integrate
from cohorta.runtime import run_concurrently, materialize
from cohorta.sources.model_store import ModelStore
from cohorta.sources.streams import read_stream

SCHEMAS = {
    "customer_usage": schema.USAGE,
    "customer_profiles": schema.PROFILES,
    "customer_commercial": schema.COMMERCIAL,
    "source_files": schema.SOURCE_FILES,
    "api_responses": schema.API_RESPONSES,
    "scoring_requests": schema.SCORING_REQUESTS,
    "saved_models": schema.SAVED_MODELS,
    "run_curves": schema.RUN_CURVES,
}
CUSTOMER_TABLES = ("customer_usage", "customer_profiles", "customer_commercial")


@dataclass(frozen=True)
class Tables:
    """Reads the input tables under ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, batch_bytes: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up new files in its directory."""
        return read_stream(self.spark, self.path(name), SCHEMAS[name], batch_bytes)

    def sources(self) -> CustomerSources:
        """Read the three customer sources with their declared schemas."""
        return CustomerSources.of(*map(self.read, CUSTOMER_TABLES))

    def sources_as_stored(self) -> CustomerSources:
        """Read the three customer sources with schemas inferred from the files, for jobs that validate them."""
        read_actions = (
            partial(self.spark.read.parquet, self.path(name))
            for name in CUSTOMER_TABLES
        )
        return CustomerSources.of(*run_concurrently(self.spark, *read_actions))

    def deliveries(self) -> tuple[DataFrame, DataFrame]:
        """Read the raw source files and API responses of subsequent deliveries."""
        return self.read("source_files"), self.read("api_responses")

    def customers(self) -> DataFrame:
        """Return the integrated customers, which are recomputed from the sources on every action."""
        return integrate(self.sources())

    def stored_features(self, *extra_columns: str) -> DataFrame:
        """Materialize the integrated customers' keys, features and ``extra_columns`` for multi-pass workloads."""
        return materialize(
            self.customers().selectExpr(schema.KEY, *schema.FEATURES, *extra_columns),
            "features",
        )

    def models(self) -> ModelStore:
        """Return the store of models deployed by previous training runs."""
        return ModelStore(self.spark, self.path("saved_models"))
