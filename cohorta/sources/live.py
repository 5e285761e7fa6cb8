"""Read the three customer sources directly from their upstream systems."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohorta.operators.integration import CustomerSources
from cohorta.runtime import run_concurrently, create_small_df, materialize
from cohorta.schema import USAGE
from cohorta.sources.csv_files import CsvExport
from cohorta.sources.jdbc import DatabaseTable
from cohorta.sources.rest import FetchSettings, read_endpoints


def read_live_sources(
    spark: SparkSession,
    usage_csv: str,
    profiles_table: DatabaseTable,
    commercial_urls: Sequence[str],
    fetch_settings: FetchSettings = FetchSettings(),
) -> CustomerSources:
    """Snapshot the usage export, the profile table and the commercial endpoints.

    This ensures that validation and the join see the same rows, and that each system is read only once.
    """
    endpoints_df = create_small_df(
        spark, enumerate(commercial_urls, 1), "delivery_id BIGINT, url STRING"
    )
    snapshots = run_concurrently(
        spark,
        lambda: materialize(
            CsvExport(spark, usage_csv, USAGE).common_columns(), "usage"
        ),
        lambda: materialize(profiles_table.read(), "profiles"),
        lambda: materialize(read_endpoints(endpoints_df, fetch_settings), "commercial"),
    )
    return CustomerSources.of(*snapshots)
