"""Queries that validate the three customer sources and join them into the customer table."""

from pyspark.sql import DataFrame, SparkSession

from cohorta.operators import cleaning, integration, quality
from cohorta.plans.integration import run_integration
from cohorta.runtime import new_temp_path, create_small_df
from cohorta.sources.tables import Tables


def integrate_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate and join the sources, write the clean table, report and quarantine, and return the written table."""
    sources = Tables(spark, data_dir).sources_as_stored()
    return run_integration(
        sources, output_dir or new_temp_path(spark, "integration"), strict
    )


def validate_source(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each source's row and key counts and its first failed check. If ``strict``, raise on failure."""
    sources = Tables(spark, data_dir).sources_as_stored()
    results_df = quality.validate_sources(sources)
    return (
        create_small_df(spark, quality.require_valid(sources), results_df.schema)
        if strict
        else results_df
    )


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the row count is nonzero at each step: in every source, after the join and after cleaning."""
    return integration.count_rows_per_step(
        Tables(spark, data_dir).sources()
    ).selectExpr("*", "row_count > 0 AS passed")


def check_key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null customer keys in each source. Reads only the key column and does not shuffle the keys."""
    return quality.row_counts(Tables(spark, data_dir).sources()).selectExpr(
        "*", "null_keys = 0 AS passed"
    )


def check_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's duplicate keys, distinguishing exact duplicates (one version) from conflicting rows."""
    return quality.repeated_keys(Tables(spark, data_dir).sources())


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add fixed ordinal codes for plan and primary device to the commercial records; unknown labels map to null."""
    return cleaning.encode_ordinal(
        cleaning.nullify_non_finite(Tables(spark, data_dir).read("customer_commercial"))
    )


def unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plan and device labels with no ordinal code, which cause customers to be silently dropped."""
    return cleaning.count_unknown_labels(
        Tables(spark, data_dir).read("customer_commercial")
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop usage rows that contain a null, NaN or infinite value."""
    return cleaning.drop_incomplete(Tables(spark, data_dir).read("customer_usage"))


def join_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join usage and profiles one-to-one, dropping duplicate and unmatched keys but keeping missing values."""
    tables = Tables(spark, data_dir)
    return integration.join_one_to_one(
        [tables.read("customer_usage"), tables.read("customer_profiles")]
    )


def join_commercial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all three sources one-to-one and add the ordinal codes, keeping incomplete rows for inspection."""
    return integration.join_one_to_one(Tables(spark, data_dir).sources().encoded())


def etl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of each source and of the integrated table."""
    sources = Tables(spark, data_dir).sources()
    return integration.etl_report(sources, integration.integrate(sources))


def integration_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers present in a source but missing from the integrated table, with the drop reason."""
    return integration.find_dropped_customers(Tables(spark, data_dir).sources())
