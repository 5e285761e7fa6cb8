"""Read, validate and integrate incremental deliveries of raw CSV files and API responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohorta.functions import periods
from cohorta.operators import delivered_files, deliveries, responses
from cohorta.operators.history import weekly_segments
from cohorta.operators.models import segment_movements
from cohorta.plans.deliveries import (
    load_profile_files,
    merge_deliveries,
    run_delivery_integration,
    valid_delivered_rows,
)
from cohorta.runtime import new_temp_path, output_path, materialize
from cohorta.schema import USAGE
from cohorta.sources.tables import Tables
from cohorta.streaming.usage_files import LatestUsageJob


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every row of the usage files, resolving columns by name. Unparseable values become null.

    ``cohorta.sources.csv_files.CsvExport`` applies the same rules to a directory of CSV files.
    """
    lines_df = delivered_files.usage_lines(Tables(spark, data_dir).read("source_files"))
    return lines_df.filter("is_row").selectExpr("file_id", "record_no", *USAGE.names)


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required columns missing from each delivered file's header."""
    return delivered_files.missing_columns(Tables(spark, data_dir).read("source_files"))


def validate_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each delivered file's first failed validation check, or 'ok'. If ``strict``, raise on any failure."""
    validation_df = delivered_files.file_verdicts(
        Tables(spark, data_dir).read("source_files")
    )
    if strict:
        validation_df = materialize(validation_df, "verdicts")
        delivered_files.require_ok(validation_df)
    return validation_df


def load_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load profile files by column position into a typed table and return it. An invalid value or key rejects a file."""
    files = Tables(spark, data_dir).read("source_files")
    return load_profile_files(
        files, output_dir or new_temp_path(spark, "profiles")
    ).read()


def flatten_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the records of every stored response into typed rows, regardless of HTTP status."""
    return responses.flatten_records(
        Tables(spark, data_dir).read("api_responses").select("response_id", "body")
    )


def check_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required fields that are missing from all records of a successful response."""
    return responses.missing_fields(Tables(spark, data_dir).read("api_responses"))


def scan_rest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Take each delivery's records from its first success in 30 attempts, and write the ``connection_failures``."""
    responses_df = Tables(spark, data_dir).read("api_responses")
    report_path = output_path(spark, output_dir, "connection_failures")
    responses.connection_failures(responses_df).write.parquet(
        report_path, mode="overwrite"
    )
    return responses.fetched_records(responses_df)


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's customer count, or the source and validation check that failed first."""
    matched_df = deliveries.match_deliveries(*Tables(spark, data_dir).deliveries())
    return deliveries.delivery_outcomes(matched_df).select(
        "delivery_id", "failed_source", "outcome", "customers"
    )


def integrate_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Integrate each delivery independently and return the stored rows. Any invalid source rejects its delivery."""
    files, responses_df = Tables(spark, data_dir).deliveries()
    table = run_delivery_integration(
        files, responses_df, output_dir or new_temp_path(spark, "delivered")
    )
    return table.read().drop("exported_at")


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all valid deliveries into the customer table, keeping the latest export for each customer."""
    tables = Tables(spark, data_dir)
    table_dir = output_dir or new_temp_path(spark, "customer-table")
    return (
        merge_deliveries(tables.customers(), *tables.deliveries(), table_dir)
        .read()
        .drop("exported_at")
    )


def refresh_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign delivered customers to the latest model's segments, flagging new customers and segment changes."""
    tables = Tables(spark, data_dir)
    model = tables.models().newest()
    delivered_df = deliveries.get_latest_delivered(
        valid_delivered_rows(*tables.deliveries())
    )
    return segment_movements(tables.customers(), delivered_df, model)


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each segment's weekly size and spend, and the number of customers who entered and left it."""
    tables = Tables(spark, data_dir)
    week_start = periods.week_start("exported_at")
    first_week, last_week = (
        tables.read("source_files")
        .selectExpr(f"min({week_start})", f"max({week_start})")
        .first()
    )
    num_weeks = (last_week - first_week).days // 7 + 1 if first_week else 0
    delivered_df = valid_delivered_rows(*tables.deliveries())
    return weekly_segments(
        tables.customers(),
        delivered_df,
        tables.models().newest(),
        first_week or date.min,
        num_weeks,
    )


def stream_usage_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate usage files as they arrive, and maintain a table of each customer's most recently exported usage."""
    job = LatestUsageJob(spark, output_dir or new_temp_path(spark, "latest-usage"))
    return job.catch_up(Tables(spark, data_dir).stream("source_files")).drop(
        "exported_at"
    )
