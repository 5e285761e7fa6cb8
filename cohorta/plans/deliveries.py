"""Incremental delivery jobs: load profile files, integrate deliveries and upsert into the customer table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohorta.operators import deliveries
from cohorta.operators.delivered_files import load_verdicts, profile_lines
from cohorta.runtime import run_concurrently, scratch_tables, materialize
from cohorta.schema import INTEGRATED, KEY, PROFILES, SOURCE_FILES
from cohorta.sources.stored_tables import UpsertTable, IncrementalTable

_CURRENT_CUSTOMERS_SCHEMA = StructType(
    [*INTEGRATED, SOURCE_FILES["delivery_id"], SOURCE_FILES["exported_at"]]
)


@scratch_tables()
def load_profile_files(files: DataFrame, table_dir: str) -> IncrementalTable:
    """Load each profile file atomically. The ledger records the ``reason`` for every rejected file."""
    columns = ["file_id", "delivery_id", *PROFILES.names]
    lines_df = materialize(
        profile_lines(files).select(
            *columns, "is_row", "wrong_cell_count", "bad_value"
        ),
        "profile-lines",
    )

    def select_accepted_rows(ledger: DataFrame) -> DataFrame:
        rejected_df = ledger.filter("reason IS NOT NULL")
        return (
            lines_df.filter("is_row")
            .join(rejected_df, "file_id", "left_anti")
            .select(*columns)
        )

    table = IncrementalTable(files.sparkSession, table_dir, "file_id")
    table.load(load_verdicts(lines_df), select_accepted_rows)
    return table


@scratch_tables()
def run_delivery_integration(
    files: DataFrame, responses: DataFrame, table_dir: str
) -> IncrementalTable:
    """Integrate each delivery atomically. The ledger records its first failure and its row counts."""
    matched_df = materialize(
        deliveries.match_deliveries(files, responses), "deliveries"
    )
    table = IncrementalTable(files.sparkSession, table_dir, "delivery_id")
    table.load(
        deliveries.delivery_outcomes(matched_df),
        lambda ledger: deliveries.delivered_customers(matched_df, ledger),
    )
    return table


def valid_delivered_rows(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the rows that ``run_delivery_integration`` would store, for use as an intermediate result."""
    matched_df = materialize(
        deliveries.match_deliveries(files, responses), "deliveries"
    )
    return deliveries.delivered_customers(
        matched_df, materialize(deliveries.delivery_outcomes(matched_df), "outcomes")
    )


def merge_deliveries(
    initial_df: DataFrame, files: DataFrame, responses: DataFrame, table_dir: str
) -> UpsertTable:
    """Upsert valid deliveries into the customer table, initializing it from ``initial_df`` if it does not exist.

    Initial rows have no export timestamp, so any delivered row takes precedence over them.
    """
    table = UpsertTable(
        files.sparkSession,
        table_dir,
        _CURRENT_CUSTOMERS_SCHEMA,
        [KEY],
        deliveries.RECENCY_COLUMNS,
    )
    with scratch_tables():
        _, delivered_df = run_concurrently(
            files.sparkSession,
            lambda: table.exists() or table.merge(initial_df),
            lambda: valid_delivered_rows(files, responses),
        )
        table.merge(delivered_df)
    return table
