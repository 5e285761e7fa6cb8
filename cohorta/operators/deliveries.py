"""Strict integration of all deliveries in a single batch.

A delivery consists of a usage file, a profile file and a fetch from the commercial endpoint. Each input is parsed once,
and a single shuffle by delivery and customer serves both key validation and the three-way join. This distributes a
delivery of any size across all tasks.
"""

from pyspark.sql import DataFrame

from cohorta.functions import sql
from cohorta.operators import responses as endpoint
from cohorta.operators.cleaning import decode_ordinal, encode_ordinal
from cohorta.operators.delivered_files import delivered_lines
from cohorta.operators.quality import first_failure, key_failure_conditions
from cohorta.operators.ranking import latest_per_key
from cohorta.runtime import union_all
from cohorta.schema import FEATURES, INTEGRATED, KEY

SOURCES = ("usage", "profile", "commercial")

# Ordering columns for a customer's delivered rows: the row with the greatest values is the latest.
RECENCY_COLUMNS = ("exported_at", "delivery_id")

# Failures checked for each source before key validation, in evaluation order.
_SOURCE_FAULTS = {
    "usage": ["missing_columns"],
    "profile": ["load_failed"],
    "commercial": list(endpoint.PAYLOAD_FAULTS),
}


def match_deliveries(
    files: DataFrame, responses: DataFrame, max_attempts: int = endpoint.MAX_ATTEMPTS
) -> DataFrame:
    """Return one row per delivery and key with per-source row counts and faults, features and a ``complete`` flag."""
    lines_df = delivered_lines(files).selectExpr(
        "* EXCEPT (exported_at)",
        "IF(source_name = 'usage', exported_at, NULL) AS exported_at",
        "IF(source_name = 'usage', is_row, NULL) AS usage_row",
        "source_name = 'usage' AND missing_columns AS usage_missing_columns",
        "IF(source_name = 'profile', is_row, NULL) AS profile_row",
        "wrong_cell_count OR bad_value AS profile_load_failed",
    )
    payloads_df = endpoint.parse_response_bodies(
        endpoint.select_final_attempts(responses, max_attempts)
    ).selectExpr(
        "*",
        *(
            f"{condition} AS commercial_{fault}"
            for fault, condition in endpoint.PAYLOAD_FAULTS.items()
        ),
    )
    commercial_df = encode_ordinal(endpoint.explode_records(payloads_df)).selectExpr(
        "*", "IF(fetched, is_row, NULL) AS commercial_row"
    )

    # A source's row count is null if it has no entry for the key, and 0 on the placeholder row of an empty source.
    row_count_aggs = {f"{source}_rows": f"sum(int({source}_row))" for source in SOURCES}
    fault_columns = [
        f"{source}_{fault}" for source in SOURCES for fault in _SOURCE_FAULTS[source]
    ]
    passthrough_aggs = {
        name: f"max({name})" for name in (*fault_columns, "exported_at", *FEATURES)
    }
    complete_expr = " AND ".join(f"{name} IS NOT NULL" for name in (KEY, *FEATURES))
    return (
        union_all([lines_df, commercial_df])
        .groupBy("delivery_id", KEY)
        .agg(*sql.aliased_columns(**row_count_aggs, **passthrough_aggs))
        .selectExpr("*", f"{complete_expr} AS complete")
    )


def _source_failure(source: str) -> str:
    failures = {
        fault: f"bool_or({source}_{fault})" for fault in _SOURCE_FAULTS[source]
    } | key_failure_conditions(f"{source}_rows")
    if source == "profile":
        # The profile table has a primary key, so a null or duplicate key counts as a load failure.
        failures[
            "load_failed"
        ] += f" OR {failures.pop('null_key')} OR {failures.pop('repeated_key')}"
    return first_failure(unavailable=f"count({source}_rows) = 0", **failures)


def delivery_outcomes(matched_df: DataFrame) -> DataFrame:
    """Return each delivery's ``failed_source``, ``outcome``, ``customers`` count and per-source row counts."""
    checks_df = matched_df.groupBy("delivery_id").agg(
        *sql.aliased_columns(
            **{source: _source_failure(source) for source in SOURCES},
            **{
                f"{source}_rows": f"coalesce(sum({source}_rows), 0)"
                for source in SOURCES
            },
            joined=f"count_if({' AND '.join(f'{source}_rows > 0' for source in SOURCES)})",
            complete="count_if(complete)",
        )
    )
    empty_result_failure = first_failure(
        empty_join="joined = 0", empty_after_cleaning="complete = 0"
    )
    outcome = f"coalesce({', '.join(SOURCES)}, {empty_result_failure}, 'ok')"
    failed_source = first_failure(
        **{source: f"{source} IS NOT NULL" for source in SOURCES}
    )
    return checks_df.selectExpr(
        "delivery_id",
        f"{failed_source} AS failed_source",
        f"{outcome} AS outcome",
        f"IF({outcome} = 'ok', complete, 0) AS customers",
        *(f"{source}_rows" for source in SOURCES),
    )


def delivered_customers(matched_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Return the integrated rows of deliveries whose outcome is 'ok', with the usage file's ``exported_at``.

    ``outcomes_df`` should be materialized so that Spark knows its size. Spark then either broadcasts it or, if it is
    too large, splits the skewed partition of a large delivery.
    """
    valid_df = matched_df.filter("complete").join(
        outcomes_df.filter("outcome != 'ok'"), "delivery_id", "left_anti"
    )
    return decode_ordinal(valid_df, ["delivery_id", *INTEGRATED.names, "exported_at"])


def get_latest_delivered(delivered_df: DataFrame) -> DataFrame:
    """Return the latest delivered row for each customer, regardless of the order in which deliveries arrived."""
    return latest_per_key(delivered_df, [KEY], RECENCY_COLUMNS)
