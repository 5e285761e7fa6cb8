"""Parse commercial API responses. The input has one row per attempt, with the JSON payload in ``body``."""

from pyspark.sql import DataFrame

from cohorta.functions import json_text, sql
from cohorta.operators.delivered_files import lenient_value
from cohorta.operators.ranking import top_n_per_group
from cohorta.operators.unnesting import numbered_elements
from cohorta.runtime import repartition_if_small
from cohorta.schema import COMMERCIAL, RECORDS_FIELD

MAX_ATTEMPTS = 30
HTTP_OK = 200

_FIELD_NAMES = sql.string_array(COMMERCIAL.names)

# Required fields missing from every record. A null-valued field counts as present. Parsing stops once all are found.
_MISSING_FIELDS_EXPR = f"""
    aggregate(
        records,
        {_FIELD_NAMES},
        (absent, record) -> IF(
            size(absent) = 0 OR record IS NULL, absent, array_except(absent, json_object_keys(record))))"""

# Payload-level failure conditions for the output of ``parse_response_bodies``, in validation order.
PAYLOAD_FAULTS = {
    "bad_payload": "records IS NULL",
    "missing_columns": f"size({_MISSING_FIELDS_EXPR}) > 0",
}


def parse_response_bodies(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``records``: the JSON string of each array element, or null for non-object elements.

    ``records`` itself is null unless the body is a valid JSON object with an array in the records field. Values are
    escaped with the sentinel in the ``seal`` column and later unescaped by ``explode_records``.
    """
    parse_as_array = json_text.parse("_text", f"{RECORDS_FIELD} ARRAY<STRING>", "seal")
    parse_as_string = json_text.parse("_text", f"{RECORDS_FIELD} STRING", "seal")
    field_value = f"({json_text.valid_object('_parsed', 'seal')}).{RECORDS_FIELD}"
    # For duplicate JSON keys the last value wins, but an earlier non-array value breaks parsing directly as an array.
    fallback_array = f"IF(startswith({field_value}, '['), from_json({field_value}, 'ARRAY<STRING>'), NULL)"
    records_expr = f"transform(coalesce(_elements, {fallback_array}), text -> IF(startswith(text, '{{'), text, NULL))"
    return (
        repartition_if_small(responses)
        .selectExpr("*", f"{json_text.sentinel_for('body')} AS seal")
        .selectExpr(
            "* EXCEPT (body)", f"{json_text.escape_values('body', 'seal')} AS _text"
        )
        .selectExpr("*", f"{parse_as_array} AS _parsed")
        .selectExpr("* EXCEPT (_parsed)", f"{field_value} AS _elements")
        .selectExpr(
            "* EXCEPT (_text)",
            f"IF(_elements IS NULL, {parse_as_string}, NULL) AS _parsed",
        )
        .selectExpr(
            "* EXCEPT (_parsed, _elements)", sql.evaluate_once(records=records_expr)
        )
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode ``records`` into typed rows with ``record_no``. Empty responses keep one row with ``is_row`` false."""
    fields_expr = f"from_json(_record, {sql.string(json_text.fields(COMMERCIAL.names, 'STRING'))})"
    unescape_exprs = (
        f"{json_text.unescape_value(f'_fields.{name}', 'seal')} AS {name}"
        for name in COMMERCIAL.names
    )
    cast_exprs = (
        f"{lenient_value(field.name, field.dataType)} AS {field.name}"
        for field in COMMERCIAL
    )
    return (
        numbered_elements(parsed_df, "records", "_record")
        .selectExpr("* EXCEPT (_record)", f"{fields_expr} AS _fields")
        .selectExpr("* EXCEPT (_fields, seal)", *unescape_exprs)
        .selectExpr(f"* EXCEPT ({', '.join(COMMERCIAL.names)})", *cast_exprs)
    )


def flatten_records(responses: DataFrame) -> DataFrame:
    """Return one typed row per record. Missing or unparseable values become null; category labels are unchanged."""
    return (
        explode_records(parse_response_bodies(responses))
        .filter("is_row")
        .drop("is_row")
    )


def missing_fields(responses: DataFrame) -> DataFrame:
    """Return one row per successful, parseable response and required field missing from all of its records."""
    position_expr = f"int(array_position({_FIELD_NAMES}, column_name))"
    return (
        parse_response_bodies(responses.filter(f"http_status = {HTTP_OK}"))
        .selectExpr(
            "response_id",
            "delivery_id",
            f"explode({_MISSING_FIELDS_EXPR}) AS column_name",
        )
        .selectExpr(
            "* EXCEPT (column_name)", f"{position_expr} AS column_no", "column_name"
        )
    )


def _is_successful(max_attempts: int) -> str:
    return f"http_status <=> {HTTP_OK} AND attempt_no <= {max_attempts}"


def select_final_attempts(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each delivery's first successful attempt, or else its last with ``fetched`` false and a null body."""
    attempts_df = responses.selectExpr(
        "delivery_id",
        "attempt_no",
        "response_id",
        f"{_is_successful(max_attempts)} AS fetched",
        f"IF({_is_successful(max_attempts)}, body, NULL) AS body",
    )
    order_by = "fetched DESC, IF(fetched, attempt_no, -attempt_no), response_id"
    return top_n_per_group(attempts_df, "delivery_id", order_by, 1, "_place").drop(
        "_place", "response_id"
    )


def fetched_records(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the records of each delivery's first successful attempt, ignoring later ones even if it is invalid."""
    successful_df = responses.filter(_is_successful(max_attempts))
    return flatten_records(
        select_final_attempts(successful_df, max_attempts).drop("fetched")
    )


def fetch_results(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Like ``fetched_records``, but add an ``attempts`` count and a placeholder row for deliveries without records.

    ``outcome`` is 'connection_error' or 'no_records' for placeholder rows, and 'ok' for records.
    """
    outcome_expr = "CASE WHEN NOT fetched THEN 'connection_error' WHEN NOT is_row THEN 'no_records' ELSE 'ok' END"
    return explode_records(
        parse_response_bodies(select_final_attempts(responses, max_attempts))
    ).selectExpr(
        "delivery_id",
        f"{outcome_expr} AS outcome",
        "attempt_no AS attempts",
        "record_no",
        *COMMERCIAL.names,
    )


def connection_failures(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return deliveries with no success within ``max_attempts``, with the count and last status of those attempts."""
    attempt_filter = f"FILTER (WHERE attempt_no <= {max_attempts})"
    agg_exprs = sql.aliased_columns(
        fetched=f"bool_or({_is_successful(max_attempts)})",
        attempts=f"count(*) {attempt_filter}",
        last_status=f"max_by(http_status, attempt_no) {attempt_filter}",
    )
    return (
        responses.groupBy("delivery_id")
        .agg(*agg_exprs)
        .filter("NOT fetched")
        .drop("fetched")
    )
