"""Validate and score requests, whose ``body`` is expected to be a JSON object containing all features.

Bodies are parsed map-side. Redelivered requests are deduplicated last, once each row is reduced to a few numbers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohorta.functions import json_text, numbers, sql
from cohorta.model import SegmentModel
from cohorta.operators.assignment import assign, assign_by_model
from cohorta.runtime import repartition_if_small
from cohorta.schema import FEATURES


def _with_feature_values(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Append ``_values``: an array of the body's features, with null for each invalid one.

    Most bodies contain plain numbers, which the parser converts directly. The rest fall back to string parsing and
    per-field conversion. Bodies with string values skip the fast path, since the parser would throw for each one.
    """
    has_strings = """contains(body, ':"') OR contains(body, ': "')"""
    parsed_as_doubles = json_text.parse(
        "body", json_text.fields(features, "DOUBLE"), "_seal"
    )
    # Parsed as STRING, "true" is indistinguishable from a boolean. Prefix string values with a space to disambiguate.
    padded_body = r"""regexp_replace(body, r':\s*+"', '$0 ')"""
    parsed_as_strings = json_text.parse(
        padded_body, json_text.fields(features, "STRING"), "_seal"
    )
    valid_object = json_text.valid_object("_parsed", "_seal")

    field_names = [sql.column(feature) for feature in features]
    cast_expr = f"coalesce({numbers.parse_double('text')}, CASE text WHEN 'true' THEN 1D WHEN 'false' THEN 0D END)"
    values_from_strings = f"transform({sql.array(f'_texts.{name}' for name in field_names)}, text -> {cast_expr})"
    values_from_doubles = sql.array(
        numbers.finite_or_null(f"_numbers.{name}") for name in field_names
    )
    return (
        requests_df.selectExpr("*", f"{json_text.sentinel_for('body')} AS _seal")
        .selectExpr("*", f"IF({has_strings}, NULL, {parsed_as_doubles}) AS _parsed")
        .selectExpr("* EXCEPT (_parsed)", f"{valid_object} AS _numbers")
        .selectExpr("*", f"IF(_numbers IS NULL, {parsed_as_strings}, NULL) AS _parsed")
        .selectExpr("* EXCEPT (_parsed, _seal)", f"{valid_object} AS _texts")
        .selectExpr(
            "* EXCEPT (_numbers, _texts)",
            f"IF(_numbers IS NULL, {values_from_strings}, {values_from_doubles}) AS _values",
        )
    )


def validate_requests(
    requests_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Append a double column per feature (null if invalid), plus ``accepted``, ``bad_count`` and ``bad_fields``.

    A feature is valid if the body is a valid JSON object whose field of that name is a finite number, quoted or not,
    or a boolean. There are no range checks. Only rejected requests keep their body. ``requests_df`` may be a stream.
    """
    invalid_conditions = {
        feature: f"get(_values, {i}) IS NULL" for i, feature in enumerate(features)
    }
    invalid_count = " + ".join(
        f"int({is_invalid})" for is_invalid in invalid_conditions.values()
    )
    invalid_names = ", ".join(
        f"IF({is_invalid}, {sql.string(feature)}, NULL)"
        for feature, is_invalid in invalid_conditions.items()
    )
    return (
        _with_feature_values(repartition_if_small(requests_df), features)
        .selectExpr(
            "* EXCEPT (_values)",
            sql.evaluate_once(_values="_values", bad_count=invalid_count),
        )
        .selectExpr(
            "* EXCEPT (body, _values)",
            "bad_count = 0 AS accepted",
            f"concat_ws(',', {invalid_names}) AS bad_fields",
            "IF(bad_count = 0, NULL, body) AS body",
            *(
                f"get(_values, {i}) AS {sql.column(feature)}"
                for i, feature in enumerate(features)
            ),
        )
    )


def accepted_requests(
    requests_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the requests whose features are all valid, as typed columns. Redeliveries are not deduplicated."""
    return (
        validate_requests(requests_df, features)
        .filter("accepted")
        .drop("accepted", "bad_count", "bad_fields", "body")
    )


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Return one row per request. Each task drops its own duplicates before the shuffle.

    Duplicates are exact, so adding the channel to the key does not change the result. It lets Spark use a hash
    aggregate, which requires fixed-width values.
    """
    return requests_df.dropDuplicates(
        [name for name in ("request_id", "channel") if name in requests_df.columns]
    )


def score(requests_df: DataFrame, model: SegmentModel) -> DataFrame:
    """Append ``cluster`` and ``model_id`` to validated requests. Rejected requests get a null cluster."""
    return assign(requests_df, model).selectExpr(
        "* EXCEPT (squared_distance)", f"{model.model_id}L AS model_id"
    )


def score_as_of(
    requests_df: DataFrame, models: Sequence[SegmentModel], at: str = "requested_at"
) -> DataFrame:
    """Like ``score``, using the latest model saved at or before ``at``. Both columns are null if there is none."""
    if not models:
        return requests_df.selectExpr(
            "*", "bigint(NULL) AS model_id", "int(NULL) AS cluster"
        )
    timeline = sql.array(
        f"named_struct('since', TIMESTAMP_NTZ '{model.saved_at}', 'model_id', {model.model_id}L)"
        for model in sorted(models, key=lambda model: (model.saved_at, model.model_id))
    )
    active_model_id = (
        f"try_element_at(filter({timeline}, model -> model.since <= {at}), -1).model_id"
    )
    return assign_by_model(
        requests_df.selectExpr("*", sql.evaluate_once(model_id=active_model_id)), models
    ).drop("squared_distance")
