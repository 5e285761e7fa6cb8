"""DuckDB reference SQL for the ``requests`` queries."""

from cohorta.queries.deliveries_sql import number
from cohorta.queries.features_sql import UNNEST_FEATURES, FEATURE_VECTORS_SQL
from cohorta.queries.models_sql import build_assignment_sql
from cohorta.queries.segments_sql import ASSIGNMENTS_SQL
from cohorta.schema import FEATURES

_FEATURE_JSON_PATHS = [f"$.{name}" for name in FEATURES]

_VALIDATED = f"""
SELECT *, list_filter({list(FEATURES)}, lambda feature, no: features[no] IS NULL) AS bad
FROM (SELECT * EXCLUDE (texts, kinds), list_transform(texts, lambda text, no:
          CASE WHEN kinds[no] = 'BOOLEAN' THEN (text = 'true')::DOUBLE ELSE {number("text")} END) AS features
      FROM (SELECT * EXCLUDE (body), json_extract_string(body, {_FEATURE_JSON_PATHS}) AS texts, json_type(body, {_FEATURE_JSON_PATHS}) AS kinds
            FROM (SELECT DISTINCT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body)
                  FROM scoring_requests)))"""

_ACCEPTED = f"SELECT * FROM ({_VALIDATED}) WHERE len(bad) = 0"
_SCORED = f"({build_assignment_sql(_ACCEPTED)})"
_WEEK_START = "date_trunc('week', requested_at)::DATE AS week_start"

REQUEST_VALIDATION_SQL = f"""
SELECT request_id, len(bad) = 0 AS accepted, len(bad)::INT AS bad_count,
       coalesce(array_to_string(bad, ','), '') AS bad_fields
FROM ({_VALIDATED})"""

SCORED_REQUESTS_SQL = f"SELECT request_id, id_cliente, model_id, cluster FROM {_SCORED}"

SCORED_BY_ACTIVE_MODEL_SQL = f"""
WITH accepted AS ({_ACCEPTED})
SELECT request_id, id_cliente, model_id, cluster FROM accepted LEFT JOIN (
    SELECT request_id, model_id, cluster FROM ({build_assignment_sql("FROM accepted", "saved_models", "saved_at <= requested_at")})
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY saved_at DESC, model_id DESC) = 1) USING (request_id)"""

SCORING_RESPONSES_SQL = f"""
WITH checked AS ({_VALIDATED}),
scored AS (
    SELECT request_id, model_id, cluster
    FROM ({build_assignment_sql("FROM checked WHERE len(bad) = 0", "saved_models", "saved_at <= logged_at")})
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY saved_at DESC, model_id DESC) = 1)
SELECT request_id, id_cliente,
       CASE WHEN len(bad) > 0 THEN 'refused' WHEN model_id IS NULL THEN 'no_model' ELSE 'scored' END AS outcome,
       model_id, cluster
FROM checked LEFT JOIN scored USING (request_id)"""

SEGMENT_CHANGES_SQL = f"""
SELECT request_id, id_cliente, requested_at, lag(request_id) OVER history AS previous_request_id,
       lag(cluster) OVER history AS from_cluster, cluster AS to_cluster
FROM {_SCORED} WHERE id_cliente IS NOT NULL
WINDOW history AS (PARTITION BY id_cliente ORDER BY requested_at, request_id) QUALIFY from_cluster != to_cluster"""

EXACT_WEEKLY_CUSTOMERS_SQL = f"""
SELECT {_WEEK_START}, cluster, count(*) AS requests, count(DISTINCT id_cliente) AS customers FROM {_SCORED} GROUP BY ALL"""

WEEKLY_DRIFT_SQL = f"""
SELECT week_start, feature, count(*) AS requests, avg(scaled) AS shift, stddev_pop(scaled) AS spread
FROM (SELECT {_WEEK_START}, {UNNEST_FEATURES}, unnest(point) AS scaled FROM {_SCORED}) GROUP BY ALL"""

RANGE_AUDIT_SQL = f"""
WITH limits AS (
    SELECT feature, min(amount) AS lowest, max(amount) AS highest
    FROM (SELECT {UNNEST_FEATURES} FROM ({FEATURE_VECTORS_SQL})) GROUP BY ALL)
SELECT channel, feature, lowest, highest, count(*) AS requests,
       count(*) FILTER (amount < lowest) AS too_low, count(*) FILTER (amount > highest) AS too_high
FROM (SELECT channel, {UNNEST_FEATURES} FROM ({_ACCEPTED})) LEFT JOIN limits USING (feature) GROUP BY ALL"""

HOURLY_SEGMENT_COUNTS_SQL = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, cluster, count(*) AS requests FROM {_SCORED} GROUP BY ALL"""

DAILY_REJECT_COUNTS_SQL = f"""
SELECT requested_at::DATE AS request_day, channel, count(*) AS requests, count(*) FILTER (len(bad) > 0) AS refused,
       count(*) FILTER (len(bad) = {len(FEATURES)}) AS unreadable
FROM ({_VALIDATED}) GROUP BY ALL"""

CURRENT_SEGMENTS_SQL = f"""
SELECT id_cliente, cluster, request_id FROM (
    SELECT id_cliente, cluster, request_id, requested_at FROM {_SCORED} WHERE id_cliente IS NOT NULL
    UNION ALL SELECT id_cliente, cluster, NULL, NULL FROM ({ASSIGNMENTS_SQL}))
QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY requested_at DESC NULLS LAST, request_id DESC) = 1"""
