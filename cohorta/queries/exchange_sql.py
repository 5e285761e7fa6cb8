"""DuckDB reference queries for round-tripping the files ``exchange`` writes. JSON output is tested by parsing it."""

from cohorta.queries.features_sql import UNNEST_FEATURES
from cohorta.queries.integration_sql import ENCODED_COMMERCIAL_SQL

COMMERCIAL_FROM_CSV_SQL = f"""
SELECT id_cliente, nullif(plan_streaming, '') AS plan_streaming, satisfaccion_usuario, reclamos_ultimos_3_meses,
       nullif(dispositivo_principal, '') AS dispositivo_principal
FROM ({ENCODED_COMMERCIAL_SQL})"""

MODEL_PARAMETERS_SQL = f"""
SELECT * EXCLUDE (feature_no) FROM (
    SELECT model_id, piece, item::INT AS item, {UNNEST_FEATURES} FROM (
        SELECT model_id, 'mean' AS piece, 0 AS item, means AS features FROM saved_models
        UNION ALL SELECT model_id, 'scale', 0, scales FROM saved_models
        UNION ALL SELECT model_id, 'centroid', generate_subscripts(centroids, 1) - 1, unnest(centroids)
                  FROM saved_models
        UNION ALL SELECT model_id, 'axis', generate_subscripts(axes, 1), unnest(axes) FROM saved_models))"""
