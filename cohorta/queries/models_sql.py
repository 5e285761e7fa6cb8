"""DuckDB reference SQL for the ``models`` queries. Silhouette scores are tested against NumPy instead."""

from cohorta.queries.features_sql import FEATURE_VECTORS_SQL, LATEST_MODEL
from cohorta.schema import FEATURES


def build_assignment_sql(
    rows_sql: str, models_sql: str = LATEST_MODEL, join_condition: str = "true"
) -> str:
    """Build SQL that joins ``features`` rows to models and adds the scaled ``point``, ``cluster`` and ``distance``."""
    return f"""
SELECT *, list_position(distances, list_min(distances))::INT - 1 AS cluster, list_min(distances) AS distance
FROM (SELECT *, list_transform(centroids, lambda centroid: list_distance(point, centroid)) AS distances
      FROM (SELECT *, list_transform(features, lambda amount, no: (amount - means[no]) / scales[no]) AS point
            FROM ({rows_sql}) JOIN {models_sql} ON {join_condition}))"""


_UNSCALED_CENTROID_COLUMNS = (
    f"centroid[{i}] * scales[{i}] + means[{i}] AS {name}"
    for i, name in enumerate(FEATURES, 1)
)
CENTROIDS_SQL = f"""
SELECT model_id, {", ".join(_UNSCALED_CENTROID_COLUMNS)}, cluster
FROM (SELECT *, unnest(centroids) AS centroid, generate_subscripts(centroids, 1)::INT - 1 AS cluster
      FROM saved_models)"""

CLUSTER_STATS_SQL = f"""
SELECT model_id, cluster, count(*) AS customers, sum(distance * distance) AS inertia
FROM ({build_assignment_sql(FEATURE_VECTORS_SQL, "saved_models")}) GROUP BY ALL ORDER BY model_id, cluster"""

NON_EMPTY_CLUSTERS_SQL = f"SELECT model_id, cluster FROM ({CLUSTER_STATS_SQL})"

MODEL_INERTIAS_SQL = f"""
SELECT model_id, len(centroids)::INT AS k, coalesce(sum(customers), 0)::BIGINT AS customers,
       coalesce(sum(inertia), 0) AS inertia
FROM saved_models LEFT JOIN ({CLUSTER_STATS_SQL}) USING (model_id) GROUP BY ALL"""

_PREVIOUS_MODEL = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1 OFFSET 1)"
MIGRATION_SQL = f"""
SELECT *, customers / sum(customers) OVER (PARTITION BY old_cluster) AS share,
       row_number() OVER (PARTITION BY old_cluster ORDER BY customers DESC, new_cluster) = 1 AS best_match
FROM (SELECT earlier.cluster AS old_cluster, later.cluster AS new_cluster, count(*) AS customers
      FROM ({build_assignment_sql(FEATURE_VECTORS_SQL, _PREVIOUS_MODEL)}) earlier
      JOIN ({build_assignment_sql(FEATURE_VECTORS_SQL)}) later USING (id_cliente) GROUP BY ALL)"""
