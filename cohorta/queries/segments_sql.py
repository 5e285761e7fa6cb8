"""DuckDB reference SQL for the ``segments`` queries. Sampling and percentiles are tested against bounds instead."""

from cohorta.queries.features_sql import UNNEST_FEATURES, FEATURE_LIST, LATEST_MODEL
from cohorta.queries.integration_sql import CUSTOMERS_SQL
from cohorta.queries.models_sql import CENTROIDS_SQL, build_assignment_sql
from cohorta.schema import FEATURES, LABELLED, PROFILE_MEANS

_ASSIGNED_CUSTOMERS = f"""(
SELECT *, list_dot_product(point, axes[1]) AS pc1, list_dot_product(point, axes[2]) AS pc2
FROM ({build_assignment_sql(f"SELECT *, {FEATURE_LIST} AS features FROM ({CUSTOMERS_SQL})")}))"""


def _round_two_decimals(expr: str, alias: str) -> str:
    return f"round_even({expr} * 100, 0) / 100 AS {alias}"


ASSIGNMENTS_SQL = f"SELECT id_cliente, cluster, distance FROM {_ASSIGNED_CUSTOMERS}"

LABELLED_CUSTOMERS_SQL = (
    f"SELECT {', '.join(LABELLED.names)} FROM {_ASSIGNED_CUSTOMERS}"
)

PROFILE_SQL = f"""
SELECT cluster, count(*) AS usuarios,
       {", ".join(_round_two_decimals(f"avg({measure})", name) for name, measure in PROFILE_MEANS.items())}
FROM {_ASSIGNED_CUSTOMERS} GROUP BY cluster ORDER BY cluster"""

ROUNDED_MEASURES_SQL = f"""
SELECT id_cliente, cluster, {", ".join(_round_two_decimals(name, name) for name in PROFILE_MEANS.values())} FROM {_ASSIGNED_CUSTOMERS}"""

SIZES_SQL = f"""
SELECT cluster, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM {_ASSIGNED_CUSTOMERS} GROUP BY cluster ORDER BY cluster"""

FIRST_SEGMENT_POINTS_SQL = (
    f"SELECT id_cliente, pc1, pc2 FROM {_ASSIGNED_CUSTOMERS} WHERE cluster = 0"
)

HOURS_AND_SPEND_SQL = f"""
SELECT 'customer' AS kind, id_cliente AS point_id, cluster, horas_consumo_mensual, gasto_mensual FROM {_ASSIGNED_CUSTOMERS}
UNION ALL
SELECT 'centroid', cluster, cluster, horas_consumo_mensual, gasto_mensual
FROM ({CENTROIDS_SQL}) SEMI JOIN {LATEST_MODEL} USING (model_id)"""

DENSITY_GRID_SQL = f"""
SELECT cluster, floor(pc1 / 0.25)::BIGINT AS cell_x, floor(pc2 / 0.25)::BIGINT AS cell_y, count(*) AS customers
FROM {_ASSIGNED_CUSTOMERS} GROUP BY ALL"""

FEATURE_CONTRASTS_SQL = f"""
WITH amounts AS (SELECT cluster, {UNNEST_FEATURES} FROM {_ASSIGNED_CUSTOMERS}),
overall AS (
    SELECT feature, avg(amount) AS overall_mean, stddev_pop(amount) AS deviation, min(amount) = max(amount) AS constant
    FROM amounts GROUP BY ALL),
effects AS (
    SELECT *, CASE WHEN constant THEN 0 ELSE (segment_mean - overall_mean) / deviation END AS effect
    FROM (SELECT cluster, feature, feature_no, avg(amount) AS segment_mean FROM amounts GROUP BY ALL)
    JOIN overall USING (feature))
SELECT cluster, feature, segment_mean, overall_mean, effect,
       row_number() OVER (PARTITION BY cluster ORDER BY abs(effect) DESC, feature_no)::INT AS place
FROM effects"""

CATEGORY_MIX_SQL = f"""
SELECT cluster, plan_streaming, dispositivo_principal, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS share, sum(gasto_mensual) AS total_spend
FROM {_ASSIGNED_CUSTOMERS} GROUP BY cluster, plan_streaming, dispositivo_principal"""

OUTLIERS_SQL = f"""
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY distance DESC, id_cliente)::INT AS place,
       id_cliente, distance, {list(FEATURES)}[list_position(gaps, list_max(gaps))] AS feature
FROM (SELECT *, list_transform(point, lambda amount, no: abs(amount - centroids[cluster + 1][no])) AS gaps
      FROM {_ASSIGNED_CUSTOMERS})
QUALIFY place <= 20"""
