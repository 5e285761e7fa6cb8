"""DuckDB reference SQL for the ``features`` queries. PCA is tested against NumPy instead."""

from cohorta.queries.integration_sql import CUSTOMERS_SQL
from cohorta.schema import FEATURES

# Shared SQL fragments: the feature columns as a list, that list unnested into rows, and the latest model.
FEATURE_LIST = f"[{', '.join(f'{name}::DOUBLE' for name in FEATURES)}]"
UNNEST_FEATURES = f"""
unnest({list(FEATURES)}) AS feature, generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS amount"""
LATEST_MODEL = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1)"

FEATURE_VECTORS_SQL = (
    f"SELECT id_cliente, {FEATURE_LIST} AS features FROM ({CUSTOMERS_SQL})"
)

SCALER_SQL = f"""
SELECT feature, feature_no, count(*) AS customers, avg(amount) AS mean,
       CASE WHEN min(amount) = max(amount) THEN 1 ELSE stddev_pop(amount) END AS scale
FROM (SELECT {UNNEST_FEATURES} FROM ({FEATURE_VECTORS_SQL})) GROUP BY ALL"""

_SCALED_COLUMNS = (
    f"({name} - means[{i}]) / scales[{i}] AS {name}"
    for i, name in enumerate(FEATURES, 1)
)
STANDARDIZED_SQL = f"""
SELECT id_cliente, {", ".join(_SCALED_COLUMNS)}
FROM ({CUSTOMERS_SQL}), (
    SELECT list(mean ORDER BY feature_no) AS means, list(scale ORDER BY feature_no) AS scales FROM ({SCALER_SQL}))"""

_RECONSTRUCTED_COLUMNS = (
    f"(pc1 * axes[1][{i}] + pc2 * axes[2][{i}]) * scales[{i}] + means[{i}] AS {name}"
    for i, name in enumerate(FEATURES, 1)
)
RECONSTRUCTED_FEATURES_SQL = f"""
WITH scaled AS (
    SELECT *, list_transform(features, lambda amount, no: (amount - means[no]) / scales[no]) AS point
    FROM ({FEATURE_VECTORS_SQL}), {LATEST_MODEL})
SELECT id_cliente, {", ".join(_RECONSTRUCTED_COLUMNS)}
FROM (SELECT *, list_dot_product(point, axes[1]) AS pc1, list_dot_product(point, axes[2]) AS pc2 FROM scaled)"""
