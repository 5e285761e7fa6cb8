"""DuckDB reference SQL for the ``integration`` queries, run against views named after the tables."""

from cohorta.schema import CATEGORY_CODES, INTEGRATED, PROFILES, USAGE

_TABLES = ("customer_usage", "customer_profiles", "customer_commercial")


def _union_over_sources(query_template: str) -> str:
    return "\nUNION ALL\n".join(
        f"({query_template.format(table=table)})" for table in _TABLES
    )


def _finite_or_null(name: str) -> str:
    return f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"


def _encode_category(column: str) -> str:
    return f"(MAP {CATEGORY_CODES[column]})[{column}]"


def _unique_key_rows(table: str) -> str:
    return (
        f"(SELECT * FROM {table} QUALIFY count(*) OVER (PARTITION BY id_cliente) = 1)"
    )


ENCODED_COMMERCIAL_SQL = f"""
SELECT id_cliente, plan_streaming, {_finite_or_null("satisfaccion_usuario")}, {_finite_or_null("reclamos_ultimos_3_meses")},
       dispositivo_principal, {_encode_category("plan_streaming")} AS plan_streaming_codigo,
       {_encode_category("dispositivo_principal")} AS dispositivo_principal_codigo
FROM customer_commercial"""

COMPLETE_USAGE_SQL = "SELECT * FROM customer_usage WHERE isfinite(COLUMNS(*)::DOUBLE)"

USAGE_WITH_PROFILE_SQL = f"""
SELECT id_cliente, {", ".join(map(_finite_or_null, USAGE.names[1:]))},
       {", ".join(f"{name}::{INTEGRATED[name].dataType.simpleString()} AS {name}" for name in PROFILES.names[1:])}
FROM {_unique_key_rows("customer_usage")} JOIN {_unique_key_rows("customer_profiles")} USING (id_cliente)"""

JOINED_SOURCES_SQL = f"""
SELECT * FROM ({USAGE_WITH_PROFILE_SQL}) JOIN {_unique_key_rows(f"({ENCODED_COMMERCIAL_SQL})")} USING (id_cliente)"""

CUSTOMERS_SQL = f"SELECT * FROM ({JOINED_SOURCES_SQL}) WHERE COLUMNS(*) IS NOT NULL"

SOURCE_VALIDATION_SQL = _union_over_sources(
    """
SELECT *, CASE WHEN row_count = 0 THEN 'empty' WHEN null_keys > 0 THEN 'null_key'
               WHEN repeated_keys > 0 THEN 'repeated_key' ELSE 'ok' END AS verdict
FROM (SELECT '{table}' AS source_table, count(*) AS row_count, count(*) - count(id_cliente) AS null_keys,
             count(DISTINCT id_cliente) FILTER (copies > 1) AS repeated_keys
      FROM (SELECT id_cliente, count(*) OVER (PARTITION BY id_cliente) AS copies FROM {table}))"""
)

NULL_KEYS_SQL = _union_over_sources("""
SELECT '{table}' AS source_table, count(*) AS row_count, count(*) - count(id_cliente) AS null_keys,
       count(*) = count(id_cliente) AS passed
FROM {table}""")

DUPLICATE_KEYS_SQL = _union_over_sources(
    """
SELECT '{table}' AS source_table, id_cliente, count(*) AS row_count, count(DISTINCT whole_row) AS versions
FROM {table} whole_row WHERE id_cliente IS NOT NULL GROUP BY id_cliente HAVING count(*) > 1"""
)

ROWS_PER_STEP_SQL = f"""
SELECT *, row_count > 0 AS passed FROM (
    {_union_over_sources("SELECT '{table}' AS step, count(*) AS row_count FROM {table}")}
    UNION ALL SELECT 'joined', count(*) FROM ({JOINED_SOURCES_SQL})
    UNION ALL SELECT 'integrated', count(*) FROM ({CUSTOMERS_SQL}))"""

ETL_REPORT_SQL = f"""
SELECT 'customer_usage' AS fuente, count(*) AS registros, 10 AS columnas FROM customer_usage
UNION ALL SELECT 'customer_profiles', count(*), 7 FROM customer_profiles
UNION ALL SELECT 'customer_commercial', count(*), 7 FROM customer_commercial
UNION ALL SELECT 'integrated', count(*), 22 FROM ({CUSTOMERS_SQL})"""

UNKNOWN_LABELS_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{column}' AS column_name, {column} AS label, count(*) AS row_count, count(DISTINCT id_cliente) AS customers
FROM customer_commercial WHERE {_encode_category(column)} IS NULL GROUP BY {column}"""
    for column in CATEGORY_CODES
)

DROPPED_CUSTOMERS_SQL = f"""
WITH counted AS (
    SELECT id_cliente, count(*) FILTER (origin = 'customer_usage') AS usage_rows,
           count(*) FILTER (origin = 'customer_profiles') AS profile_rows,
           count(*) FILTER (origin = 'customer_commercial') AS commercial_rows
    FROM ({_union_over_sources("SELECT id_cliente, '{table}' AS origin FROM {table}")})
    WHERE id_cliente IS NOT NULL GROUP BY id_cliente),
filled AS (
    SELECT id_cliente FROM ({JOINED_SOURCES_SQL})
    WHERE COLUMNS(* EXCLUDE (plan_streaming_codigo, dispositivo_principal_codigo)) IS NOT NULL)
SELECT *, CASE WHEN greatest(usage_rows, profile_rows, commercial_rows) > 1 THEN 'repeated_key'
               WHEN least(usage_rows, profile_rows, commercial_rows) = 0 THEN 'unmatched'
               WHEN id_cliente IN (FROM filled) THEN 'unknown_label' ELSE 'missing_value' END AS reason
FROM counted ANTI JOIN ({CUSTOMERS_SQL}) USING (id_cliente)"""
