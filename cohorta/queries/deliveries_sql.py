"""DuckDB reference queries for ``deliveries``."""

from cohorta.queries.features_sql import FEATURE_LIST, LATEST_MODEL
from cohorta.queries.integration_sql import CUSTOMERS_SQL
from cohorta.queries.models_sql import build_assignment_sql
from cohorta.queries.segments_sql import ASSIGNMENTS_SQL
from cohorta.schema import CATEGORY_CODES, COMMERCIAL, INTEGRATED, PROFILES, USAGE


def number(expr: str) -> str:
    """Return SQL that parses a string expression as a finite decimal number, yielding null if it is invalid."""
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) AND isfinite({value}) THEN {value} END"


def _key(expr: str) -> str:
    return f"CASE WHEN ({number(expr)}) % 1 = 0 THEN TRY_CAST(TRY_CAST({expr} AS DECIMAL(38, 6)) AS BIGINT) END"


def _cell_by_name(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _cast_cell(index: int, name: str) -> str:
    dtype = INTEGRATED[name].dataType.simpleString()
    integer_expr = f"CASE WHEN regexp_full_match(cells[{index}], ' *[+-]?[0-9]+ *') THEN TRY_CAST(cells[{index}] AS {dtype}) END"
    return (
        f"{number(f'cells[{index}]') if dtype == 'double' else integer_expr} AS {name}"
    )


_PARSED_FILES = rf"""(
SELECT * EXCLUDE (grid), coalesce(grid[1], []) AS header, grid[2:] AS data_lines,
       CASE WHEN source_name = 'usage' THEN {USAGE.names} ELSE {PROFILES.names} END AS required
FROM (SELECT * EXCLUDE (csv_text), [
          [CASE WHEN regexp_full_match(cell, '"([^"]|"")*"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
           FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
          FOR line IN regexp_split_to_array(regexp_replace(coalesce(csv_text, ''), '^\x{{FEFF}}', ''), '\r?\n')
          IF line != ''] AS grid
      FROM source_files))"""

_DATA_LINES = f"""(
SELECT * EXCLUDE (data_lines), generate_subscripts(data_lines, 1)::INT AS record_no, unnest(data_lines) AS cells
FROM {_PARSED_FILES})"""

USAGE_LINES_SQL = f"""
SELECT file_id, record_no, {_key(_cell_by_name("id_cliente"))} AS id_cliente,
       {", ".join(f"{number(_cell_by_name(name))} AS {name}" for name in USAGE.names[1:])}
FROM {_DATA_LINES} WHERE source_name = 'usage'"""

MISSING_COLUMNS_SQL = f"""
SELECT file_id, source_name, column_no, column_name
FROM (SELECT *, generate_subscripts(required, 1)::INT AS column_no, unnest(required) AS column_name FROM {_PARSED_FILES})
WHERE NOT list_contains(header, column_name)"""

FILE_VALIDATION_SQL = f"""
SELECT file_id, source_name, len(ids) AS row_count,
       CASE WHEN NOT list_has_all(header, required) THEN 'missing_columns' WHEN len(ids) = 0 THEN 'empty'
            WHEN list_count(ids) < len(ids) THEN 'null_key' WHEN list_unique(ids) < len(ids) THEN 'repeated_key'
            ELSE 'ok' END AS verdict
FROM (SELECT *, [{_key(_cell_by_name("id_cliente"))} FOR cells IN data_lines] AS ids FROM {_PARSED_FILES})"""

LOADED_PROFILES_SQL = f"""
WITH typed AS (
    SELECT file_id, delivery_id, cells, {", ".join(_cast_cell(index, name) for index, name in enumerate(PROFILES.names, 1))}
    FROM {_DATA_LINES} WHERE source_name = 'profile'),
refused AS (
    SELECT file_id FROM typed GROUP BY file_id
    HAVING count(DISTINCT id_cliente) < count(*) OR bool_or(len(cells) != 7 OR
        {" OR ".join(f"cells[{index}] != '' AND {name} IS NULL" for index, name in enumerate(PROFILES.names, 1))}))
SELECT * EXCLUDE (cells) FROM typed ANTI JOIN refused USING (file_id)"""

_PAYLOADS = """(
SELECT * EXCLUDE (body, document), json_extract(document, '$.usuarios_api[*]') AS elements
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_responses)
WHERE json_type(document, '$.usuarios_api') = 'ARRAY')"""

ALL_RECORDS_SQL = f"""
SELECT response_id, record_no, {_key("(element ->> '$.id_cliente')")} AS id_cliente,
       element ->> '$.plan_streaming' AS plan_streaming,
       {number("(element ->> '$.satisfaccion_usuario')")} AS satisfaccion_usuario,
       {number("(element ->> '$.reclamos_ultimos_3_meses')")} AS reclamos_ultimos_3_meses,
       element ->> '$.dispositivo_principal' AS dispositivo_principal
FROM (SELECT response_id, generate_subscripts(elements, 1)::INT AS record_no, unnest(elements) AS element
      FROM {_PAYLOADS})"""

MISSING_FIELDS_SQL = f"""
SELECT response_id, delivery_id, list_position({COMMERCIAL.names}, column_name)::INT AS column_no, column_name
FROM (SELECT *, flatten([json_keys(element) FOR element IN elements]) AS seen, unnest({COMMERCIAL.names}) AS column_name
      FROM {_PAYLOADS} WHERE http_status = 200)
WHERE NOT list_contains(seen, column_name)"""

_FIRST_SUCCESSFUL_RESPONSES = """(
SELECT delivery_id, attempt_no, response_id FROM api_responses WHERE http_status = 200 AND attempt_no <= 30
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY attempt_no, response_id) = 1)"""

FETCHED_RECORDS_SQL = f"""
SELECT * EXCLUDE (response_id) FROM {_FIRST_SUCCESSFUL_RESPONSES} JOIN ({ALL_RECORDS_SQL}) USING (response_id)"""

_DELIVERY_CTES = f"""
WITH usage_rows AS (SELECT * FROM ({USAGE_LINES_SQL}) JOIN source_files USING (file_id)),
profile_rows AS ({LOADED_PROFILES_SQL}),
commercial_rows AS ({FETCHED_RECORDS_SQL}),
usage_verdicts AS (
    SELECT delivery_id, verdict FROM ({FILE_VALIDATION_SQL}) JOIN source_files USING (file_id, source_name)
    WHERE source_name = 'usage'),
profile_verdicts AS (
    SELECT delivery_id, CASE WHEN len(data_lines) = 0 THEN 'empty'
                             WHEN file_id IN (SELECT file_id FROM profile_rows) THEN 'ok'
                             ELSE 'load_failed' END AS verdict
    FROM {_PARSED_FILES} WHERE source_name = 'profile'),
commercial_verdicts AS (
    SELECT delivery_id, CASE WHEN response_id NOT IN (SELECT response_id FROM {_PAYLOADS}) THEN 'bad_payload'
                             WHEN response_id IN (SELECT response_id FROM ({MISSING_FIELDS_SQL})) THEN 'missing_columns'
                             WHEN count(id_cliente) < count(*) THEN 'null_key'
                             WHEN count(DISTINCT id_cliente) < count(*) THEN 'repeated_key' ELSE 'ok' END AS verdict
    FROM {_FIRST_SUCCESSFUL_RESPONSES} LEFT JOIN commercial_rows USING (delivery_id) GROUP BY delivery_id, response_id),
verdicts AS (
    SELECT delivery_id, [coalesce(found, 'unavailable') FOR found IN [u.verdict, p.verdict, c.verdict]] AS per_source,
           list_position([found != 'ok' FOR found IN per_source], true) AS failed_no
    FROM (SELECT delivery_id FROM source_files UNION SELECT delivery_id FROM api_responses)
    LEFT JOIN usage_verdicts u USING (delivery_id)
    LEFT JOIN profile_verdicts p USING (delivery_id)
    LEFT JOIN commercial_verdicts c USING (delivery_id)),
joined AS (
    SELECT delivery_id, {", ".join(INTEGRATED.names[:-2])},
           {", ".join(f"(MAP {codes})[{label}] AS {label}_codigo" for label, codes in CATEGORY_CODES.items())},
           exported_at
    FROM usage_rows JOIN profile_rows USING (delivery_id, id_cliente)
    JOIN commercial_rows USING (delivery_id, id_cliente)
    WHERE delivery_id IN (SELECT delivery_id FROM verdicts WHERE failed_no IS NULL)),
delivered AS (SELECT * FROM joined WHERE COLUMNS(*) IS NOT NULL)"""

DELIVERED_CUSTOMERS_SQL = (
    f"{_DELIVERY_CTES} SELECT * EXCLUDE (exported_at) FROM delivered"
)

DELIVERY_OUTCOMES_SQL = f"""{_DELIVERY_CTES}
SELECT delivery_id, ['usage', 'profile', 'commercial'][failed_no] AS failed_source,
       CASE WHEN failed_no IS NOT NULL THEN per_source[failed_no] WHEN kept > 0 THEN 'ok'
            WHEN delivery_id IN (SELECT delivery_id FROM joined) THEN 'empty_after_cleaning' ELSE 'empty_join' END
           AS outcome,
       coalesce(kept, 0) AS customers
FROM verdicts LEFT JOIN (SELECT delivery_id, count(*) AS kept FROM delivered GROUP BY ALL) USING (delivery_id)"""

_LATEST_DELIVERED = f"""{_DELIVERY_CTES}
SELECT * EXCLUDE (delivery_id, exported_at), delivery_id FROM delivered
QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY exported_at DESC, delivery_id DESC) = 1"""

CURRENT_CUSTOMERS_SQL = f"""
WITH latest AS ({_LATEST_DELIVERED})
SELECT * FROM latest UNION ALL SELECT *, NULL FROM ({CUSTOMERS_SQL}) ANTI JOIN latest USING (id_cliente)"""

SEGMENT_TRANSITIONS_SQL = f"""
SELECT id_cliente, delivery_id, earlier.cluster AS old_cluster, later.cluster AS new_cluster,
       CASE WHEN old_cluster IS NULL THEN 'new' WHEN old_cluster = new_cluster THEN 'same' ELSE 'moved' END AS movement
FROM ({build_assignment_sql(f"SELECT *, {FEATURE_LIST} AS features FROM ({_LATEST_DELIVERED})")}) later
LEFT JOIN ({ASSIGNMENTS_SQL}) earlier USING (id_cliente)"""

WEEKLY_SEGMENTS_SQL = f"""{_DELIVERY_CTES},
versions AS (SELECT *, {FEATURE_LIST} AS features FROM (FROM delivered UNION ALL BY NAME ({CUSTOMERS_SQL}))),
weeks AS (
    SELECT unnest(generate_series(min(monday) - INTERVAL 7 DAY, max(monday), INTERVAL 7 DAY))::DATE AS week_start
    FROM (SELECT date_trunc('week', exported_at) AS monday FROM source_files)),
members AS (
    SELECT week_start, id_cliente, cluster, gasto_mensual
    FROM weeks JOIN ({build_assignment_sql("FROM versions")}) ON coalesce(exported_at < week_start + 7, true)
    QUALIFY row_number() OVER (
        PARTITION BY week_start, id_cliente ORDER BY exported_at DESC NULLS LAST, delivery_id DESC) = 1),
moves AS (
    SELECT week_start, gasto_mensual, cluster AS own,
           lag(cluster) OVER (PARTITION BY id_cliente ORDER BY week_start) AS was
    FROM members)
SELECT week_start, cluster, count(*) FILTER (own = cluster) AS customers,
       coalesce(sum(gasto_mensual) FILTER (own = cluster), 0) AS total_spend,
       count(*) FILTER (own = cluster AND was IS NULL) AS newcomers,
       count(*) FILTER (own = cluster AND was != cluster) AS moved_in,
       count(*) FILTER (own != cluster AND was = cluster) AS moved_out
FROM weeks LEFT JOIN moves USING (week_start),
     (SELECT unnest(range(len(centroids)))::INT AS cluster FROM {LATEST_MODEL})
WHERE week_start > (SELECT min(week_start) FROM weeks) GROUP BY ALL"""

LATEST_USAGE_SQL = f"""
SELECT id_cliente, file_id, {", ".join(USAGE.names[1:])}
FROM ({USAGE_LINES_SQL}) JOIN ({FILE_VALIDATION_SQL}) USING (file_id) JOIN source_files USING (file_id)
WHERE verdict = 'ok' QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY exported_at DESC, file_id DESC) = 1"""
