"""Column names, category codes and table schemas of the customer data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_DECIMAL = DecimalType(10, 2)
_TEXT = StringType()
_UTC_TIME = TimestampNTZType()
_VECTOR = ArrayType(DoubleType())


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


KEY = "id_cliente"

# Required columns of the three customer sources.
USAGE = _table(
    id_cliente=_BIGINT,
    horas_consumo_mensual=_DOUBLE,
    gasto_mensual=_DOUBLE,
    cantidad_contenidos_vistos=_DOUBLE,
    sesiones_semana=_DOUBLE,
    porcentaje_finalizacion=_DOUBLE,
    tiempo_promedio_sesion_min=_DOUBLE,
    cantidad_generos_consumidos=_DOUBLE,
    porcentaje_uso_promociones=_DOUBLE,
    antiguedad_cliente_meses=_DOUBLE,
)
PROFILES = _table(
    id_cliente=_BIGINT,
    edad=_DECIMAL,
    dispositivos_registrados=_INT,
    porcentaje_uso_app_movil=_DECIMAL,
    cantidad_perfiles_creados=_INT,
    interacciones_mensuales_soporte=_DECIMAL,
    distancia_promedio_red_km=_DECIMAL,
)
COMMERCIAL = _table(
    id_cliente=_BIGINT,
    plan_streaming=_TEXT,
    satisfaccion_usuario=_DOUBLE,
    reclamos_ultimos_3_meses=_DOUBLE,
    dispositivo_principal=_TEXT,
)

# Field of the commercial API response that contains the records.
RECORDS_FIELD = "usuarios_api"

# Fixed ordinal encoding for plans and primary devices. Labels must match exactly.
CATEGORY_CODES = {
    "plan_streaming": {"Basico": 1, "Estandar": 2, "Premium": 3, "Familiar": 4},
    "dispositivo_principal": {
        "Smart TV": 1,
        "Celular": 2,
        "Notebook": 3,
        "Tablet": 4,
        "Consola": 5,
    },
}


def code_column(label_column: str) -> str:
    """Return the name of the encoded column for a label column."""
    return f"{label_column}_codigo"


# The 19 model features, in the order used by every stored vector.
FEATURES = (
    *USAGE.names[1:],
    *PROFILES.names[1:],
    "satisfaccion_usuario",
    "reclamos_ultimos_3_meses",
    *map(code_column, CATEGORY_CODES),
)

# Maps each segment profile column to the customer column it averages.
PROFILE_MEANS = {
    "consumo_promedio": "horas_consumo_mensual",
    "gasto_promedio": "gasto_mensual",
    "satisfaccion_promedio": "satisfaccion_usuario",
    "reclamos_promedio": "reclamos_ultimos_3_meses",
    "antiguedad_promedio": "antiguedad_cliente_meses",
    "edad_promedio": "edad",
    "uso_app_movil": "porcentaje_uso_app_movil",
}

# Raw deliveries, scoring requests and artifacts from previous training runs.
SOURCE_FILES = _table(
    file_id=_BIGINT,
    delivery_id=_BIGINT,
    source_name=_TEXT,
    exported_at=_UTC_TIME,
    received_at=_UTC_TIME,
    csv_text=_TEXT,
)
API_RESPONSES = _table(
    response_id=_BIGINT,
    delivery_id=_BIGINT,
    attempt_no=_INT,
    fetched_at=_UTC_TIME,
    http_status=_INT,
    body=_TEXT,
)
SCORING_REQUESTS = _table(
    request_id=_BIGINT,
    id_cliente=_BIGINT,
    channel=_TEXT,
    requested_at=_UTC_TIME,
    logged_at=_UTC_TIME,
    body=_TEXT,
)
SAVED_MODELS = _table(
    model_id=_BIGINT,
    saved_at=_UTC_TIME,
    means=_VECTOR,
    scales=_VECTOR,
    centroids=ArrayType(_VECTOR),
    axes=ArrayType(_VECTOR),
)
STORED_MODELS = StructType([*SAVED_MODELS, *_table(features=ArrayType(_TEXT))])
RUN_CURVES = _table(run_id=_BIGINT, valores_k=ArrayType(_INT), inercias=_VECTOR)

# Scoring outputs.
SCORED = _table(request_id=_BIGINT, id_cliente=_BIGINT, model_id=_BIGINT, cluster=_INT)
REJECTED = _table(
    request_id=_BIGINT,
    id_cliente=_BIGINT,
    channel=_TEXT,
    requested_at=_UTC_TIME,
    bad_count=_INT,
    bad_fields=_TEXT,
    body=_TEXT,
)

# Per-request responses from a scorer that tracks the model store.
SCORING_RESPONSES = _table(
    request_id=_BIGINT,
    id_cliente=_BIGINT,
    outcome=_TEXT,
    model_id=_BIGINT,
    cluster=_INT,
)

# Schemas of the results exchanged as CSV, which does not preserve types.
INTEGRATED = _table(
    **{
        field.name: _DOUBLE if field.dataType == _DECIMAL else field.dataType
        for field in (*USAGE, *PROFILES, *COMMERCIAL)
    },
    **{code_column(label): _INT for label in CATEGORY_CODES},
)
LABELLED = StructType([*INTEGRATED, *_table(cluster=_INT, pc1=_DOUBLE, pc2=_DOUBLE)])
SEGMENT_PROFILE = _table(
    cluster=_INT, usuarios=_BIGINT, **dict.fromkeys(PROFILE_MEANS, _DOUBLE)
)
ETL_REPORT = _table(fuente=_TEXT, registros=_BIGINT, columnas=_INT)


def centroids(features: Iterable[str]) -> StructType:
    """Return the centroid table schema for a model with the given features."""
    return _table(model_id=_BIGINT, **dict.fromkeys(features, _DOUBLE), cluster=_INT)
