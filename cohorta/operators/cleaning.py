"""Missing value handling and ordinal encoding. Only ``count_unknown_labels`` requires a shuffle."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StructField

from cohorta.functions import numbers, sql
from cohorta.schema import CATEGORY_CODES, KEY, code_column

OrdinalCodes = Mapping[str, Mapping[str, int]]


def _is_float(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType | FloatType)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, so that missing values have a single representation."""
    float_exprs = {
        field.name: numbers.finite_or_null(sql.column(field.name))
        for field in df.schema
        if _is_float(field)
    }
    return df.selectExpr(*sql.select_list_with_overrides(df.columns, float_exprs))


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.selectExpr(
        *sql.select_list_with_overrides(
            df.columns,
            {name: f"double({sql.column(name)})" for name in decimal_columns},
        )
    )


def is_complete(fields: Iterable[StructField]) -> str:
    """Return a SQL predicate that is true when no column is null, NaN or infinite. It never evaluates to null."""
    return " AND ".join(
        f"{sql.column(field.name)} IS NOT NULL"
        + (
            f" AND {numbers.is_finite(sql.column(field.name))}"
            if _is_float(field)
            else ""
        )
        for field in fields
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any column, including columns that the model doesn't use."""
    return df.filter(is_complete(df.schema))


def _encode_label(label_expr: str, mapping: Mapping[str, int]) -> str:
    return sql.lookup(
        label_expr, {sql.string(label): code for label, code in mapping.items()}
    )


def _decode_label(code_expr: str, mapping: Mapping[str, int]) -> str:
    return sql.lookup(
        code_expr, {code: sql.string(label) for label, code in mapping.items()}
    )


def encode_ordinal(df: DataFrame, codes: OrdinalCodes = CATEGORY_CODES) -> DataFrame:
    """Append an ordinal code column for each categorical column. The codes are fixed, so they are stable across runs."""
    code_exprs = (
        f"{_encode_label(sql.column(name), mapping)} AS {sql.column(code_column(name))}"
        for name, mapping in codes.items()
    )
    return df.selectExpr("*", *code_exprs)


def decode_ordinal(
    df: DataFrame, columns: Iterable[str], codes: OrdinalCodes = CATEGORY_CODES
) -> DataFrame:
    """Select ``columns``, decoding the categorical ones from their code columns.

    This allows rows with known labels to be shuffled as numeric columns only, so Spark can aggregate without sorting.
    """
    label_exprs = {
        name: _decode_label(sql.column(code_column(name)), mapping)
        for name, mapping in codes.items()
    }
    return df.selectExpr(*sql.select_list_with_overrides(columns, label_exprs))


def count_unknown_labels(
    df: DataFrame, codes: OrdinalCodes = CATEGORY_CODES
) -> DataFrame:
    """Count rows and distinct customers for each label that has no code. Null counts as a separate label."""
    label_structs = sql.array(
        f"named_struct('column_name', {sql.string(name)}, 'label', {sql.column(name)},"
        f" 'code', {_encode_label(sql.column(name), mapping)})"
        for name, mapping in codes.items()
    )
    return (
        df.selectExpr(KEY, f"inline({label_structs})")
        .filter("code IS NULL")
        .groupBy("column_name", "label")
        .agg(
            *sql.aliased_columns(
                row_count="count(*)", customers=f"count(DISTINCT {KEY})"
            )
        )
    )
