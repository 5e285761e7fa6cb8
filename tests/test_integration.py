"""Tests for source validation, joins and the integration job, using synthetic customers."""

import csv
import json
import math

import pytest

from cohorta.errors import SourceValidationError
from cohorta.operators import cleaning, integration, quality
from cohorta.operators.integration import CustomerSources
from cohorta.queries.integration import validate_source
from cohorta.schema import KEY
from tests.support import rows
from tests.support.rows import commercial, profile, usage
from tests.support.tables import collect_sorted_rows


def make_sources(spark, **overrides):
    tables = rows.sources([1, 2, 3]) | overrides
    return CustomerSources.of(
        *(rows.make_df(spark, name, records) for name, records in tables.items())
    )


def read_csv_rows(directory):
    return [
        row
        for part in sorted(directory.glob("part-*"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_validation_reports_first_failed_check(spark):
    sources = make_sources(
        spark,
        customer_usage=[usage(None), usage(None), usage(1), usage(1)],
        customer_profiles=[],
        customer_commercial=[
            commercial(0),
            commercial(0),
            commercial(0),
            commercial(1),
        ],
    )
    assert collect_sorted_rows(quality.validate_sources(sources)) == [
        ("customer_commercial", 4, 0, 1, "repeated_key"),
        ("customer_profiles", 0, 0, 0, "empty"),
        ("customer_usage", 4, 2, 1, "null_key"),
    ]


def test_schema_check_is_case_sensitive_and_reports_all_missing_columns(spark):
    valid_sources = make_sources(spark)
    invalid_usage_df = valid_sources.usage.rows.drop(KEY).withColumnRenamed(
        "gasto_mensual", "Gasto_mensual"
    )
    with pytest.raises(
        SourceValidationError,
        match="customer_usage.*missing_columns.*id_cliente, gasto_mensual",
    ):
        quality.require_valid(
            CustomerSources.of(
                invalid_usage_df,
                valid_sources.profiles.rows,
                valid_sources.commercial.rows,
            )
        )


def test_strict_validation_accepts_valid_tables_and_raises_on_invalid_ones(
    spark, tmp_path, small_data_dir
):
    valid_dir = rows.write_tables(tmp_path, **rows.sources([1, 2]))
    assert [
        row.verdict for row in validate_source(spark, valid_dir, strict=True).collect()
    ] == ["ok"] * 3
    with pytest.raises(SourceValidationError, match="customer_usage"):
        validate_source(spark, small_data_dir, strict=True)


def test_distinct_row_count_treats_nan_as_equal_to_nan_but_not_to_null(spark):
    spends = [
        (1, math.nan),
        (1, math.nan),
        (2, math.nan),
        (2, None),
        (3, None),
        (3, None),
        (None, 1),
        (None, 1),
    ]
    sources = make_sources(
        spark, customer_usage=[usage(key, gasto_mensual=spend) for key, spend in spends]
    )
    assert [row[1:] for row in collect_sorted_rows(quality.repeated_keys(sources))] == [
        (1, 2, 1),
        (2, 2, 2),
        (3, 2, 1),
    ]


@pytest.mark.parametrize("broadcast_keys", [quality.MAX_BROADCAST_KEYS, 3])
def test_finds_all_invalid_key_rows_with_and_without_broadcasting_all_keys(
    spark, broadcast_keys
):
    keys = [0] * 100 + [None] * 5 + [*range(1, 21)] * 2 + [*range(21, 100)]
    source = make_sources(spark, customer_usage=map(usage, keys)).usage
    (counts,) = quality.require_valid([source], fatal=())
    invalid_df = quality.find_invalid_key_rows(
        source.rows, quality.count_keys([source]), counts, broadcast_keys
    )
    assert collect_sorted_rows(invalid_df.groupBy("reason").count()) == [
        ("null_key", 5),
        ("repeated_key", 140),
    ]


def test_ordinal_encoding_requires_exact_label_match(spark):
    plans = [
        "Basico",
        "Estandar",
        "Premium",
        "Familiar",
        "premium",
        "Básico",
        "Premium ",
        "",
        None,
        "3",
    ]
    commercial_df = rows.make_df(
        spark,
        "customer_commercial",
        (commercial(1, plan_streaming=plan) for plan in plans),
    )
    codes = [
        row.plan_streaming_codigo
        for row in cleaning.encode_ordinal(commercial_df).collect()
    ]
    assert codes == [1, 2, 3, 4] + [None] * 6


def test_drops_customer_with_null_in_extra_column(spark):
    valid_sources = make_sources(spark)
    usage_with_note_df = valid_sources.usage.rows.selectExpr(
        "*", f"IF({KEY} = 2, NULL, 'x') AS `a.note`"
    )
    customers_df = integration.integrate(
        CustomerSources.of(
            usage_with_note_df,
            valid_sources.profiles.rows,
            valid_sources.commercial.rows,
        )
    )
    assert sorted((row[KEY], row["a.note"]) for row in customers_df.collect()) == [
        (1, "x"),
        (3, "x"),
    ]


def test_join_adds_suffixes_to_overlapping_column_names(spark):
    left_df, right_df = (
        spark.createDataFrame([(1, value)], f"{KEY} BIGINT, zone STRING")
        for value in "ab"
    )
    assert integration.join_one_to_one([left_df, right_df]).first().asDict() == {
        KEY: 1,
        "zone_x": "a",
        "zone_y": "b",
    }


def test_every_customer_is_integrated_or_has_a_drop_reason(spark):
    sources = make_sources(
        spark,
        customer_usage=[
            usage(1),
            usage(2),
            usage(2),
            usage(3),
            usage(4, gasto_mensual=math.inf),
            usage(5),
            usage(6),
        ],
        customer_profiles=map(profile, [1, 4, 5, 6]),
        customer_commercial=[
            *map(commercial, [1, 2, 3, None]),
            commercial(4, plan_streaming="Oro"),
            commercial(5, plan_streaming=""),
            commercial(6, plan_streaming=None),
        ],
    )
    assert [row[KEY] for row in integration.integrate(sources).collect()] == [1]
    assert collect_sorted_rows(integration.find_dropped_customers(sources)) == [
        (2, 2, 0, 1, "repeated_key"),
        (3, 1, 0, 1, "unmatched"),
        (4, 1, 1, 1, "missing_value"),
        (5, 1, 1, 1, "unknown_label"),
        (6, 1, 1, 1, "missing_value"),
    ]
