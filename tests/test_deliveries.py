"""Tests for ingesting delivered files and API responses. All inputs, including malformed ones, are synthetic."""

import json
import random
from datetime import date

import pytest

from cohorta.errors import SourceValidationError
from cohorta.operators import responses
from cohorta.plans.deliveries import load_profile_files, run_delivery_integration
from cohorta.queries.deliveries import (
    delivery_outcomes,
    scan_rest,
    segment_history,
    upsert_customers,
    validate_files,
)
from cohorta.schema import COMMERCIAL, KEY, PROFILES, USAGE
from tests.support import rows
from tests.support.rows import (
    commercial,
    to_csv_text,
    make_response_body,
    profile,
    make_response,
    make_source_file,
    usage,
)
from tests.support.tables import collect_sorted_rows

USAGE_HEADER = ",".join(USAGE.names)


def make_files_df(spark, source_name, csv_texts):
    return rows.make_df(
        spark,
        "source_files",
        (make_source_file(i, source_name, text) for i, text in enumerate(csv_texts)),
    )


def make_responses_df(spark, bodies):
    return rows.make_df(
        spark,
        "api_responses",
        (make_response(i, body) for i, body in enumerate(bodies)),
    )


def test_strict_validation_reports_file_and_failed_check(spark, tmp_path):
    input_dir = rows.write_tables(
        tmp_path, source_files=[make_source_file(4, "usage", to_csv_text([usage(1)]))]
    )
    assert validate_files(spark, input_dir, strict=True).count() == 1
    rows.write_tables(
        tmp_path,
        part=1,
        source_files=[make_source_file(5, "profile", to_csv_text([profile("")]))],
    )
    with pytest.raises(SourceValidationError, match="profile file 5.*null_key"):
        validate_files(spark, input_dir, strict=True)


def test_one_invalid_line_rejects_entire_profile_file(spark, tmp_path):
    reason_by_line = {
        '2,,"",1e-2, 3 ,.5,': None,
        "2,1,1,1,1,1": "wrong_cell_count",
        "2,1,1,1,1,1,1,": "wrong_cell_count",
        "2,NA,1,1,1,1,1": "bad_value",
        "2, ,1,1,1,1,1": "bad_value",
        "2,1,3.0,1,1,1,1": "bad_value",
        "2,1,2147483648,1,1,1,1": "bad_value",
        "2.0,1,1,1,1,1,1": "bad_value",
        ",1,1,1,1,1,1": "null_key",
        "1,30.125,1,1,1,1,1": "repeated_key",
    }
    csv_texts = [
        f"any header\n1,30.125,1,1,1,1,1\n{line}" for line in reason_by_line
    ] + [None, "", "only a header"]
    table = load_profile_files(
        make_files_df(spark, "profile", csv_texts), str(tmp_path)
    )

    assert [row[-1] for row in collect_sorted_rows(table.ledger())] == [
        *reason_by_line.values(),
        None,
        None,
        None,
    ]
    assert sorted(map(tuple, table.read().collect())) == [
        (0, 0, 1, 30.125, 1, 1.0, 1, 1.0, 1.0),
        (0, 0, 2, None, None, 0.01, 3, 0.5, None),
    ]


def test_only_valid_response_envelopes_yield_records(spark):
    valid = make_response_body([commercial(1)])
    invalid = [
        None,
        "",
        "<html>",
        valid[:-1],
        valid + "x",
        valid + valid,
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    invalid += [
        valid.replace("usuarios", "Usuarios"),
        valid.replace("80.0", "NaN"),
        make_response_body(commercial(1)),
    ]
    invalid += [
        make_response_body(None),
        make_response_body([]),
        make_response_body(json.dumps([commercial(1)])),
    ]
    invalid += [
        valid + '],"x":[1',
        valid[:-1] + ',"usuarios_api":5}',
        '{"usuarios_api":"\\u005b{}]"}',
    ]
    invalid += [
        valid.replace("80.0", number)
        for number in ("080.50", "1.e2", "1.50.0", "{1.50:1}", "1.50 2.50")
    ]
    records_df = responses.flatten_records(
        make_responses_df(spark, [f" {valid}\n", *invalid])
    )
    assert [row.response_id for row in records_df.collect()] == [0]


def test_malformed_field_does_not_affect_other_fields(spark):
    cases = {
        '{"id_cliente":"7.0","satisfaccion_usuario":" 8e1 ","reclamos_ultimos_3_meses":"s/d"}': (
            7,
            None,
            80.0,
        ),
        '{"id_cliente":7.5,"plan_streaming":" {a\\n\\"b\\" ","satisfaccion_usuario":true}': (
            None,
            ' {a\n"b" ',
            None,
        ),
        '{"id_cliente":1,"id_cliente":9223372036854775807,"plan_streaming":""}': (
            2**63 - 1,
            "",
            None,
        ),
        '{"ID_CLIENTE":1,"plan_streaming":3,"satisfaccion_usuario":1e999}': (
            None,
            "3",
            None,
        ),
        '{"plan_streaming":{"a":[true,null]},"satisfaccion_usuario":[1]}': (
            None,
            '{"a":[true,null]}',
            None,
        ),
        '{"plan_streaming":"{Básico} 📱","extra":{"id_cliente":1}}': (
            None,
            "{Básico} 📱",
            None,
        ),
        **dict.fromkeys(
            ["null", "5", '[{"id_cliente":1}]', '"{\\"id_cliente\\":1}"'],
            (None, None, None),
        ),
    }
    records_df = responses.flatten_records(
        make_responses_df(spark, ['{"usuarios_api":[' + ",".join(cases) + "]}"])
    )
    assert [
        tuple(row)
        for row in records_df.orderBy("record_no").select(*COMMERCIAL.names).collect()
    ] == [(*values, None, None) for values in cases.values()]


def test_keys_and_labels_are_parsed_without_precision_loss(spark):
    keys = {
        "9007199254740993.0": 2**53 + 1,
        "7.00000000000000000001": None,
        "9223372036854775807.0": 2**63 - 1,
    }
    labels = [
        "1.50",
        "1e2",
        "1e999",
        "-0",
        "0.0001",
        "12345678.5",
        "9" * 1200,
        '{"a":[1.50,"[2.50]"]}',
    ]
    records = [
        f'{{"id_cliente": {key} ,"plan_streaming":{label}}}'
        for key in keys
        for label in labels
    ]
    responses_df = make_responses_df(
        spark, ['{"usuarios_api":5,"usuarios_api":[' + ",".join(records) + "]}"]
    )
    for read_records in (responses.flatten_records, responses.fetched_records):
        actual = (
            read_records(responses_df)
            .orderBy("record_no")
            .select(KEY, "plan_streaming")
            .collect()
        )
        assert [tuple(row) for row in actual] == [
            (key, label) for key in keys.values() for label in labels
        ]


def test_numeric_labels_preserve_original_text(spark):
    rng = random.Random(0)
    numbers = [
        f"{rng.uniform(-1, 1) * 10 ** rng.randrange(9):.{rng.randrange(10)}f}"
        for _ in range(20_000)
    ]
    body = (
        '{"usuarios_api":['
        + ",".join(f'{{"plan_streaming":{number}}}' for number in numbers)
        + "]}"
    )
    labels_df = (
        responses.flatten_records(make_responses_df(spark, [body]))
        .orderBy("record_no")
        .select("plan_streaming")
    )
    assert [label for (label,) in labels_df.collect()] == numbers


def test_field_is_missing_only_if_absent_from_all_records(spark):
    sparse_records = [{name: None} for name in COMMERCIAL.names]
    bodies = [
        make_response_body(sparse_records),
        make_response_body([*sparse_records[1:], 5, {"inner": {KEY: 1}}]),
        make_response_body([]),
        "<html>",
    ]
    expected = [
        (1, 1, KEY),
        *((2, position, name) for position, name in enumerate(COMMERCIAL.names, 1)),
    ]
    assert (
        collect_sorted_rows(
            responses.missing_fields(make_responses_df(spark, bodies)).drop(
                "delivery_id"
            )
        )
        == expected
    )


def test_uses_first_successful_response_within_30_attempts(spark, tmp_path):
    attempts = [(1, 1, 500), (1, 2, None), (1, 3, 200), (1, 4, 200)]
    attempts += [(2, 30, 200), (3, 30, 503), (3, 31, 200), (4, 2, 200)]
    response_rows = [
        make_response(i, make_response_body([commercial(attempt[1])]), *attempt)
        for i, attempt in enumerate(attempts)
    ]
    input_dir = rows.write_tables(
        tmp_path,
        api_responses=[*response_rows, make_response(99, "<html>", delivery_id=4)],
    )

    records_df = scan_rest(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(records_df.select("delivery_id", "attempt_no", KEY)) == [
        (1, 3, 3),
        (2, 30, 30),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/connection_failures"))
    ) == [(3, 1, 503)]


def make_delivery(delivery_id, keys=(1, 2), exported=0, spend=1.0, **overrides):
    """Build the file and API response rows of a valid delivery.

    Pass a source name as a keyword to override its payload, or set it to False to make that source unavailable.
    """
    defaults = {
        "usage": to_csv_text([usage(key, gasto_mensual=spend) for key in keys]),
        "profile": to_csv_text([profile(key) for key in keys]),
        "commercial": make_response_body([commercial(key) for key in keys]),
    }
    payloads = {
        name: text for name, text in (defaults | overrides).items() if text is not False
    }
    response_rows = (
        [make_response(delivery_id, payloads.pop("commercial"))]
        if "commercial" in payloads
        else [make_response(delivery_id, "", status=503)]
    )
    file_rows = [
        make_source_file(2 * delivery_id + i, *name_and_text, delivery_id, exported)
        for i, name_and_text in enumerate(payloads.items())
    ]
    return file_rows, response_rows


def make_raw_tables(*deliveries):
    return {
        "source_files": [file for file_rows, _ in deliveries for file in file_rows],
        "api_responses": [
            response for _, response_rows in deliveries for response in response_rows
        ],
    }


def integrate_test_deliveries(spark, output_dir, *deliveries):
    dfs = (
        rows.make_df(spark, name, records)
        for name, records in make_raw_tables(*deliveries).items()
    )
    return run_delivery_integration(*dfs, str(output_dir))


def test_records_every_delivery_outcome(spark, tmp_path):
    unknown_plan = commercial(1, plan_streaming="Oro")
    cases = [
        ({}, None, "ok", 2),
        (
            {
                "commercial": make_response_body(
                    [unknown_plan, commercial(2), commercial(3)]
                )
            },
            None,
            "ok",
            1,
        ),
        (
            {"usage": False, "profile": False, "commercial": False},
            "usage",
            "unavailable",
            0,
        ),
        ({"usage": None, "profile": False}, "usage", "missing_columns", 0),
        ({"usage": USAGE_HEADER}, "usage", "empty", 0),
        ({"usage": to_csv_text([usage(1), usage("")])}, "usage", "null_key", 0),
        (
            {"usage": to_csv_text([usage(1), usage(1), usage(2)])},
            "usage",
            "repeated_key",
            0,
        ),
        ({"profile": False, "commercial": False}, "profile", "unavailable", 0),
        (
            {"profile": to_csv_text([profile(1), profile(2, edad="NA")])},
            "profile",
            "load_failed",
            0,
        ),
        (
            {"profile": to_csv_text([profile(1), profile(1)])},
            "profile",
            "load_failed",
            0,
        ),
        ({"profile": None}, "profile", "empty", 0),
        ({"commercial": False}, "commercial", "unavailable", 0),
        ({"commercial": None}, "commercial", "bad_payload", 0),
        ({"commercial": make_response_body([])}, "commercial", "missing_columns", 0),
        (
            {"commercial": make_response_body([commercial(1), 5])},
            "commercial",
            "null_key",
            0,
        ),
        (
            {"commercial": make_response_body([commercial(1), commercial("1")])},
            "commercial",
            "repeated_key",
            0,
        ),
        ({"commercial": make_response_body([commercial(9)])}, None, "empty_join", 0),
        (
            {"commercial": make_response_body([unknown_plan])},
            None,
            "empty_after_cleaning",
            0,
        ),
    ]
    table = integrate_test_deliveries(
        spark,
        tmp_path,
        *(make_delivery(i, **overrides) for i, (overrides, *_) in enumerate(cases)),
    )

    ledger = collect_sorted_rows(table.ledger())
    assert [row[1:4] for row in ledger] == [case[1:] for case in cases]
    assert ledger[1][4:] == (2, 2, 3)
    assert collect_sorted_rows(table.read().select("delivery_id", KEY)) == [
        (0, 1),
        (0, 2),
        (1, 2),
    ]


def test_rerun_overwrites_only_reprocessed_deliveries(spark, tmp_path):
    integrate_test_deliveries(
        spark, tmp_path, make_delivery(1), make_delivery(2), make_delivery(3)
    )
    table = integrate_test_deliveries(
        spark, tmp_path, make_delivery(2, keys=[5]), make_delivery(3, profile=False)
    )
    assert collect_sorted_rows(table.read().select("delivery_id", KEY)) == [
        (1, 1),
        (1, 2),
        (2, 5),
    ]
    assert collect_sorted_rows(table.ledger().select("delivery_id", "outcome")) == [
        (1, "ok"),
        (2, "ok"),
        (3, "unavailable"),
    ]


def test_upsert_keeps_latest_export_regardless_of_arrival_order(spark, tmp_path):
    first_batch = make_raw_tables(
        make_delivery(5, keys=[2, 4], exported=9, spend=50),
        make_delivery(6, keys=[4], exported=9, spend=60),
    )
    second_batch = make_raw_tables(
        make_delivery(7, keys=[2, 3], exported=1, spend=70),
        make_delivery(8, exported=99, profile=False),
    )
    input_dir = rows.write_tables(tmp_path, **rows.sources([1, 2, 3]), **first_batch)
    table_path = str(tmp_path / "table")
    upsert_customers(spark, input_dir, table_path)
    rows.write_tables(tmp_path, part=1, **second_batch)

    merged_df = upsert_customers(spark, input_dir, table_path).select(
        KEY, "delivery_id", "gasto_mensual"
    )
    assert collect_sorted_rows(merged_df) == [
        (1, None, 1.0),
        (2, 5, 50.0),
        (3, 7, 70.0),
        (4, 6, 60.0),
    ]


def test_adjacent_keys_beyond_double_precision_remain_distinct(spark, tmp_path):
    keys = [2**53, 2**53 + 1]
    body_with_decimal_keys = make_response_body(
        [commercial(key) for key in keys]
    ).replace(', "plan', '.0, "plan')
    input_dir = rows.write_tables(
        tmp_path,
        **make_raw_tables(make_delivery(1, keys, commercial=body_with_decimal_keys)),
    )
    assert collect_sorted_rows(delivery_outcomes(spark, input_dir)) == [
        (1, None, "ok", 2)
    ]


def test_segment_history_covers_every_week_and_ignores_changes_reverted_within_a_week(
    spark, tmp_path
):
    hours_per_week = 168
    raw_tables = make_raw_tables(
        make_delivery(1, keys=[1, 3], exported=0, spend=1e15),
        make_delivery(2, keys=[2], exported=1, spend=90),
        make_delivery(3, keys=[2], exported=hours_per_week - 0.01, spend=-0.1),
        make_delivery(4, keys=[1, 3], exported=2 * hours_per_week, spend=2),
        make_delivery(5, exported=3 * hours_per_week, profile=False),
    )
    model = rows.model_row(rows.make_spend_model(0, 100))
    input_dir = rows.write_tables(
        tmp_path, **rows.sources([1, 2]), **raw_tables, saved_models=[model]
    )
    assert collect_sorted_rows(segment_history(spark, input_dir)) == [
        (date(2025, 3, 3), 0, 1, -0.1, 0, 0, 1),
        (date(2025, 3, 3), 1, 2, 2e15, 1, 1, 0),
        (date(2025, 3, 10), 0, 1, -0.1, 0, 0, 0),
        (date(2025, 3, 10), 1, 2, 2e15, 0, 0, 0),
        (date(2025, 3, 17), 0, 3, 3.9, 0, 2, 0),
        (date(2025, 3, 17), 1, 0, 0.0, 0, 0, 2),
        (date(2025, 3, 24), 0, 3, 3.9, 0, 0, 0),
        (date(2025, 3, 24), 1, 0, 0.0, 0, 0, 0),
    ]
