"""Tests for request validation, scoring and monitoring. All request bodies, valid and malformed, are synthetic."""

import json
import random
from itertools import pairwise

import pytest

from cohorta.errors import ModelNotFoundError
from cohorta.operators import monitoring
from cohorta.operators.requests import accepted_requests, validate_requests, score_as_of
from cohorta.plans.scoring import run_request_validation, run_scoring
from cohorta.queries.requests import score_batch, score_stream, scored_customers_approx
from cohorta.queries.requests_sql import EXACT_WEEKLY_CUSTOMERS_SQL
from cohorta.runtime import create_small_df
from cohorta.schema import FEATURES, KEY
from tests.support import plain, rows
from tests.support.rows import make_request_body, make_request, make_spend_model
from tests.support.tables import assert_same_rows, collect_sorted_rows, run_sql


def make_requests_df(spark, records):
    return rows.make_df(spark, "scoring_requests", records)


def assert_validation_matches_reference(spark, bodies):
    validated_df = validate_requests(
        make_requests_df(
            spark,
            (make_request(request_id, body) for request_id, body in enumerate(bodies)),
        )
    )
    for row in validated_df.collect():
        body = bodies[row.request_id]
        expected_values = [
            plain.parse_request_value(body, feature) for feature in FEATURES
        ]
        invalid_fields = [
            feature
            for feature, value in zip(FEATURES, expected_values)
            if value is None
        ]
        assert [row[feature] for feature in FEATURES] == expected_values, body
        assert (row.accepted, row.bad_count, row.bad_fields) == (
            not invalid_fields,
            len(invalid_fields),
            ",".join(invalid_fields),
        ), body


EDGE_CASE_VALUES = [
    *(
        "4.5",
        "-0",
        "1E+2",
        "1e308",
        "1e999",
        "9" * 30,
        "9" * 400,
        "true",
        "false",
        "null",
        "[1]",
        '{"a":1,"a":2}',
    ),
    *(
        '"4.5"',
        '" +4.5e1 "',
        '"\\u0034"',
        '""',
        '"abc"',
        '"4,5"',
        '"NaN"',
        '"Infinity"',
        '"1e999"',
        '"1d"',
        '"\\t4"',
    ),
    *('"tru\\u0065"', '"a:"', '"a\\": "', '":\t"'),
    *(
        '"true"',
        '"false"',
        '"null"',
        "NaN",
        "-Infinity",
        "01",
        "+1",
        "1.",
        ".5",
        "'4'",
        "tru",
        "[1,",
        '"\\x"',
    ),
]


def test_validation_matches_reference_for_edge_case_values(spark):
    field_separators = [
        (FEATURES[0], ": "),
        (FEATURES[9], ":"),
        (FEATURES[-1], " :\n "),
    ]
    bodies = [
        make_request_body().replace(f'{name}": 0', f'{name}"{separator}{value}')
        for value in EDGE_CASE_VALUES
        for name, separator in field_separators
    ]
    assert_validation_matches_reference(spark, bodies)


def test_duplicate_fields_use_last_value_and_extra_fields_are_ignored(spark):
    prepended_bodies = [
        f'{{"edad":{value},{make_request_body()[1:]}' for value in EDGE_CASE_VALUES
    ]
    appended_bodies = [
        f'{make_request_body()[:-1]},"{name}":{value}}}'
        for value in EDGE_CASE_VALUES
        for name in ("edad", "Edad", "malformed")
    ]
    assert_validation_matches_reference(spark, prepended_bodies + appended_bodies)


def test_body_must_be_exactly_one_json_object(spark):
    valid_body = make_request_body()
    bodies = [
        None,
        "",
        " ",
        "null",
        "5",
        "{}",
        "[]",
        f"[{valid_body}]",
        json.dumps(valid_body),
        f"\n {valid_body}\t",
        f"\ufeff{valid_body}",
    ]
    bodies += [
        valid_body + suffix
        for suffix in (
            "x",
            "}",
            "]",
            ",",
            valid_body,
            f",{valid_body}",
            ",null",
            "]}",
            ',"a":1',
            "//",
        )
    ]
    assert_validation_matches_reference(
        spark, bodies + [valid_body[:length] for length in range(1, len(valid_body), 7)]
    )


def test_json_injection_cannot_escape_or_spoof_parsing_envelope(spark):
    spoofed_envelope = '1],"documents":[{"_seal":"#1"},G,{"_seal":"#1"}]} junk'
    injection_templates = [
        'G],"x":[1',
        'G],"ended":true} junk',
        '],"documents":[G',
        '1],"documents":[{},G',
        "G,{}]} junk",
        spoofed_envelope,
    ]
    valid_bodies = [
        make_request_body(),
        make_request_body(edad="4"),
        make_request_body(_seal=[1]),
    ]
    assert_validation_matches_reference(
        spark,
        [
            template.replace("G", body)
            for template in [*injection_templates, "G"]
            for body in valid_bodies
        ],
    )


def test_validation_matches_reference_for_fuzzed_bodies(spark):
    rng = random.Random(1)
    seed_bodies = [
        make_request_body(edad=31.5),
        make_request_body(edad="31.5", sesiones_semana=True, note={"a": ["é\n", None]}),
    ]
    bodies = []
    for _ in range(4000):
        body = rng.choice(seed_bodies)
        position = rng.choice([i for i, char in enumerate(body) if not char.isalpha()])
        bodies.append(
            body[:position]
            + rng.choice(["", *'{}[]",:\\ e-.07'])
            + body[position + rng.randrange(2) :]
        )
    assert_validation_matches_reference(spark, bodies)


REQUEST_LOG = [
    make_request(1, make_request_body(gasto_mensual=9), key=7),
    make_request(1, make_request_body(gasto_mensual=9), key=7),
    make_request(
        2, make_request_body(gasto_mensual="5", plan_streaming_codigo=-99), channel=None
    ),
    make_request(3, make_request_body(edad="abc", gasto_mensual=None)),
    make_request(3, make_request_body(edad="abc", gasto_mensual=None)),
]


def test_scoring_quarantines_invalid_requests_and_rerun_overwrites_both_tables(
    spark, tmp_path
):
    run_scoring(
        make_requests_df(
            spark, [make_request(8, make_request_body()), make_request(9, "")]
        ),
        make_spend_model(0, 1),
        str(tmp_path),
    )
    scored_df, rejected_df = run_scoring(
        make_requests_df(spark, REQUEST_LOG),
        make_spend_model(0, 10, 10, model_id=4),
        str(tmp_path),
    )
    assert collect_sorted_rows(scored_df) == [(1, 7, 4, 1), (2, None, 4, 0)]
    assert collect_sorted_rows(
        rejected_df.select("request_id", "bad_fields", "body")
    ) == [(3, "gasto_mensual,edad", REQUEST_LOG[-1]["body"])]


def test_validation_writes_accepted_requests_with_typed_columns(spark, tmp_path):
    run_request_validation(make_requests_df(spark, REQUEST_LOG), str(tmp_path))
    accepted_df, rejected_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "refused")
    )
    assert collect_sorted_rows(accepted_df.select("request_id", "gasto_mensual")) == [
        (1, 9.0),
        (2, 5.0),
    ]
    assert collect_sorted_rows(rejected_df.select("request_id", "bad_count")) == [
        (3, 2)
    ]


@pytest.mark.parametrize("job", [score_batch, score_stream])
def test_scoring_raises_when_no_model_exists(spark, tmp_path, job):
    with pytest.raises(ModelNotFoundError):
        job(
            spark,
            rows.write_tables(tmp_path, scoring_requests=REQUEST_LOG, saved_models=[]),
        )


def test_score_as_of_uses_model_active_at_request_time(spark):
    models = [
        make_spend_model(9, 0, model_id=9, saved=10),
        make_spend_model(9, 0, model_id=2, saved=20),
        make_spend_model(0, 4, 9, model_id=3, saved=20),
    ]
    requests_df = make_requests_df(
        spark,
        (
            make_request(hour, make_request_body(gasto_mensual=9), sent=hour)
            for hour in (9, 10, 19, 20, 21)
        ),
    )
    scored_df = score_as_of(accepted_requests(requests_df), models).select(
        "request_id", "model_id", "cluster"
    )
    assert collect_sorted_rows(scored_df) == [
        (9, None, None),
        (10, 9, 0),
        (19, 9, 0),
        (20, 3, 2),
        (21, 3, 2),
    ]


def test_segment_changes_for_skewed_key_are_detected_across_partitions(
    spark, spark_settings
):
    spark_settings(
        {
            "spark.sql.shuffle.partitions": "37",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(2)
    keys = [0] * 300 + [None] * 20 + [rng.randrange(1, 60) for _ in range(200)]
    records = [
        (key, rows.hours_after_base(rng.randrange(3)), request_id, rng.randrange(3))
        for request_id, key in enumerate(keys)
    ]
    scored_df = create_small_df(
        spark,
        records,
        f"{KEY} BIGINT, requested_at TIMESTAMP_NTZ, request_id BIGINT, cluster INT",
    )

    expected = [
        (request_id, key, requested_at, previous[2], previous[3], cluster)
        for previous, (key, requested_at, request_id, cluster) in pairwise(
            sorted(row for row in records if row[0] is not None)
        )
        if previous[0] == key and previous[3] != cluster
    ]
    assert_same_rows(monitoring.segment_changes(scored_df).collect(), expected)


def test_approx_weekly_distinct_customers_is_within_five_percent(spark, data_dir):
    exact = sorted(
        zip(*run_sql(EXACT_WEEKLY_CUSTOMERS_SQL, data_dir).to_pydict().values())
    )
    estimated = collect_sorted_rows(scored_customers_approx(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_anonymous_requests_count_as_requests_but_not_as_customers(spark):
    scored_df = spark.range(300_000).selectExpr(
        f"IF(id < 10, NULL, id DIV 2) AS {KEY}",
        "int(id >= 10) AS cluster",
        "TIMESTAMP_NTZ '2025-03-09' AS requested_at",
    )
    counts = [
        row[2:]
        for row in collect_sorted_rows(monitoring.weekly_distinct_customers(scored_df))
    ]
    assert counts == [(10, 0), (299_990, pytest.approx(149_995, rel=0.03))]
