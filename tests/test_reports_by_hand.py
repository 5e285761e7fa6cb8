"""Report tests for ties, boundaries and nulls, using synthetic data and hand-computed expected values."""

from datetime import date

import pytest

from cohorta.queries import requests, segments
from cohorta.schema import FEATURES, KEY
from tests.support import rows
from tests.support.rows import (
    make_request_body,
    model_row,
    make_request,
    make_spend_model,
)
from tests.support.tables import collect_sorted_rows

HOURS, SPEND = FEATURES[:2]

# (hours, spend) by customer ID. The cluster boundary is at a spend of 50 in the latest model and 3 in the previous one.
CUSTOMERS = {
    1: (0.25, -0.25),
    2: (0.125, -0.26),
    3: (1.015, 6.0),
    4: (6.0, 6.0),
    5: (2.0, 93.0),
    6: (2.0, 107.0),
}

SUNDAY_NIGHT, MONDAY = 167.99, 168
REQUEST_LOG = [
    *[make_request(1, make_request_body(gasto_mensual=-0.26))] * 2,
    make_request(2, make_request_body(gasto_mensual=107.26), sent=SUNDAY_NIGHT),
    make_request(3, make_request_body(gasto_mensual=-1), sent=MONDAY, channel=None),
    make_request(4, make_request_body(gasto_mensual="a lot"), channel="form"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = rows.sources(CUSTOMERS)
    tables["customer_usage"] = [
        rows.usage(key, **{HOURS: values[0], SPEND: values[1]})
        for key, values in CUSTOMERS.items()
    ]
    tables["customer_commercial"][0]["plan_streaming"] = "Basico"
    models = [
        make_spend_model(6, 0, model_id=1),
        make_spend_model(0, 100, 9000, model_id=2),
    ]
    return rows.write_tables(
        tmp_path_factory.mktemp("by-hand"),
        **tables,
        saved_models=map(model_row, models),
        scoring_requests=REQUEST_LOG,
    )


def test_measures_are_rounded_half_to_even_on_the_scaled_double(spark, folder):
    assert collect_sorted_rows(
        segments.round_half_even(spark, folder).select(KEY, HOURS)
    )[1:3] == [(2, 0.12), (3, 1.01)]


def test_constant_features_have_zero_effect_and_rank_in_feature_order(spark, folder):
    drivers = (
        segments.segment_drivers(spark, folder)
        .filter("cluster = 1")
        .orderBy("place")
        .collect()
    )
    assert [row.feature for row in drivers] == [
        SPEND,
        "plan_streaming_codigo",
        HOURS,
        *FEATURES[2:-2],
        FEATURES[-1],
    ]
    # The spend values sum to 211.49 and their squares to 20170.1301.
    stddev = (20170.1301 / 6 - (211.49 / 6) ** 2) ** 0.5
    assert drivers[0][2:5] == pytest.approx(
        (100, 211.49 / 6, (100 - 211.49 / 6) / stddev)
    )
    assert {row.effect for row in drivers[3:]} == {0}


def test_outlier_ties_at_cutoff_keep_lowest_customer_id(spark, folder):
    outliers_df = segments.segment_outliers(spark, folder, count=1).select(
        "cluster", "place", KEY, "feature"
    )
    assert collect_sorted_rows(outliers_df) == [
        (0, 1, 4, "satisfaccion_usuario"),
        (1, 1, 5, "satisfaccion_usuario"),
    ]


def test_outlier_reports_first_feature_when_deviations_tie(spark, tmp_path):
    tables = rows.sources([1]) | {
        "customer_usage": [rows.usage(1, **{HOURS: -500.0, SPEND: 500.0})]
    }
    input_dir = rows.write_tables(
        tmp_path, **tables, saved_models=[model_row(make_spend_model(0, -1))]
    )
    assert segments.segment_outliers(spark, input_dir).first().feature == HOURS


def test_plan_mix_includes_negative_spend(spark, folder):
    assert collect_sorted_rows(segments.segment_plan_mix(spark, folder)) == [
        (0, "Basico", "Tablet", 1, 0.25, -0.25),
        (0, "Premium", "Tablet", 3, 0.75, pytest.approx(11.74)),
        (1, "Premium", "Tablet", 2, 1.0, 200.0),
    ]


def test_pca_density_lower_bound_is_inclusive_even_when_negative(spark, folder):
    cells = [(0, 0, -2), (0, 1, -1), (0, 4, 24), (0, 24, 24), (1, 8, 372), (1, 8, 428)]
    assert collect_sorted_rows(segments.pca_density(spark, folder)) == [
        (*cell, 1) for cell in cells
    ]


def test_feature_plane_includes_saved_centroids_even_for_empty_clusters(spark, folder):
    assert collect_sorted_rows(segments.feature_plane(spark, folder)) == [
        *(
            ("centroid", cluster, cluster, 0.0, spend)
            for cluster, spend in enumerate([0.0, 100.0, 9000.0])
        ),
        *(
            ("customer", key, int(key > 4), *values)
            for key, values in CUSTOMERS.items()
        ),
    ]


def test_drift_weeks_start_on_monday_and_single_request_has_zero_stddev(spark, folder):
    assert collect_sorted_rows(
        requests.scoring_drift(spark, folder)
        .filter(f"feature = '{SPEND}'")
        .drop("feature")
    ) == [
        (date(2025, 3, 3), 2, pytest.approx(53.5), pytest.approx(53.76)),
        (date(2025, 3, 10), 1, -1.0, 0.0),
    ]


def test_range_audit_uses_inclusive_bounds_and_keeps_null_channel(spark, folder):
    audit_df = (
        requests.scoring_range_audit(spark, folder)
        .filter(f"feature = '{SPEND}'")
        .drop("feature")
    )
    assert collect_sorted_rows(audit_df) == [
        ("app", -0.26, 107.0, 2, 0, 1),
        (None, -0.26, 107.0, 1, 1, 0),
    ]
