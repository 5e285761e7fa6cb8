"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from cohorta.operators.requests import accepted_requests, score
from cohorta.queries import deliveries, integration, requests, segments, training
from cohorta.sources.tables import Tables
from tests.support.tables import get_explain_output, capture_write_plans

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(autouse=True)
def as_on_large_tables(spark_settings, monkeypatch):
    """Simulate large inputs: report every table as 100 TB, use small file splits and disable auto-broadcast joins."""
    monkeypatch.setattr("cohorta.runtime.scanned_bytes", lambda df: 100 * 2**40)
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "16k",
        }
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (integration.encode_ordinal, 0),
        (integration.drop_incomplete, 0),
        (integration.integration_losses, 1),
        (integration.join_commercial, 3),
        (deliveries.scan_csv, 0),
        (deliveries.check_columns, 0),
        (deliveries.flatten_json_records, 0),
        (deliveries.delivery_outcomes, 3),
        (training.select_elbow, 0),
        (segments.assign_cluster, 3),
        (segments.pca_density, 4),
        (requests.score_model_in_force, 1),
        (requests.scoring_drift, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plan_has_expected_shuffle_count_and_no_python_udf_or_cross_join(
    spark, data_dir, query, shuffles
):
    plan = get_explain_output(query(spark, data_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)


def test_sources_are_partially_aggregated_before_shuffle_and_never_broadcast(
    spark, spark_settings, data_dir
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "1g"})
    plan = get_explain_output(Tables(spark, data_dir).customers())
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_count", plan
            )
        )
        == 3
    )
    assert plan.count("PushedFilters: [IsNotNull(id_cliente)]") == 3
    assert not re.search("Broadcast|SortAggregate|Window", plan)


def test_integration_shuffles_sources_once_and_reads_output_in_splits(
    spark, data_dir, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    customers_df = integration.integrate_sources(spark, data_dir)
    assert "".join(plans).count(
        "Exchange hashpartitioning"
    ) == 1 and "SortAggregate" not in "".join(plans)
    assert customers_df.rdd.getNumPartitions() > len(customers_df.inputFiles())


def test_ordering_requests_per_customer_uses_one_shuffle(spark, data_dir, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    plans.append(get_explain_output(requests.segment_changes(spark, data_dir)))
    assert "".join(plans).count(
        "hashpartitioning(_range"
    ) == 1 and "rangepartitioning" not in "".join(plans)


def test_delivery_outcomes_scans_source_files_once(spark, data_dir):
    plan = get_explain_output(
        deliveries.delivery_outcomes(spark, data_dir), "formatted"
    )
    assert len(re.findall("ReadSchema: .*csv_text", plan)) == 1


def test_key_validation_reads_only_the_key_column(spark, data_dir):
    plan = get_explain_output(integration.validate_source(spark, data_dir))
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<id_cliente:bigint>"] * 3


@pytest.mark.parametrize(
    "query", [segments.segment_sample, segments.segment_outliers, deliveries.scan_rest]
)
def test_top_n_per_group_limit_is_applied_before_shuffle(spark, data_dir, query):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        get_explain_output(query(spark, data_dir)),
    )


def test_filters_on_scored_requests_do_not_reparse_json(spark, data_dir):
    tables = Tables(spark, data_dir)
    scored_df = score(
        accepted_requests(tables.read("scoring_requests")), tables.models().newest()
    )
    plan = get_explain_output(scored_df.filter("cluster = 0 AND edad > 30"))
    assert plan.count("from_json(") == 2 and "Exchange" not in plan


def test_accepted_requests_filters_on_a_single_column(spark, data_dir):
    """A predicate referencing every feature would make the optimiser infer 2^19 constraints at the next join."""
    plan = get_explain_output(
        accepted_requests(Tables(spark, data_dir).read("scoring_requests"))
    )
    assert re.search(r"Filter \(bad_count#\d+ = 0\)\n", plan)


@pytest.mark.parametrize(
    "query",
    [
        segments.segment_points,
        requests.score_model_in_force,
        deliveries.scan_csv,
        deliveries.delivery_outcomes,
    ],
)
def test_generated_methods_fit_within_jit_size_limit(
    spark, spark_settings, data_dir, query
):
    spark_settings({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(-?\d+)",
        get_explain_output(query(spark, data_dir), "codegen"),
    )
    assert method_sizes and all(
        0 < int(size) <= JIT_METHOD_SIZE_LIMIT for size in method_sizes
    )
