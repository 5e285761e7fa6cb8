"""Tests for cluster assignment and for reports that are checked against bounds rather than exact values."""

import numpy as np
import pytest

from cohorta.operators import assignment
from cohorta.operators.ranking import top_n_per_group
from cohorta.operators.stability import segment_stability
from cohorta.queries import segments, training
from cohorta.queries.segments_sql import LABELLED_CUSTOMERS_SQL
from cohorta.runtime import create_small_df
from cohorta.schema import FEATURES, KEY
from tests.support.rows import make_spend_model
from tests.support.tables import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def members(data_dir):
    return dict(
        list(run_sql(LABELLED_CUSTOMERS_SQL, data_dir).to_pandas().groupby("cluster"))
    )


def make_customers_with_spend(spark, *spends):
    zero_feature_exprs = (
        f"0D AS {name}" for name in FEATURES if name != "gasto_mensual"
    )
    return create_small_df(
        spark, enumerate(spends), f"{KEY} BIGINT, gasto_mensual DOUBLE"
    ).selectExpr("*", *zero_feature_exprs)


@pytest.mark.parametrize("broadcast_models", [assignment.BROADCAST_MODELS, 0])
def test_ties_resolve_to_lowest_cluster_for_single_and_multiple_models(
    spark, monkeypatch, broadcast_models
):
    monkeypatch.setattr(assignment, "BROADCAST_MODELS", broadcast_models)
    customers_df = make_customers_with_spend(spark, 5, 6, -3, 1e300, None)
    model = make_spend_model(0, 10, 10)
    expected = [
        (0, 0, 25.0),
        (1, 1, 16.0),
        (2, 0, 9.0),
        (3, 0, np.inf),
        (4, None, None),
    ]
    multi_model_df = assignment.assign_with_all_models(
        customers_df, [model, make_spend_model(*range(8), model_id=2)]
    )
    for assigned_df in (
        assignment.assign(customers_df, model),
        multi_model_df.where("model_id = 1"),
    ):
        assert_same_rows(
            assigned_df.select(KEY, "cluster", "squared_distance").collect(), expected
        )


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_group_with_and_without_window_group_limit(
    spark, spark_settings, threshold
):
    spark_settings({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    df = spark.range(5000).selectExpr("int(id < 2) AS part", "id")
    expected = [(0, 4997, 3), (0, 4998, 2), (0, 4999, 1), (1, 0, 2), (1, 1, 1)]
    assert (
        collect_sorted_rows(top_n_per_group(df, "part", "id DESC", 3, "place"))
        == expected
    )


def test_sample_has_exact_size_and_is_unbiased_and_deterministic(
    spark, spark_settings, data_dir, members
):
    sample = segments.segment_sample(spark, data_dir).toPandas()
    for cluster, population in members.items():
        cluster_sample = sample[sample.cluster == cluster]
        assert sorted(cluster_sample.draw_no) == list(
            range(1, min(len(population), 200) + 1)
        )
        assert (
            cluster_sample[KEY].is_unique
            and cluster_sample[KEY].isin(population[KEY]).all()
        )
        for column in (KEY, "pc1", "pc2"):
            assert (
                abs(cluster_sample[column].mean() - population[column].mean())
                <= 0.35 * population[column].std(ddof=0) + 1e-9
            )

    spark_settings(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(
        segments.segment_sample(spark, data_dir).collect(),
        sample.itertuples(index=False),
    )


def test_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, members
):
    quantile_rows = segments.segment_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == len(members) * len(FEATURES)
    for row in quantile_rows:
        values = members[row.cluster][row.feature].to_numpy()
        assert (row.customers, row.lowest, row.highest) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, value in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            assert value in values
            assert (values < value).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= value).sum() >= (quantile - 0.01) * len(values) - 1


def test_stability_covers_all_customers(spark, data_dir, members):
    stability_rows = training.segment_stability(spark, data_dir).collect()
    assert sum(row.customers for row in stability_rows) == sum(
        map(len, members.values())
    )
    assert all(row.trials == 5 and 0 < row.jaccard <= 1 for row in stability_rows)
