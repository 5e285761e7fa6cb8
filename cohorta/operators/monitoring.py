"""Monitoring reports on the request log. Inputs are validated or scored requests, deduplicated unless noted."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from cohorta.functions import periods, sql
from cohorta.model import Scaler
from cohorta.operators.ranking import with_previous_row
from cohorta.operators.requests import deduplicate_requests
from cohorta.operators.scaling import feature_name, unpivot_features, standardize
from cohorta.schema import FEATURES, KEY

# 2^14 HyperLogLog registers give the distinct count a standard error of 0.8%, using 16 KB per group.
_SKETCH_BITS = 14


def hourly_segment_counts(scored_df: DataFrame) -> DataFrame:
    """Count requests per clock hour of ``requested_at`` and cluster."""
    hourly_df = scored_df.selectExpr(
        f"{periods.hour_start('requested_at')} AS hour_start", "cluster"
    )
    return hourly_df.groupBy("hour_start", "cluster").agg(
        *sql.aliased_columns(requests="count(*)")
    )


def daily_reject_counts(
    validated_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count all requests, rejected requests and requests with no valid feature, per day and channel."""
    daily_df = validated_df.selectExpr(
        f"{periods.day('requested_at')} AS request_day", "channel", "bad_count"
    )
    return daily_df.groupBy("request_day", "channel").agg(
        *sql.aliased_columns(
            requests="count(*)",
            refused="count_if(bad_count > 0)",
            unreadable=f"count_if(bad_count = {len(features)})",
        )
    )


def weekly_distinct_customers(scored_df: DataFrame) -> DataFrame:
    """Return the exact request count and a HyperLogLog estimate of distinct customers per week and cluster."""
    weekly_df = scored_df.selectExpr(
        f"{periods.week_start('requested_at')} AS week_start", "cluster", KEY
    )
    approx_customers = f"hll_sketch_estimate(hll_sketch_agg({KEY}, {_SKETCH_BITS}))"
    return weekly_df.groupBy("week_start", "cluster").agg(
        *sql.aliased_columns(requests="count(*)", customers=approx_customers)
    )


def weekly_drift(accepted_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Return the mean (``shift``) and standard deviation (``spread``) of the scaled values per week and feature.

    Requests distributed like the scaler's training data give a shift of 0 and a spread of 1.
    """
    week_expr = f"{periods.week_start('requested_at')} AS week_start"
    return (
        unpivot_features(
            standardize(accepted_df, scaler).selectExpr("*", week_expr),
            ["week_start"],
            scaler.features,
        )
        .groupBy("week_start", "position")
        .agg(
            *sql.aliased_columns(
                requests="count(*)", shift="avg(value)", spread="stddev_pop(value)"
            )
        )
        .selectExpr(
            "week_start",
            f"{feature_name(features=scaler.features)} AS feature",
            "requests",
            "shift",
            "spread",
        )
    )


def _bitmask(conditions: Iterable[str]) -> str:
    """Build a SQL bitmask expression with one bit per condition, set when that condition is true."""
    return " + ".join(
        f"IF({condition}, {2**i}L, 0L)" for i, condition in enumerate(conditions)
    )


def count_out_of_range(accepted_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Count requests below the customer minimum or above the maximum per channel and feature, to detect wrong units.

    ``accepted_df`` may contain duplicates. They are dropped after each request is reduced to two bits per feature.
    """
    bounds_df = (
        unpivot_features(customers_df)
        .groupBy("position")
        .agg(*sql.aliased_columns(lowest="min(value)", highest="max(value)"))
    )
    bounds = [
        (sql.double(low), sql.double(high))
        for _, low, high in sorted(bounds_df.collect())
    ]
    lower_bounds, upper_bounds = zip(
        *bounds or [("double(NULL)", "double(NULL)")] * len(FEATURES)
    )
    below_mask = _bitmask(
        f"{feature} < {bound}" for feature, bound in zip(FEATURES, lower_bounds)
    )
    above_mask = _bitmask(
        f"{feature} > {bound}" for feature, bound in zip(FEATURES, upper_bounds)
    )
    aggs = sql.aliased_columns(
        requests="count(*)",
        too_low="sum(getbit(below, at))",
        too_high="sum(getbit(above, at))",
    )
    return (
        deduplicate_requests(
            accepted_df.selectExpr(
                "request_id",
                "channel",
                f"{below_mask} AS below",
                f"{above_mask} AS above",
            )
        )
        .selectExpr("*", f"explode(sequence(0, {len(FEATURES) - 1})) AS at")
        .groupBy("channel", "at")
        .agg(*aggs)
        .selectExpr(
            "channel",
            f"{feature_name('at')} AS feature",
            f"{sql.array(lower_bounds)}[at] AS lowest",
            f"{sql.array(upper_bounds)}[at] AS highest",
            "* EXCEPT (channel, at)",
        )
    )


def segment_changes(scored_df: DataFrame) -> DataFrame:
    """Return the requests whose cluster differs from that of the same customer's previous request, ignoring null keys.

    Handles skew: a customer with a large share of all requests is split across many tasks.
    """
    identified_df = scored_df.filter(f"{KEY} IS NOT NULL").select(
        KEY, "requested_at", "request_id", "cluster"
    )
    return (
        with_previous_row(identified_df, KEY, ["requested_at", "request_id"])
        .filter("cluster != previous.cluster")
        .selectExpr(
            "request_id",
            KEY,
            "requested_at",
            "previous.request_id AS previous_request_id",
            "previous.cluster AS from_cluster",
            "cluster AS to_cluster",
        )
    )
