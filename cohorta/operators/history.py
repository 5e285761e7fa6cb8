"""Segment membership over time, reconstructed from each customer's version history."""

from datetime import date

from pyspark.sql import DataFrame

from cohorta.functions import periods, sql
from cohorta.model import SegmentModel
from cohorta.operators.assignment import assign
from cohorta.operators.deliveries import RECENCY_COLUMNS
from cohorta.operators.ranking import latest_per_key
from cohorta.runtime import union_all
from cohorta.schema import KEY

_SPEND_COLUMN = "gasto_mensual"


def weekly_segments(
    initial_df: DataFrame,
    delivered_df: DataFrame,
    model: SegmentModel,
    first_monday: date,
    num_weeks: int,
) -> DataFrame:
    """Return customer count, spend and week-over-week movements per week and cluster, including empty clusters.

    A week's customers are those in ``initial_df``, upserted with the rows of ``delivered_df`` exported before the week
    ends. Each customer version has a validity interval in weeks. Intervals are aggregated before being exploded into
    weeks, so the cost scales with the delivered rows rather than with customers times weeks. Totals never use
    subtraction, so an extreme spend leaves no floating-point error in later weeks.
    """
    week_index = f"int(datediff({periods.week_start('exported_at')}, DATE '{first_monday}') DIV 7)"
    versions_df = assign(union_all([initial_df, delivered_df]), model).selectExpr(
        KEY,
        f"coalesce({week_index}, -1) AS since",
        "cluster",
        _SPEND_COLUMN,
        *RECENCY_COLUMNS,
    )
    customer_window = f"OVER (PARTITION BY {KEY} ORDER BY since)"
    intervals_df = (
        latest_per_key(versions_df, [KEY, "since"], RECENCY_COLUMNS)
        .selectExpr(
            "*",
            f"lead(since, 1, {num_weeks}) {customer_window} AS until",
            f"lag(cluster) {customer_window} AS before",
            f"lead(cluster) {customer_window} AS after",
        )
        .groupBy("cluster", "since", "until")
        .agg(
            *sql.aliased_columns(
                customers="count(*)",
                total_spend=f"sum({_SPEND_COLUMN})",
                newcomers="count_if(before IS NULL)",
                moved_in="count_if(before != cluster)",
                moved_out="count_if(after != cluster)",
            )
        )
    )
    clusters_df = initial_df.sparkSession.range(
        0, len(model.centroids), numPartitions=1
    )
    placeholders_df = clusters_df.selectExpr(
        "int(id) AS cluster", "0 AS since", f"{num_weeks} AS until"
    )
    metric_filters = {
        "customers": "week < until",
        "total_spend": "week < until",
        "newcomers": "week = since",
        "moved_in": "week = since",
        "moved_out": "week = until",
    }
    aggs = {
        name: f"coalesce(sum({name}) FILTER (WHERE {condition}), 0)"
        for name, condition in metric_filters.items()
    }
    return (
        union_all([intervals_df, placeholders_df])
        .selectExpr("*", "explode(sequence(since, until)) AS week")
        .filter(f"week >= 0 AND week < {num_weeks}")
        .selectExpr("*", f"date_add(DATE '{first_monday}', 7 * week) AS week_start")
        .groupBy("week_start", "cluster")
        .agg(*sql.aliased_columns(**aggs))
    )
