"""Skew-tolerant ordering within groups: latest row per key, top N rows and previous row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorta.functions import sql
from cohorta.runtime import materialize

_NUM_SALTS = 1024
_SAMPLES_PER_RANGE = 20


def _column_list(names: Sequence[str]) -> str:
    return ", ".join(map(sql.column, names))


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], recency_columns: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by ``recency_columns``, with null as oldest. Each task shuffles one row per key."""
    value_columns = [
        name for name in df.columns if name not in (*key_columns, *recency_columns)
    ]
    latest_df = df.groupBy(*key_columns).agg(
        F.expr(
            f"max(struct({_column_list([*recency_columns, *value_columns])})) AS _latest"
        )
    )
    field_exprs = {
        name: f"_latest.{sql.column(name)}"
        for name in (*recency_columns, *value_columns)
    }
    return latest_df.selectExpr(
        *sql.select_list_with_overrides(df.columns, field_exprs)
    )


def top_n_per_group(
    df: DataFrame, group_column: str, order_by: str, n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows of each group by the SQL ordering ``order_by``, numbered from 1 in ``rank_column``.

    Up to a configured threshold, Spark limits each task to ``n`` rows per group before the shuffle. Above it, the same
    limit is first applied within salted subgroups, so a large group never ends up in a single task.
    """

    def take_top_n(input_df: DataFrame, partition_by: str) -> DataFrame:
        ranked_df = input_df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS {rank_column}",
        )
        return ranked_df.filter(f"{rank_column} <= {n}")

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df,
            f"{group_column}, pmod(xxhash64({_column_list(df.columns)}), {_NUM_SALTS})",
        ).drop(rank_column)
    return take_top_n(df, group_column)


def with_previous_row(
    df: DataFrame, group_column: str, order_columns: Sequence[str]
) -> DataFrame:
    """Append the preceding row as the struct ``previous``, dropping the first row of each group.

    ``order_columns`` must uniquely identify rows within a group. A plain ``lag`` would put a whole group in one task,
    so large groups are split into ranges of about one task's share. A window pairs rows within each range, which is
    the only full shuffle. Pairs that span two ranges come from each range's first and last rows.
    """
    struct_fields = [
        group_column,
        *order_columns,
        *(name for name in df.columns if name not in (group_column, *order_columns)),
    ]
    row_struct = f"struct({_column_list(struct_fields)})"
    bucketed_df = _with_range_buckets(
        materialize(df, "ordered-rows"),
        group_column,
        f"struct({_column_list(order_columns)})",
    )

    within_range_df = bucketed_df.selectExpr(
        "*",
        f"lag({row_struct}) OVER (PARTITION BY _range, {group_column} ORDER BY {_column_list(order_columns)}) AS previous",
    )
    boundary_rows_df = (
        bucketed_df.filter("_range IS NOT NULL")
        .groupBy(group_column, "_range")
        .agg(F.expr(f"array(min({row_struct}), max({row_struct})) AS _ends"))
        .selectExpr("_range", "inline(_ends)")
    )
    group_window = (
        f"OVER (PARTITION BY {group_column} ORDER BY {_column_list(order_columns)})"
    )
    cross_range_lag = f"IF(lag(_range) {group_window} != _range, lag({row_struct}) {group_window}, NULL)"
    cross_range_df = boundary_rows_df.selectExpr("*", f"{cross_range_lag} AS previous")
    return (
        within_range_df.unionByName(cross_range_df)
        .filter("previous IS NOT NULL")
        .drop("_range")
    )


def _with_range_buckets(df: DataFrame, group_column: str, sort_key: str) -> DataFrame:
    """Append ``_range``: the number of the group's split points at or before ``sort_key``, or null if it has none.

    Split points are taken at regular intervals from a sample sized by the shuffle partition count, so only large
    groups are split.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys_df = df.selectExpr(group_column, f"{sort_key} AS _place")
    split_points_df = (
        sort_keys_df.orderBy(F.xxhash64(group_column, "_place"))
        .limit(num_partitions * _SAMPLES_PER_RANGE)
        .groupBy(group_column)
        .agg(F.expr("sort_array(collect_list(_place)) AS _sampled"))
        .selectExpr(
            group_column,
            f"filter(_sampled, (cut, at) -> (at + 1) % {_SAMPLES_PER_RANGE} = 0) AS _cuts",
        )
        .filter("size(_cuts) > 0")
    )
    step_sizes = sql.array(
        str(2**power) for power in reversed(range(num_partitions.bit_length()))
    )
    binary_search_expr = f"aggregate({step_sizes}, 0, (at, step) -> IF(get(_cuts, at + step - 1) <= {sort_key}, at + step, at))"
    joined_df = df.join(F.broadcast(split_points_df), group_column, "left")
    return joined_df.selectExpr(
        "* EXCEPT (_cuts)", f"IF(_cuts IS NULL, NULL, {binary_search_expr}) AS _range"
    )
