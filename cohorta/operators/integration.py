"""Join the usage, profile and commercial sources into one row per customer."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorta import schema
from cohorta.functions import sql
from cohorta.operators.cleaning import (
    decimals_to_doubles,
    decode_ordinal,
    drop_incomplete,
    encode_ordinal,
    is_complete,
    nullify_non_finite,
)
from cohorta.operators.quality import Source, row_counts
from cohorta.runtime import materialize, union_all
from cohorta.schema import CATEGORY_CODES, KEY


class CustomerSources(NamedTuple):
    """The three sources of the customer table, in validation and join order."""

    usage: Source
    profiles: Source
    commercial: Source

    @classmethod
    def of(
        cls, usage: DataFrame, profiles: DataFrame, commercial: DataFrame
    ) -> "CustomerSources":
        """Wrap three DataFrames of any origin with their source names and required columns."""
        return cls(
            Source("customer_usage", usage, schema.USAGE.names),
            Source("customer_profiles", profiles, schema.PROFILES.names),
            Source("customer_commercial", commercial, schema.COMMERCIAL.names),
        )

    def encoded(self) -> list[DataFrame]:
        """Return the join inputs, with ordinal encoding applied to the commercial source."""
        return [
            self.usage.rows,
            self.profiles.rows,
            encode_ordinal(self.commercial.rows),
        ]


def single_rows(rows: DataFrame) -> DataFrame:
    """Return the rows whose key is non-null and unique. Exact duplicates also make a key non-unique.

    Uses an aggregate rather than a window: each task shuffles one row per key, however often the key repeats,
    and the result is already partitioned for a join on the key.
    """
    value_aggs = {
        name: f"first({sql.column(name)})" for name in rows.columns if name != KEY
    }
    return (
        rows.filter(f"{KEY} IS NOT NULL")
        .groupBy(KEY)
        .agg(*sql.aliased_columns(_copies="count(*)", **value_aggs))
        .filter("_copies = 1")
        .drop("_copies")
    )


def _join_pair(left: DataFrame, right: DataFrame) -> DataFrame:
    shared_columns = (set(left.columns) & set(right.columns)) - {KEY}
    if shared_columns:
        left = left.withColumnsRenamed({name: f"{name}_x" for name in shared_columns})
        right = right.withColumnsRenamed({name: f"{name}_y" for name in shared_columns})
    # Both sides scale with the customer count and are already co-partitioned, so neither is worth broadcasting.
    return left.join(right.hint("merge"), KEY)


def _join_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return decimals_to_doubles(reduce(_join_pair, map(single_rows, dfs)))


def join_one_to_one(dfs: Sequence[DataFrame]) -> DataFrame:
    """Inner join on the keys that occur exactly once in every input. Each input is shuffled once.

    Missing values are kept as nulls. Non-key columns shared by two inputs get the suffixes ``_x`` and ``_y``.
    """
    return nullify_non_finite(_join_all(dfs))


def integrate(sources: CustomerSources) -> DataFrame:
    """Return the customers with exactly one row in each source, no missing values and no unknown labels."""
    joined_df = _join_all(sources.encoded())
    return decode_ordinal(
        drop_incomplete(joined_df.drop(*CATEGORY_CODES)), joined_df.columns
    )


@dataclass(frozen=True)
class MatchedSources:
    """A materialized table with one row per key, including null, shared by validation, quarantine and the join.

    ``_copies`` holds the key's row count in each source. ``columns`` lists the columns of the integrated table.
    """

    rows: DataFrame
    columns: Sequence[str]

    def key_counts(self) -> DataFrame:
        """Return the row count (``copies``) per ``source_no`` and key."""
        return self.rows.selectExpr(
            KEY, "posexplode(_copies) AS (source_no, copies)"
        ).filter("copies > 0")

    def joined(self) -> DataFrame:
        """Return the rows whose key occurs exactly once in every source, with labels still ordinal-encoded."""
        return self.rows.filter(f"{KEY} IS NOT NULL AND _single").drop(
            "_copies", "_single"
        )

    def customers(self) -> DataFrame:
        """Return the same rows as ``integrate``."""
        return decode_ordinal(drop_incomplete(self.joined()), self.columns)


def match_sources(sources: CustomerSources) -> MatchedSources:
    """Combine the sources by key with one scan each and a single shuffle. Each task shuffles one row per key."""
    dfs = sources.encoded()
    columns = _join_all(dfs).columns
    joined_names = (name for name in columns if name != KEY)
    renamed_dfs = [
        df.toDF(*(name if name == KEY else next(joined_names) for name in df.columns))
        for df in dfs
    ]
    tagged_df = union_all(
        df.selectExpr("*", f"{source_no} AS _source_no")
        for source_no, df in enumerate(renamed_dfs)
    )

    count_exprs = [
        f"count_if(_source_no = {source_no})" for source_no in range(len(dfs))
    ]
    value_aggs = {
        name: f"any_value({sql.column(name)}, true)"
        for name in columns
        if name not in (KEY, *CATEGORY_CODES)
    }
    aggs = sql.aliased_columns(
        _copies=sql.array(count_exprs),
        _single=" AND ".join(f"{expr} = 1" for expr in count_exprs),
        **value_aggs,
    )
    return MatchedSources(
        materialize(
            decimals_to_doubles(tagged_df.groupBy(KEY).agg(*aggs)), "customers"
        ),
        columns,
    )


def etl_report(sources: CustomerSources, integrated_df: DataFrame) -> DataFrame:
    """Return the row count (``registros``) and column count (``columnas``) of each join input and of the result."""
    named_dfs = [
        *zip((source.name for source in sources), sources.encoded()),
        ("integrated", integrated_df),
    ]
    return union_all(
        df.selectExpr(
            f"{sql.string(name)} AS fuente",
            "count(*) AS registros",
            f"{len(df.columns)} AS columnas",
        )
        for name, df in named_dfs
    )


def count_rows_per_step(sources: CustomerSources) -> DataFrame:
    """Return the ``row_count`` at each ``step``: every source, then 'joined' and 'integrated'. The join runs once."""
    joined_df = _join_all(sources.encoded())
    output_counts_df = joined_df.selectExpr(
        "count(*) AS joined", f"count_if({is_complete(joined_df.schema)}) AS integrated"
    )
    input_counts_df = row_counts(sources).selectExpr(
        "source_table AS step", "row_count"
    )
    return input_counts_df.unionByName(
        output_counts_df.unpivot([], None, "step", "row_count")
    )


def find_dropped_customers(sources: CustomerSources) -> DataFrame:
    """Return one row per customer dropped by ``integrate``, with per-source row counts and the first matching reason.

    Requires no join and a single shuffle of only the key and three flags.
    """
    flag_dfs = []
    for source_no, (source, encoded_df) in enumerate(zip(sources, sources.encoded())):
        flag_dfs.append(
            encoded_df.filter(f"{KEY} IS NOT NULL").selectExpr(
                KEY,
                f"{source_no} AS source_no",
                f"{is_complete(source.rows.schema)} AS filled",
                f"{is_complete(encoded_df.schema)} AS usable",
            )
        )
    usage_count, profile_count, commercial_count = (
        f"count_if(source_no = {source_no})" for source_no in range(len(sources))
    )
    reason = f"""CASE
        WHEN greatest({usage_count}, {profile_count}, {commercial_count}) > 1 THEN 'repeated_key'
        WHEN least({usage_count}, {profile_count}, {commercial_count}) = 0 THEN 'unmatched'
        WHEN NOT bool_and(filled) THEN 'missing_value'
        WHEN NOT bool_and(usable) THEN 'unknown_label'
    END"""
    return (
        union_all(flag_dfs)
        .groupBy(KEY)
        .agg(
            *sql.aliased_columns(
                usage_rows=usage_count,
                profile_rows=profile_count,
                commercial_rows=commercial_count,
                reason=reason,
            )
        )
        .filter(F.col("reason").isNotNull())
    )
