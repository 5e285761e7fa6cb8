"""Data quality checks for a keyed source: required columns, non-empty, no null keys and no duplicate keys.

Keys are counted with map-side aggregation, so a heavily skewed placeholder key shuffles only one row per task.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohorta.errors import SourceValidationError
from cohorta.functions import sql
from cohorta.runtime import union_all
from cohorta.schema import KEY

CHECKS = ("missing_columns", "empty", "null_key", "repeated_key")

# Maximum number of keys to broadcast: a few tens of megabytes as a hash table.
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class Source:
    """A named table expected to hold one row per customer, and its required columns."""

    name: str
    rows: DataFrame
    required: Sequence[str]

    @property
    def missing_columns(self) -> list[str]:
        """The required columns missing from the table, in the order of ``required``. Case-sensitive."""
        return [name for name in self.required if name not in self.rows.columns]


def first_failure(**conditions: str) -> str:
    """Build a CASE expression that returns the name of the first true condition, or null if there is none."""
    return f"CASE {' '.join(f'WHEN {condition} THEN {sql.string(name)}' for name, condition in conditions.items())} END"


def key_failure_conditions(count_column: str) -> dict[str, str]:
    """Return the empty, null-key and duplicate-key checks as aggregates over per-key row counts in ``count_column``."""
    return {
        "empty": f"sum({count_column}) = 0",
        "null_key": f"bool_or({KEY} IS NULL AND {count_column} > 0)",
        "repeated_key": f"bool_or({KEY} IS NOT NULL AND {count_column} > 1)",
    }


def validate_keys(
    df: DataFrame, group_columns: Sequence[str], fault_columns: Sequence[str]
) -> DataFrame:
    """Validate many sources at once: ``row_count``, ``null_keys``, ``repeated_keys`` and ``verdict`` per group.

    Besides ``group_columns`` and the key, ``df`` needs ``is_row``, which is false on the placeholder row representing
    an empty source, and the boolean ``fault_columns``, which take precedence over the other checks.
    """
    fault_aggs = {fault: f"bool_or({fault})" for fault in fault_columns}
    return _aggregate_check_results(
        df.groupBy(*group_columns, KEY).agg(
            *sql.aliased_columns(copies="count_if(is_row)", **fault_aggs)
        ),
        group_columns,
        fault_columns,
    )


def _aggregate_check_results(
    key_counts: DataFrame, group_columns: Sequence[str], fault_columns: Sequence[str]
) -> DataFrame:
    fault_aggs = {fault: f"bool_or({fault})" for fault in fault_columns}
    return key_counts.groupBy(*group_columns).agg(
        *sql.aliased_columns(
            row_count="sum(copies)",
            null_keys=f"sum(IF({KEY} IS NULL, copies, 0))",
            repeated_keys=f"count_if({KEY} IS NOT NULL AND copies > 1)",
            verdict=f"coalesce({first_failure(**fault_aggs, **key_failure_conditions('copies'))}, 'ok')",
        )
    )


def _key_or_null(source: Source) -> str:
    return KEY if KEY in source.rows.columns else "bigint(NULL)"


def count_keys(sources: Sequence[Source]) -> DataFrame:
    """Return the row count (``copies``) per ``source_no`` and key. A missing key column is treated as null."""
    key_dfs = (
        source.rows.selectExpr(
            f"{source_no} AS source_no", f"{_key_or_null(source)} AS {KEY}"
        )
        for source_no, source in enumerate(sources)
    )
    return (
        union_all(key_dfs)
        .groupBy("source_no", KEY)
        .agg(*sql.aliased_columns(copies="count(*)"))
    )


def validate_sources(
    sources: Sequence[Source], key_counts: DataFrame | None = None
) -> DataFrame:
    """Return each source's counts and first failed check. Pass precomputed ``key_counts`` to skip ``count_keys``."""
    counts_df = count_keys(sources) if key_counts is None else key_counts
    missing_column_flags = sql.array(
        str(bool(source.missing_columns)) for source in sources
    )
    source_ids_df = counts_df.sparkSession.range(0, len(sources), numPartitions=1)
    placeholders_df = source_ids_df.selectExpr(
        "int(id) AS source_no",
        "0L AS copies",
        f"{missing_column_flags}[id] AS missing_columns",
    )
    source_names = sql.string_array(source.name for source in sources)
    return _aggregate_check_results(
        union_all([counts_df, placeholders_df]), ["source_no"], ["missing_columns"]
    ).selectExpr(f"{source_names}[source_no] AS source_table", "* EXCEPT (source_no)")


def require_valid(
    sources: Sequence[Source],
    fatal: Collection[str] = CHECKS,
    key_counts: DataFrame | None = None,
) -> list[Row]:
    """Return the rows of ``validate_sources`` in source order, or raise for the first source with a fatal verdict."""
    results = {
        row.source_table: row for row in validate_sources(sources, key_counts).collect()
    }
    for source in sources:
        if results[source.name].verdict in fatal:
            raise SourceValidationError(
                source.name,
                results[source.name].verdict,
                ", ".join(source.missing_columns),
            )
    return [results[source.name] for source in sources]


def row_counts(sources: Iterable[Source]) -> DataFrame:
    """Return ``row_count`` and ``null_keys`` per source, the checks that do not require shuffling keys."""
    return union_all(
        source.rows.selectExpr(
            f"{sql.string(source.name)} AS source_table",
            "count(*) AS row_count",
            f"count_if({_key_or_null(source)} IS NULL) AS null_keys",
        )
        for source in sources
    )


def repeated_keys(sources: Iterable[Source]) -> DataFrame:
    """Return each source's duplicate keys, with their row count and number of distinct rows (``versions``)."""
    versions_df = union_all(
        source.rows.filter(f"{KEY} IS NOT NULL")
        .groupBy(*map(sql.column, source.rows.columns))
        .agg(F.expr("count(*) AS _copies"))
        .selectExpr(f"{sql.string(source.name)} AS source_table", KEY, "_copies")
        for source in sources
    )
    return (
        versions_df.groupBy("source_table", KEY)
        .agg(*sql.aliased_columns(row_count="sum(_copies)", versions="count(*)"))
        .filter("row_count > 1")
    )


def find_invalid_key_rows(
    df: DataFrame,
    key_counts: DataFrame,
    validation_result: Row,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return rows with a null or duplicate key and their ``reason``, given the source's counts and validation result.

    Hot keys are never shuffled. With up to ``max_broadcast_keys`` duplicate keys, all are broadcast. Beyond that, only
    keys holding more than ``1 / max_broadcast_keys`` of the rows are broadcast, which keeps their number within the
    limit, and the remaining keys use a shuffle join.
    """
    invalid_keys_df = key_counts.filter(f"copies > 1 OR {KEY} IS NULL").selectExpr(
        f"{KEY} AS _bad_key", "copies"
    )
    join_condition = F.expr(f"{KEY} <=> _bad_key")
    if not (validation_result.repeated_keys or validation_result.null_keys):
        invalid_df = df.filter("false")
    elif validation_result.repeated_keys <= max_broadcast_keys:
        invalid_df = df.join(F.broadcast(invalid_keys_df), join_condition, "left_semi")
    else:
        hot_keys_df = F.broadcast(
            invalid_keys_df.filter(
                f"copies > {validation_result.row_count // max_broadcast_keys}"
            )
        )
        non_skewed_df = df.join(hot_keys_df, join_condition, "left_anti").join(
            invalid_keys_df, join_condition, "left_semi"
        )
        invalid_df = df.join(hot_keys_df, join_condition, "left_semi").unionByName(
            non_skewed_df
        )
    return invalid_df.selectExpr(
        "*", f"IF({KEY} IS NULL, 'null_key', 'repeated_key') AS reason"
    )
