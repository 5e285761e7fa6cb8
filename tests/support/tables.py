"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import from_arrow_schema

from cohorta.sources.tables import SCHEMAS


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order, independent of the query plan."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows):
    """Sort rows by non-float values first, since floats may carry rounding error from summation."""

    def sort_key(row):
        exact_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return (
            [isinstance(value, float) for value in row],
            exact_values,
            [f"{v:.9e}" for v in row if isinstance(v, float)],
        )

    return sorted(rows, key=sort_key)


def _values_equal(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-10)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two collections of rows match within floating-point tolerance, ignoring row order."""
    actual, expected = sort_rows(map(tuple, actual)), sort_rows(map(tuple, expected))
    assert [
        (left, right)
        for left, right in zip(actual, expected)
        if not _values_equal(left, right)
    ][:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(df, query, data_dir):
    """Assert that a DataFrame has the same column names, types and rows as the result of a DuckDB query."""
    expected = run_sql(query, data_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(df.collect(), zip(*expected.to_pydict().values()))


def get_explain_output(df, mode="simple"):
    """Return the output of ``df.explain`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def capture_write_plans(monkeypatch):
    """Return a list that collects the physical plan of every Parquet write for the rest of the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_explain_output(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
