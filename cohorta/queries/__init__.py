"""Entry points for all jobs and reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Functions that write output take an optional ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Reusing the directory of an earlier call overwrites, merges into or resumes its output.

"Customers" always means the integrated customers: those with exactly one row in each source, no missing values and
known category labels. "The latest model" (or "newest model") is the saved model with the highest id.

Each module has a companion ``_sql`` module with equivalent DuckDB queries, which the tests use as a reference.
"""
