"""Predefined queries over a source directory that stores the shop's tables as ``<name>.parquet``.

Each query takes ``(spark, sf_dir)`` and returns a DataFrame. The source directory is read-only: jobs that write use
their own scratch store. If a query can be expressed in plain SQL, its reference statement (in DuckDB's dialect) is
defined above it as ``<NAME>_SQL``, and the tests validate the query against it.
"""
