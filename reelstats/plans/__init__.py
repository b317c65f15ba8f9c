"""Queries over the rating tables.

Each public query function takes ``(spark, folder)`` -- ``folder`` holds the
tables as ``<name>.parquet`` -- plus keyword parameters, and returns a lazy
DataFrame. The ``*_SQL`` constants beside them state the same result in
plain SQL over views named like the tables; the test suite runs them on
DuckDB and compares.
"""
