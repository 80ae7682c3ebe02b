"""Batch jobs, grouped by domain.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Each ``<jobs>_sql``
module contains DuckDB reference queries for its sibling module, and the tests compare the results.
"""
