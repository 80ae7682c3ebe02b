"""Spark jobs that turn crawled university curricula into versioned tables, marts and reports."""

__version__ = "0.1.0"
