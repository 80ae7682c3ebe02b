"""Helpers for handling rows rejected during a load.

Rejected rows are never dropped. They stay in the same DataFrame as valid rows, tagged with a
reject reason, and are written separately in the same pass and commit when the table is stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_REASON_COLUMN = "reject_reason"


def reject(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Flag rows matching ``condition`` as rejected, preserving any existing reject reason."""
    reason_expr = F.when(condition, reason)
    if REJECT_REASON_COLUMN in df.columns:
        reason_expr = F.coalesce(REJECT_REASON_COLUMN, reason_expr)
    return df.withColumn(REJECT_REASON_COLUMN, reason_expr)


def reject_missing_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Flag rows with a null key as rejected."""
    return reject(df, F.isnull(key), f"no {key}")


def accepted(df: DataFrame) -> DataFrame:
    """Return the valid rows without the reject reason column."""
    return (
        df.filter(f"{REJECT_REASON_COLUMN} IS NULL").drop(REJECT_REASON_COLUMN)
        if REJECT_REASON_COLUMN in df.columns
        else df
    )


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows that have a reject reason."""
    return df.filter(f"{REJECT_REASON_COLUMN} IS NOT NULL")


def union_rejected(result_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Append the rejected rows of ``source_df`` to the result derived from its valid rows."""
    if REJECT_REASON_COLUMN not in source_df.columns:
        return result_df
    return result_df.unionByName(filter_rejected(source_df), allowMissingColumns=True)
