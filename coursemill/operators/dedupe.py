"""Deduplication and duplicate detection. Each operator reduces map-side before it shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.operators.joins import null_safe_join


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key, sorted by a SQL ``order_by`` such as ``"fetch_id DESC"``.

    Null keys form one group. Spark plans this as a group limit on both sides of the shuffle, so
    each map task sends at most one row per key, regardless of skew.
    """
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def most_frequent(value: str, count: str) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by smallest value."""
    return F.expr(
        f"min_by({value}, struct(-{count}, {value})) FILTER (WHERE {value} IS NOT NULL)"
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur in more than one row, with the row count in ``copies``."""
    return df.groupBy(*keys).agg(F.expr("count(*) AS copies")).filter("copies > 1")


def find_conflicting_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys whose rows differ, with the distinct row count in ``copies``."""
    return find_duplicate_keys(df.distinct(), keys)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add each group's named aggregates to its rows. Null keys compare equal.

    Aggregates and joins back because a window would process an entire group in one task.
    """
    return null_safe_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def flag_latest(
    df: DataFrame, keys: Sequence[str], order_col: str, flag_col: str
) -> DataFrame:
    """Add a flag that is true for rows with the maximum ``order_col`` value for their key."""
    with_max_df = with_group_aggregates(df, keys, F.max(order_col).alias("_last"))
    return with_max_df.withColumn(flag_col, F.expr(f"{order_col} <=> _last")).drop(
        "_last"
    )


def duplicate_rows(
    df: DataFrame, compare_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return all rows that have a duplicate on ``compare_cols``. Nulls compare equal.

    Adds ``group_size`` and ``first_<id_col>``, the smallest row id, which identifies the group.
    """
    groups_df = df.groupBy(*compare_cols).agg(
        F.count("*").alias("group_size"), F.min(id_col).alias(f"first_{id_col}")
    )
    return null_safe_join(df, groups_df.filter("group_size > 1"), compare_cols)
