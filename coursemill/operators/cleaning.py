"""Cleaning operators for null sentinels, all-null rows and all-null columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.values import NULL_SENTINELS, quoted


def replace_sentinels_with_null(
    df: DataFrame, sentinels: Sequence[str] = NULL_SENTINELS
) -> DataFrame:
    """Replace missing-value sentinels with null in every string column."""
    return df.replace(list(sentinels), None)


def is_blank(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of the given columns are null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NULL" for name in columns))


def drop_blank_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows that are null in all of ``columns``, which defaults to every column."""
    return df.filter(~is_blank(columns or df.columns))


def empty_columns(df: DataFrame) -> list[str]:
    """Return the names of all-null columns in a single scan. Empty arrays count as non-null."""
    counts = df.selectExpr(*(f"count({quoted(name)})" for name in df.columns)).first()
    return [name for name, count in zip(df.columns, counts, strict=True) if count == 0]


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop all-null columns, except those in ``keep``. The output schema depends on the data."""
    return df.drop(*(name for name in empty_columns(df) if name not in keep))
