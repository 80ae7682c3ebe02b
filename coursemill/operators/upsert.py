"""Upsert operations: insert new keys and update existing ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators.dedupe import first_per_key


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    prefer: str | None = None,
) -> DataFrame:
    """Upsert the batch into the target by key. Nulls in the batch also overwrite existing values.

    If given, the SQL ordering ``prefer`` deduplicates the batch to its first row per key. Only the
    batch's keys are joined to the target, so a small batch does not cause a target shuffle.
    """
    unchanged_df = target_df.join(
        batch_df.select(*keys).distinct(), list(keys), "left_anti"
    )
    upserts_df = first_per_key(batch_df, keys, prefer) if prefer else batch_df
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True).select(
        *target_df.columns
    )


def add_upsert_action(
    result_df: DataFrame,
    original_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Add an ``action`` column to an upsert result: ``inserted``, ``updated`` or ``kept``."""
    existing_keys_df = original_df.select(*keys, F.lit(True).alias("_known"))
    batch_keys_df = batch_df.select(*keys).distinct().withColumn("_loaded", F.lit(True))
    action = "CASE WHEN _loaded IS NULL THEN 'kept' WHEN _known THEN 'updated' ELSE 'inserted' END"
    return (
        result_df.join(existing_keys_df, list(keys), "left")
        .join(batch_keys_df, list(keys), "left")
        .select(*result_df.columns, F.expr(action).alias("action"))
    )
