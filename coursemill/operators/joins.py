"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAND_ROWS = 250
BANDS_PER_TASK = 16
REPEAT_CHUNK = 10_000


def _forget_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in an identity expression to hide their partitioning from the planner."""
    return df.withColumns({key: F.expr(f"greatest({key}, {key})") for key in keys})


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that stays eligible for AQE skew handling.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from
    a shuffle and nothing downstream relies on the join's partitioning. An aggregate, a window or
    another join on the same key silently disables this. Wrapping the keys in an identity expression
    before and after the join keeps it enabled. Spark can still broadcast a small side. In left,
    semi and anti joins it can split only the left side.

    Null keys that cannot match are dropped first, where the filter can still be pushed down to the
    scan. Use a regular join for small lookup tables.
    """
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    left = left.filter(keys_not_null) if how in ("inner", "left_semi") else left
    right = right.filter(keys_not_null)
    left = _forget_partitioning(left, keys)
    right = _forget_partitioning(right, keys)
    return _forget_partitioning(left.join(right, list(keys), how), keys)


def one_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left join with skew on the right side, which Spark cannot split in an outer join.

    Unions an inner join, which Spark can split on both sides, with the unmatched left rows.
    """
    unmatched = skew_join(left, right.select(*keys).distinct(), keys, "left_anti")
    return union_all([skew_join(left, right, keys), unmatched])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti :func:`skew_join` in which null keys compare equal."""
    join_key = F.struct(*keys)
    right = right.withColumn("_key", join_key).drop(*keys)
    return skew_join(left.withColumn("_key", join_key), right, ["_key"], how).drop(
        "_key"
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner", weight: str = "1"
) -> DataFrame:
    """Perform a salted inner or left join for keys skewed on both sides. Reads each input twice.

    AQE detects skew by input size, so it misses partitions whose small inputs multiply into a huge
    output. Such keys are salted over a grid: each side is hashed into buckets along one axis and
    replicated along the other, and each cell is joined independently. ``weight`` is a SQL
    expression for the number of rows each left row represents, if the result will be repeated.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    right = right.filter(f"{key} IS NOT NULL")
    key_weights = left.selectExpr(key, f"{weight} AS lefts", "0 AS rights").union(
        right.selectExpr(key, "0", "1")
    )
    grids = _compute_salt_grids(
        key_weights, key, most_bands=BANDS_PER_TASK * num_partitions
    )
    salted_keys = [key, "_row", "_column"]

    def add_salt(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        with_grid = null_safe_join(df, grids, [key], "left").fillna(
            {"_rows": 1, "_columns": 1}
        )
        salt = F.pmod(F.xxhash64(*df.columns), f"{hash_axis}s").alias(hash_axis)
        replica_salts = F.expr(
            f"explode(sequence(0, {replica_axis}s - 1)) AS {replica_axis}"
        )
        # Repartition explicitly to keep the work distributed whichever side Spark broadcasts.
        return with_grid.select("*", salt, replica_salts).repartition(
            num_partitions, *salted_keys
        )

    salted_left = add_salt(left, "_row", "_column")
    salted_right = add_salt(right, "_column", "_row").drop("_rows", "_columns")
    joined = salted_left.join(
        salted_right.withColumn("_matched", F.lit(True)), salted_keys, how
    )
    # A key with several grid columns always has matches, so empty cells must not add null rows.
    filtered = joined.filter("_matched OR _columns = 1")
    return filtered.drop("_row", "_rows", "_column", "_columns", "_matched")


def _compute_salt_grids(key_weights: DataFrame, key: str, most_bands: int) -> DataFrame:
    """Compute the salt grid size (``_rows``, ``_columns``) for each key too large for one cell."""
    key_counts = key_weights.groupBy(key).agg(
        F.expr("greatest(sum(lefts), 1) AS lefts"),
        F.expr("greatest(sum(rights), 1) AS rights"),
    )
    return key_counts.filter(f"double(lefts) * rights > {BAND_ROWS**2}").selectExpr(
        key,
        f"least(ceil(lefts / {BAND_ROWS}), {most_bands}) AS _rows",
        f"least(ceil(rights / {BAND_ROWS}), {most_bands}) AS _columns",
    )


def not_in(df: DataFrame, key: str, excluded: DataFrame) -> DataFrame:
    """Apply SQL's ``key NOT IN (excluded)`` without the unbounded broadcast Spark plans for it.

    As in SQL, all rows are returned if ``excluded`` is empty, and none if it contains a null.
    """
    excluded = excluded.toDF(key)
    total_count, non_null_count = excluded.agg(F.count("*"), F.count(key)).first()
    if total_count == 0:
        return df
    if non_null_count < total_count:
        return df.limit(0)
    non_null_df = df.filter(F.isnotnull(key))
    return skew_join(non_null_df, excluded.distinct(), [key], "left_anti").select(
        *df.columns
    )


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Replicate each row by the positive count in its ``times`` column, then drop that column.

    Replaces joins that only multiply rows. Rows are exploded in chunks so that a large count never
    creates one huge array.
    """
    chunks = f"explode(sequence(`{times}`, 1, -{REPEAT_CHUNK})) AS _left"
    copies = f"explode(array_repeat(true, int(least(_left, {REPEAT_CHUNK})))) AS _copy"
    return (
        df.selectExpr("*", chunks).selectExpr("*", copies).drop(times, "_left", "_copy")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
