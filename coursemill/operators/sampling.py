"""Deterministic random sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def draw_sample(df: DataFrame, sample_size: int, key: str, seed: int) -> DataFrame:
    """Sample ``sample_size`` rows without replacement, numbering them in ``draw``.

    Returns all rows if the input has fewer. Rows are ordered by a hash of the seed and their unique
    ``key``, so the sample is independent of input order and partitioning. Each task emits only the
    ``sample_size`` rows with the lowest hashes.
    """
    hashed_df = df.select(
        F.xxhash64(F.lit(seed), key).alias("lot"),
        F.col(key).alias("key"),
        F.struct("*").alias("row"),
    )
    sample_df = hashed_df.orderBy("lot", "key").limit(sample_size)
    ordered_df = sample_df.selectExpr(
        "posexplode(array_sort(collect_list(struct(lot, key, row))).row)"
    )
    return ordered_df.selectExpr("pos + 1 AS draw", "col.*")
